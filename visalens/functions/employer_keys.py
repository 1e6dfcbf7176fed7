"""Employer-name keys.

The petition, salary and posting tables share no identifier, so every join
between them rests on a normalised employer name.  A key is built by
lower-casing the name and then deleting, step by step, every match of a
regular expression: symbols, bracketed text, legal forms, service words,
industry words and place words.  Each step is one ``regexp_replace`` pass
(matches are found left to right, the first listed alternative wins, there
are no word boundaries and inner spaces are never collapsed), so the order
of steps and of alternatives is part of the rule.  The last step strips
leading and trailing characters up to U+0020.

Four rule sets exist because the studies were built at different times:

* ``JOIN``        joins petitions, salary filings and postings
* ``PETITION``    petition pivots and industry rates (symbols stripped last)
* ``SALARY``      salary filings and the rates joined to salary medians
* ``AGGRESSIVE``  an earlier set that deletes ``co`` and ``com`` anywhere

Everything is a built-in Column expression, so keys are computed inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visalens.functions.sql_text import case_first, ident, quote

# Step patterns shared by the rule sets, written as the regular expressions
# they are; "\s" is Java's white-space class.
SYMBOLS = r"[.&,\-/*^@#$%!?]"
BRACKETS = r"(?s)\(.*\)"

# Legal-form words of the join key, in matching order.
JOIN_LEGAL = (
    r"inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company"
    r"|lp|llp|ltd|university|associates?| com | co | corp | com,| co,| corp,|corp|group|holding|labs?"
)
# Service words of the join key.
JOIN_SERVICE = (
    r"services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]"
    r"|\ssoft|web|solns"
)
# Industry words of the join key.
JOIN_INDUSTRY = (
    r"consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]"
    r"|information|business|networks?|resources?|consultancy|svcs|tech"
)
# Place words of the join key.
JOIN_PLACE = r"international|global|americas?|[,\s]us[,\s]|[,\s]usa?"

# The petition key adds one more legal-form alternative at the end.
PETITION_LEGAL = JOIN_LEGAL + r"|[\s.]+co(m|rp)*[,\s]+"

# Salary-key word lists.
SALARY_LEGAL = (
    r"inc|llc|limited|incorporation|incorporated|corporate|corporation|orporated|company"
    r"|lp|ltd|university|associates?| com | co | corp | com,| co,| corp,|group|holding|labs?"
)
SALARY_SERVICE = (
    r"services?|online|systems?|solutions?|data|software|infotech|digital|[\s,]info[\s,]|soft|web"
)
SALARY_INDUSTRY = (
    r"marketing|consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]"
    r"|information|business|networks?|resources?"
)
SALARY_PLACE = r"international|global|americas?|[,\s]us[,\s]|usa"

# Legal-form words of the earlier, aggressive key.
AGGRESSIVE_LEGAL = (
    r"inc|llc|limited|corp|company|lp|ltd|university|associates?|com|co|group"
    r"|(in)?corporat(ed?|ion)|holding|labs?"
)
AGGRESSIVE_INDUSTRY = (
    r"consulting|financial|technolog(y|ies)|communications?|entertainment|[\s,]it[$\s,]"
    r"|information|business|networks?|resources?"
)

# Leading and trailing characters up to U+0020 (what a JVM String.trim removes).
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


@dataclass(frozen=True)
class KeyRules:
    """An ordered list of deletion patterns applied after lower-casing."""

    name: str
    steps: tuple[str, ...]


JOIN = KeyRules("join", (SYMBOLS, BRACKETS, JOIN_LEGAL, JOIN_SERVICE, JOIN_INDUSTRY, JOIN_PLACE))
PETITION = KeyRules(
    "petition", (BRACKETS, PETITION_LEGAL, JOIN_SERVICE, JOIN_INDUSTRY, JOIN_PLACE, SYMBOLS)
)
SALARY = KeyRules(
    "salary", (SYMBOLS, BRACKETS, SALARY_LEGAL, SALARY_SERVICE, SALARY_INDUSTRY, SALARY_PLACE)
)
AGGRESSIVE = KeyRules(
    "aggressive",
    (SYMBOLS, BRACKETS, AGGRESSIVE_LEGAL, SALARY_SERVICE, AGGRESSIVE_INDUSTRY, SALARY_PLACE),
)

# Brands that absorb every name containing them, first match wins.
BRANDS = ("amazon", "google", "facebook", "microsoft", "netflix", "vmware", "nvidia", "adobe", "linkedin")


def trim_edges_sql(expr: str) -> str:
    """Strip leading and trailing characters up to U+0020 (tabs included)."""
    return f"regexp_replace({expr}, {quote(EDGE_CONTROL)}, '')"


def key_sql(expr: str, rules: KeyRules = JOIN) -> str:
    """SQL text of the key of the name expression ``expr`` under ``rules``."""
    out = f"lower({expr})"
    for pattern in rules.steps:
        out = f"regexp_replace({out}, {quote(pattern)}, '')"
    return trim_edges_sql(out)


def alias_sql(expr: str, brands: tuple[str, ...] = BRANDS) -> str:
    """A key containing a known brand becomes that brand (first match wins).

    The key is bound once to a lambda variable: the test list reads it ten
    times, and writing the key expression itself into every test would let
    the optimizer copy the whole regular-expression chain into each one when
    it pushes filters or null checks below the step that computes the key.
    """
    tests = case_first([(f"contains(k, {quote(b)})", quote(b)) for b in brands], "k")
    return f"element_at(transform(array({expr}), k -> {tests}), 1)"


def employer_key(col: str, rules: KeyRules = JOIN) -> Column:
    """The normalised key of the employer-name column ``col``."""
    return F.expr(key_sql(ident(col), rules))


def brand_alias(col: str, brands: tuple[str, ...] = BRANDS) -> Column:
    """Brand alias of the key column ``col``."""
    return F.expr(alias_sql(ident(col), brands))


def with_key(df: DataFrame, src: str, out: str, rules: KeyRules = JOIN, aliases: bool = False) -> DataFrame:
    """Add column ``out``: the key of ``src``, brand-aliased when ``aliases``.

    The alias step reads the key column, so the key is computed once per row.
    """
    df = df.withColumn(out, employer_key(src, rules))
    return df.withColumn(out, brand_alias(out)) if aliases else df


def tidy_company(col: str) -> Column:
    """Posting company names: delete ',', then 'inc', then 'Inc'; trim; keep case."""
    c = f"replace(replace(replace({ident(col)}, ',', ''), 'inc', ''), 'Inc', '')"
    return F.expr(trim_edges_sql(c))
