"""Passwords, keys and tokens in documents, found through a trigram index.

From each rule's regular expression follow sets of trigrams of which every match
contains one.  An inverted index of the documents has a posting for each of those
trigrams that a text contains; intersecting the postings of a set gives the
candidates of a rule, and only they are searched with the expression itself.
Rules that require no trigram, such as runs of hexadecimal digits, search every
document.  All steps are Spark's own functions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visalens.llm.storage import written
from visalens.llm.trigram_query import required


class Rule(NamedTuple):
    """``pattern`` has the syntax that Java and Python share; matches whose ``group`` is shorter than ``least`` do not count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Values assigned to telling names, cloud access keys, and long hexadecimal runs.
BASE_RULES = (Rule("assign", ASSIGNED, 2, 6), Rule("access", "AKIA[A-Z0-9]{16,}"), Rule("hex", "[0-9a-f]{24,}"))
#: Published formats of tokens and keys, and logins inside addresses.
FORMAT_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("login", r"://[^\x00-\x20/:@]+:[^\x00-\x20/:@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def postings(docs: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """(trigram, doc_id) for each of the ``wanted`` trigrams that a text contains, in either case."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in wanted)))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and kinds: the rules whose required trigrams the text has.  Rules without any are left out."""
    ways = [(rule.kind, number, way) for rule in rules for number, way in enumerate(required(rule.pattern) or [])]
    rows = [(trigram, kind, number, len(way)) for kind, number, way in ways for trigram in way]
    if not rows:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    index = postings(docs, sorted({row[0] for row in rows}))
    names = ("trigram", "kind", "way", "size")
    asked = docs.sparkSession.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows))))
    # One row for each trigram of each rule: a table as small as the rules.
    met = index.join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "way", "size").agg(F.count_distinct("trigram").alias("n"))
    return met.filter("n = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def matches(text: Column, rule: Rule, place: int) -> Column:
    """Spans of the leftmost, non-overlapping matches of a rule.

    A text is its matches and the gaps between them, so their lengths give every position.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
    )

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(part["secret"]) >= rule.least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(parts, start, step, lambda seen: seen["spans"])).otherwise(F.array().cast(SPAN))


def secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and spans: every match in the whole text, by start, then in the order of ``rules``.

    A span has start, place (of its rule), end and kind; positions are code points,
    the end is exclusive.  Null and empty texts have none.  Rows that repeat a
    doc_id, or have none, are searched one by one.  Other columns play no part.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Written first: Spark then knows its size, and moves no text to meet a small table.
    found = written(candidates(docs, rules), "secret-candidates").withColumnRenamed("doc_id", "candidate")
    marked = docs.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast(SPAN)
    spans = [
        matches(F.col("text"), rule, place) if required(rule.pattern) is None else F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule, place)).otherwise(none)
        for place, rule in enumerate(rules)
    ]
    return marked.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def secret_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Number of secrets of each base rule per document, a hash of their places, and the places of all secrets.

    A place reads kind:start:end; places are joined by commas.
    """

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base, counts = F.filter("spans", lambda s: s["place"] < len(BASE_RULES)), (count(rule.kind) for rule in BASE_RULES)
    return secrets(docs, rules).select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
