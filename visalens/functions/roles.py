"""Role vocabularies for postings and salary filings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visalens.functions.sql_text import case_first, ident, quote

# Posting titles: substring tested on the lower-cased title, in this order.
POSTING_ROLE_RULES = (
    ("software", "Software Engineer"),
    ("analy", "Data Analyst"),
    ("scientist", "Data Scientist"),
    ("developer", "Web Developer"),
    ("machine", "Machine Learning Engineer"),
)
POSTING_NO_ROLE = "None"

# Filing titles: case-sensitive prefix tested in this order; the role is the
# mapped value (the prefix itself for all but SOFTWARE).
FILING_ROLE_RULES = (
    ("SOFTWARE", "SOFTWARE ENGINEER"),
    ("WEB DEVELOPER", "WEB DEVELOPER"),
    ("DATA ENGINEER", "DATA ENGINEER"),
    ("DATA SCIENTIST", "DATA SCIENTIST"),
    ("DATA ANALYST", "DATA ANALYST"),
)
FILING_NO_ROLE = "NONE"

# The five named roles, as postings spell them.
NAMED_ROLES = ("Software Engineer", "Web Developer", "Machine Learning Engineer", "Data Scientist", "Data Analyst")


def posting_role(title: str) -> Column:
    """Map a posting title to one of five roles, or 'None'."""
    t = f"lower({ident(title)})"
    tests = [(f"contains({t}, {quote(n)})", quote(r)) for n, r in POSTING_ROLE_RULES]
    return F.expr(case_first(tests, quote(POSTING_NO_ROLE)))


def filing_role(title: str) -> Column:
    """Map a filing job title to one of five roles by prefix, or 'NONE'."""
    t = ident(title)
    tests = [(f"startswith({t}, {quote(p)})", quote(r)) for p, r in FILING_ROLE_RULES]
    return F.expr(case_first(tests, quote(FILING_NO_ROLE)))


def harmonized_role(role: str) -> Column:
    """One vocabulary for both sides: lower-case; ML engineer counts as data engineer."""
    r = f"lower({ident(role)})"
    return F.expr(f"CASE WHEN {r} = 'machine learning engineer' THEN 'data engineer' ELSE {r} END")
