"""Helpers that write Spark SQL expression text.

Rule-driven expressions (dozens of regular expressions per column) are built
as SQL text and turned into one Column with ``F.expr``: a single parse on the
JVM instead of hundreds of small Column calls from Python.
"""

from __future__ import annotations


def quote(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value`` (raw when possible)."""
    if "'" not in value:
        return "r'" + value + "'"
    if '"' not in value:
        return 'r"' + value + '"'
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def case_first(tests: list[tuple[str, str]], default: str) -> str:
    """CASE WHEN test1 THEN value1 ... ELSE default END (tests are SQL text)."""
    whens = " ".join(f"WHEN {t} THEN {v}" for t, v in tests)
    return f"CASE {whens} ELSE {default} END" if tests else default
