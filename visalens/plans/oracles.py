"""DuckDB SQL that states what some queries return, as an independent check.

Each ``<query>.sql`` file beside this module is a self-contained DuckDB query
over the input tables registered as views under their own names.  Tests run
them with DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every .sql file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
