"""Salary filings extracted from stored search-result pages.

Each stored page holds one HTML results table.  Extraction is a set of
built-in expressions over the page column, so pages are processed in
parallel inside whole-stage code generation, one page per row:

* ``regexp_extract_all`` cuts the page into ``tr`` rows and rows into cells;
* the first row's ``th`` cells, trimmed and lower-cased, name the columns,
  so columns bind by header name wherever they sit;
* ``posexplode`` numbers the data rows from 1 within the page;
* cell text loses its tags, gets ``&lt; &gt; &amp;`` decoded and its commas
  deleted; an all-digit cell is a number; dates are MM/DD/YYYY.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = r"(?s)<tr[^>]*>(.*?)</tr>"
HEAD_CELL = r"(?s)<th[^>]*>(.*?)</th>"
DATA_CELL = r"(?s)<td[^>]*>(.*?)</td>"
TAG = r"(?s)<[^>]*>"
DATE_FORMAT = "MM/dd/yyyy"

# Header names (after trimming and lower-casing) and the columns they fill.
HEADER_COLUMNS = (
    ("employer", "employer"),
    ("job title", "job_title"),
    ("base salary", "base_salary"),
    ("location", "location"),
    ("submit date", "submit_date"),
    ("start date", "start_date"),
    ("case status", "case_status"),
)


def cell_text(cell: Column) -> Column:
    """Cell content without tags, entities decoded, commas deleted."""
    t = F.regexp_replace(cell, TAG, "")
    t = F.replace(t, F.lit("&lt;"), F.lit("<"))
    t = F.replace(t, F.lit("&gt;"), F.lit(">"))
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    return F.replace(t, F.lit(","), F.lit(""))


def header_name(cell: Column) -> Column:
    t = F.regexp_replace(cell, TAG, "")
    return F.lower(F.regexp_replace(t, r"^\s+|\s+$", ""))


def page_rows(pages: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per data ``tr`` of each page: its ``keys``, row_number, headers, cells."""
    rows = F.regexp_extract_all(F.col("html"), F.lit(ROW), 1)
    staged = pages.select(*keys, rows.alias("_rows"))
    staged = staged.select(
        *keys,
        F.transform(F.regexp_extract_all(F.get("_rows", 0), F.lit(HEAD_CELL), 1), header_name).alias("_headers"),
        F.filter(F.slice("_rows", 2, F.greatest(F.size("_rows") - 1, F.lit(1))), lambda r: r.contains("<td")).alias("_data"),
    )
    return staged.select(
        *keys, "_headers", F.posexplode("_data").alias("_pos", "_row")
    ).select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("row_number"),
        "_headers",
        F.transform(F.regexp_extract_all(F.col("_row"), F.lit(DATA_CELL), 1), cell_text).alias("_cells"),
    )


def _by_header(name: str) -> Column:
    idx = F.array_position(F.col("_headers"), F.lit(name))
    return F.when(idx > 0, F.get(F.col("_cells"), (idx - 1).cast("int")))


def ingest_salary_pages(pages: DataFrame | Iterable[DataFrame], keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Typed filings from pages (a table, or several to be unioned).

    Columns: those of the page that ``keys`` names, row_number, employer, job_title, base_salary, location,
    submit_date, start_date, case_status, state, year, month.
    """
    if not isinstance(pages, DataFrame):
        pages = reduce(lambda a, b: a.unionByName(b), pages)
    cells = page_rows(pages, keys)
    named = {col: _by_header(head) for head, col in HEADER_COLUMNS}
    salary = named["base_salary"]
    submit = F.try_to_date(named["submit_date"], DATE_FORMAT)
    location = named["location"]
    state = F.nullif(F.regexp_extract(location, r"(\S+)\s*$", 1), F.lit(""))
    return cells.select(
        *keys,
        "row_number",
        named["employer"].alias("employer"),
        named["job_title"].alias("job_title"),
        F.when(salary.rlike(r"^[0-9]+$"), salary.try_cast("long")).alias("base_salary"),
        location.alias("location"),
        submit.alias("submit_date"),
        F.try_to_date(named["start_date"], DATE_FORMAT).alias("start_date"),
        named["case_status"].alias("case_status"),
        state.alias("state"),
        F.year(submit).alias("year"),
        F.month(submit).alias("month"),
    )
