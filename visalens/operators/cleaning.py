"""Cleaning of the raw petition export and the salary filings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.functions.roles import filing_role
from visalens.sources.tables import COUNT_COLUMNS

PETITION_COLUMNS = (
    "fiscal_year", "employer", *COUNT_COLUMNS, "naics", "state",
)
# A usable state code holds two adjacent capitals somewhere.
STATE_CODE_PATTERN = "[A-Z][A-Z]"
# State spellings repaired to their postal code.
STATE_REPAIRS = {"NEW YORK": "NY"}


def parse_count(col: Column | str) -> Column:
    """'2,344' -> 2344; null when the text is not an integer."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(","), F.lit("")).try_cast("int")


def drop_incomplete(df: DataFrame, columns=None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def repair_states(df: DataFrame, col: str = "state") -> DataFrame:
    """Keep rows whose state holds two adjacent capitals, then repair known spellings."""
    s = F.col(col)
    repaired = s
    for wrong, right in STATE_REPAIRS.items():
        repaired = F.when(s == F.lit(wrong), F.lit(right)).otherwise(repaired)
    return df.filter(s.rlike(STATE_CODE_PATTERN)).withColumn(col, repaired)


def _complete(raw: DataFrame) -> DataFrame:
    return drop_incomplete(raw.select(*PETITION_COLUMNS))


def _parsed(complete: DataFrame) -> DataFrame:
    parsed = complete.withColumns({c: parse_count(c) for c in COUNT_COLUMNS})
    return drop_incomplete(parsed, COUNT_COLUMNS)


def clean_petitions(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated yearly employer counts with repaired state codes.

    Tax id, city and zip are dropped first, so rows differing only there
    merge in the de-duplication.  Names and states keep their exact text.
    The de-duplication is the only shuffle; it is a distinct aggregate, so
    later filters on its columns (such as the study years) reach the scan,
    and it is partially aggregated on
    the map side, so a dominant employer does not gather into one task.
    """
    return repair_states(_parsed(_complete(raw)).distinct())


def petition_row_funnel(raw: DataFrame) -> DataFrame:
    """Rows after each cleaning step: raw, complete, parsed, distinct, valid_state.

    One scan counts the first three stages; the distinct rows are counted
    by a second aggregation over the de-duplicated rows.  Both are one-row
    aggregates, combined by a union.
    """
    complete_cond = F.lit(True)
    for c in PETITION_COLUMNS:
        complete_cond = complete_cond & F.col(c).isNotNull()
    parsed_cond = complete_cond
    for c in COUNT_COLUMNS:
        parsed_cond = parsed_cond & parse_count(c).isNotNull()
    head = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete_cond).alias("complete"),
        F.count_if(parsed_cond).alias("parsed"),
    )
    distinct = _parsed(_complete(raw)).distinct()
    tail = distinct.agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("state").rlike(STATE_CODE_PATTERN)).alias("valid_state"),
    )
    stages = ["raw", "complete", "parsed"]
    long = head.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"))
        for i, s in enumerate(stages)
    ])))
    long = long.unionByName(tail.select(F.inline(F.array(
        F.struct(F.lit(3).alias("step"), F.lit("distinct").alias("stage"), F.col("distinct").cast("long").alias("rows")),
        F.struct(F.lit(4).alias("step"), F.lit("valid_state").alias("stage"), F.col("valid_state").cast("long").alias("rows")),
    ))))
    # Five rows: a global window is cheap here.
    prev = F.lag("rows").over(Window.orderBy("step"))
    return long.withColumn("removed", F.coalesce(prev - F.col("rows"), F.lit(0)).cast("long"))


# --- salary filings -------------------------------------------------------

SALARY_REQUIRED = ("employer", "job_title", "base_salary", "case_status", "state", "year", "month")


def clean_salary_filings(filings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Complete filings with the salary employer key and the filing role.

    ``employer`` is the salary-style key, ``employer_raw`` the name as filed
    (later joins key from it with other rule sets), ``job_title`` the role.
    Repeated filings stay: each is its own row_index.  ``keep`` names further
    columns to pass on.
    """
    return drop_incomplete(filings, SALARY_REQUIRED).select(
        "row_index",
        K.employer_key("employer", K.SALARY).alias("employer"),
        F.col("employer").alias("employer_raw"),
        filing_role("job_title").alias("job_title"),
        "base_salary", "case_status", "state", "year", "month", *keep,
    )


def filing_line(filings: DataFrame) -> Column:
    """A filing rendered as its comma-separated line, null as an empty field."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in filings.columns]
    return F.concat_ws(",", *fields)


def field_count(line: Column) -> Column:
    """Pieces of a line split on every ',', trailing empty pieces dropped."""
    return F.size(F.split(F.regexp_replace(line, ",+$", ""), ","))


def filing_field_count_filter(filings: DataFrame, expected: int = 11) -> DataFrame:
    """Per filing, the field count of its text line and whether it is complete."""
    n = field_count(filing_line(filings))
    return filings.select("row_index", n.cast("int").alias("fields"), (n == expected).alias("kept"))
