"""Checks of raw salary filings: each faulty one is set aside with its reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.operators import quantiles as Q
from visalens.sources.files import write_in_two

REQUIRED = ("employer", "job_title", "base_salary", "submit_date", "start_date", "year", "month")
#: A salary of more than so many medians is a typing error, such as two digits too many.
TOO_HIGH = 10


def first_copies(filings: DataFrame) -> DataFrame:
    """row_index of the first of all filings that are equal in everything else, null equal to null.

    Copies are merged in every task before the shuffle, so one filing that was
    listed very often does not gather anywhere.
    """
    return filings.groupBy(*(c for c in filings.columns if c != "row_index")).agg(F.min("row_index").alias("row_index")).select("row_index")


def filing_reasons(filings: DataFrame, state_codes: DataFrame) -> DataFrame:
    """``filings`` with reasons: the names of their faults, empty for faultless ones.

    missing: a required value is null.  no_salary: not above 0.  salary_too_high:
    more than ten medians of all salaries.  starts_before_submit.  unknown_state:
    exactly no code of ``state_codes``.  repeat: equal to a filing with a smaller
    row_index.  A null is only ever missing.
    """
    middle = Q.exact_quantiles(filings.select("base_salary"), [], "base_salary", (0.5,), ("median",)).select("median")
    codes = state_codes.select(F.col("code").alias("state"), F.lit(True).alias("known")).distinct()
    firsts = first_copies(filings).withColumn("first", F.lit(True))
    # The codes are a fixed list of some fifty rows.
    joined = filings.join(F.broadcast(codes), "state", "left").join(firsts, "row_index", "left")
    faults = {
        "missing": F.greatest(*(F.col(c).isNull() for c in REQUIRED)),
        "no_salary": F.col("base_salary") <= 0,
        "salary_too_high": F.col("base_salary") > TOO_HIGH * middle.scalar(),
        "starts_before_submit": F.col("start_date") < F.col("submit_date"),
        "unknown_state": F.col("state").isNotNull() & F.col("known").isNull(),
        "repeat": F.col("first").isNull(),
    }
    reasons = F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in faults.items())))
    return joined.select(*filings.columns, reasons.alias("reasons"))


def check_filings(filings: DataFrame, state_codes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes faultless filings and a quarantine of the others, with their reasons, in one pass; returns both."""
    checked, quarantine = write_in_two(filing_reasons(filings, state_codes), F.size("reasons") == 0, out_dir)
    return checked.drop("reasons"), quarantine


def filings_per_reason(quarantine: DataFrame) -> DataFrame:
    """How many filings have each fault."""
    return quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count("*").alias("filings")).orderBy("reason")
