"""Named queries that bring employers of different sources together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.functions.employer_keys import tidy_company
from visalens.operators import employer_matching, petitions, scorecard
from visalens.plans import common
from visalens.sources import tables


def employer_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing employers without petitions beside petition employers whose key is one character away."""
    filings = tables.salary_filings(spark, data_dir).select("employer")
    return employer_matching.near_matches(filings, common.clean_petitions(spark, data_dir).select("employer"))


def employer_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of filings and postings that meet a petition, for each employer key rule."""
    sources = {
        "filings": tables.salary_filings(spark, data_dir).select("employer"),
        "postings": common.decoded_postings(spark, data_dir).filter(F.col("company").isNotNull()).select(tidy_company("company")),
    }
    return employer_matching.match_rates(common.clean_petitions(spark, data_dir).select("employer"), sources)


def employer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals, salaries and asked-for languages and skills of every employer."""
    totals = petitions.employer_totals(common.clean_petitions(spark, data_dir), aliases=False)
    return scorecard.employer_scorecard(totals, common.clean_filings(spark, data_dir), common.job_profiles(spark, data_dir))
