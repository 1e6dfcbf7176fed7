"""Named queries over salary filings and the salary-versus-approval study."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.operators import cleaning, filing_checks, petitions, profiling, salaries, salary_model, studies
from visalens.plans import common
from visalens.session import checkpoint_root
from visalens.sources import tables
from visalens.sources.salary_pages import ingest_salary_pages as extract_filings


def clean_salary_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete filings keyed by the salary employer key, titles mapped to roles."""
    return common.clean_filings(spark, data_dir)


def name_suffix_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.name_suffix_frequencies(tables.salary_filings(spark, data_dir).select("employer"))


def employer_rates_for_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.salary_rates(spark, data_dir)


def employer_rates_regrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return salaries.employer_rates_regrouped(common.clean_petitions(spark, data_dir))


def median_salary_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    return salaries.median_salary(common.clean_filings(spark, data_dir))


def salary_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.status_shares(tables.salary_filings(spark, data_dir).select("case_status"))


def filings_by_year_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return salaries.filings_by_year_role(common.clean_filings(spark, data_dir))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = common.clean_filings(spark, data_dir).select("year", "job_title", "base_salary")
    return salaries.box_stats(clean, ["year", "job_title"], "base_salary")


def filing_field_count_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filing_field_count_filter(tables.salary_filings(spark, data_dir))


def ingest_salary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed filings extracted from every stored salary search page."""
    return extract_filings(tables.salary_pages(spark, data_dir))


def salary_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year least-squares fit of approval rate on median salary."""
    return salaries.salary_rate_regression(common.clean_filings(spark, data_dir), common.salary_rates(spark, data_dir))


def salary_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = petitions.overall_rate(common.clean_petitions(spark, data_dir), "employer")
    return studies.salary_rate_join(common.clean_filings(spark, data_dir), rates)


def salary_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw filings to regression observations, one row per stage."""
    raw = tables.salary_filings(spark, data_dir)
    clean = common.clean_filings(spark, data_dir)
    rates = common.salary_rates(spark, data_dir)
    # Only groups are counted here, so no median is worked out.
    medians = clean.select("year", "state", "employer").distinct().withColumn("salary_median", F.lit(0))
    obs = salaries.median_rate_observations(medians, rates)

    def count(df: DataFrame, step: int, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(step).alias("step"), F.lit(stage).alias("stage"), "rows"
        )

    joined = obs.agg(F.count(F.lit(1)).alias("joined"), F.count_if(F.col("y") == 0).alias("zero"))
    tail = joined.select(F.inline(F.array(
        F.struct(F.lit(4).alias("step"), F.lit("joined").alias("stage"), F.col("joined").cast("long").alias("rows")),
        F.struct(F.lit(5).alias("step"), F.lit("zero_rate").alias("stage"), F.col("zero").cast("long").alias("rows")),
        F.struct(F.lit(6).alias("step"), F.lit("observations").alias("stage"), (F.col("joined") - F.col("zero")).cast("long").alias("rows")),
    )))
    parts = [
        count(raw, 0, "raw_filings"),
        count(clean, 1, "clean_filings"),
        count(medians, 2, "median_groups"),
        count(rates, 3, "rate_rows"),
        tail,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("step").cast("int"), "stage", "rows")


def salary_filing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty filings with their reasons; checked and quarantined filings are written below ``spark.checkpoint.dir``."""
    out = f"{checkpoint_root(spark)}/salary_filing_checks/{uuid.uuid4().hex}"
    _, quarantine = filing_checks.check_filings(tables.salary_filings(spark, data_dir), tables.state_codes(spark, data_dir), out)
    return quarantine.select("row_index", "reasons")


def expected_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filing should pay; the fitted model and its error are kept below ``spark.checkpoint.dir``."""
    out = f"{checkpoint_root(spark)}/expected_salary_model/{uuid.uuid4().hex}"
    return salary_model.salary_model_job(tables.salary_filings(spark, data_dir), common.job_profiles(spark, data_dir), out)
