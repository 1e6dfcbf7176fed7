"""Named queries over the petition export: keys, cleaning, profiles and rate reports.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.operators import cleaning, petitions, profiling, salaries
from visalens.plans import common
from visalens.sources import tables

# Defaults of the parameterised reports.
DEFAULT_STATE = "CA"
DEFAULT_INDUSTRY = 54
DEFAULT_TOP_K = 20
DEFAULT_SEARCH = "amazon"
DEFAULT_AUDIT_LIKE = "%amazon%"
DEFAULT_LONG_STATES = ("CA", "NY", "NJ", "TX", "WA")


def _distinct_names(df: DataFrame, col: str = "employer") -> DataFrame:
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def employer_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join key of every distinct petition employer spelling."""
    names = _distinct_names(tables.petitions_raw(spark, data_dir))
    return names.select("employer", K.employer_key("employer", K.JOIN).alias("employer_key"))


def employer_key_petition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petition key (symbols stripped last) of every distinct petition employer spelling."""
    names = _distinct_names(tables.petitions_raw(spark, data_dir))
    return names.select("employer", K.employer_key("employer", K.PETITION).alias("employer_key"))


def brand_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petition key and brand alias of every distinct petition employer spelling."""
    names = _distinct_names(tables.petitions_raw(spark, data_dir))
    keyed = names.select("employer", K.employer_key("employer", K.PETITION).alias("employer_key"))
    return keyed.withColumn("alias", K.brand_alias("employer_key"))


def employer_key_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary key of every distinct filing employer spelling."""
    names = _distinct_names(tables.salary_filings(spark, data_dir))
    return names.select("employer", K.employer_key("employer", K.SALARY).alias("employer_key"))


def employer_key_aggressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier aggressive key of every distinct filing employer spelling."""
    names = _distinct_names(tables.salary_filings(spark, data_dir))
    return names.select("employer", K.employer_key("employer", K.AGGRESSIVE).alias("employer_key"))


def clean_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated petition counts with repaired state codes."""
    return common.clean_petitions(spark, data_dir)


def petition_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step."""
    return cleaning.petition_row_funnel(tables.petitions_raw(spark, data_dir))


def petition_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.petition_distinct_counts(common.clean_petitions(spark, data_dir))


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(common.clean_petitions(spark, data_dir), "state")


def state_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(tables.petitions_raw(spark, data_dir).select("state"), "state")


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_ranges(common.clean_petitions(spark, data_dir), common.clean_filings(spark, data_dir))


def global_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.global_rates(common.clean_petitions(spark, data_dir))


PROFILED_COLUMNS = ("fiscal_year", "initial_approvals", "initial_denials", "continuing_approvals", "continuing_denials", "naics")


def petition_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_summary(common.clean_petitions(spark, data_dir), PROFILED_COLUMNS)


def tax_id_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_consistency(
        tables.petitions_raw(spark, data_dir), "tax_id", "employer", ("tax_id_to_employer", "employer_to_tax_id")
    )


def validate_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = common.clean_petitions(spark, data_dir)
    return profiling.validate_codes(clean.select("state"), tables.state_codes(spark, data_dir))


def rate_by_year_state_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = petitions.rate_by_year_state_employer(common.clean_petitions(spark, data_dir))
    return petitions.most_approvals_first(rates)


def rate_by_year_industry_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.rate_by_year_industry_employer(common.clean_petitions(spark, data_dir))


def overall_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.overall_rate(common.clean_petitions(spark, data_dir), "state")


def overall_rate_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.overall_rate(common.clean_petitions(spark, data_dir), "employer")


def overall_rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.overall_rate(common.clean_petitions(spark, data_dir), "naics")


def yearly_totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.yearly_totals(common.clean_petitions(spark, data_dir), "state")


def approval_trend_by_employer(spark: SparkSession, data_dir: str, employer: str | None = None) -> DataFrame:
    """Yearly trend of one employer; by default the one with most cleaned rows."""
    clean = common.clean_petitions(spark, data_dir)
    target = employer if employer is not None else petitions.most_frequent(clean, "employer")
    return petitions.approval_trend(clean, "employer", target)


def approval_trend_by_state(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return petitions.approval_trend(common.clean_petitions(spark, data_dir), "state", state)


def industry_trend(spark: SparkSession, data_dir: str, naics: int = DEFAULT_INDUSTRY) -> DataFrame:
    return petitions.industry_trend(common.clean_petitions(spark, data_dir), naics)


def industry_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = petitions.rate_by_year_industry_employer(common.clean_petitions(spark, data_dir))
    return petitions.industry_rate_summary(rates)


def rate_box_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = petitions.rate_by_year_state_employer(common.clean_petitions(spark, data_dir))
    return salaries.box_stats(rates.select("fiscal_year", "approval_rate"), ["fiscal_year"], "approval_rate")


def employer_totals(spark: SparkSession, data_dir: str, aliases: bool = False) -> DataFrame:
    return petitions.employer_totals(common.clean_petitions(spark, data_dir), aliases)


def approvals_pivot_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.pivot_approvals(common.clean_petitions(spark, data_dir), "state")


def approvals_pivot_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.pivot_approvals(common.clean_petitions(spark, data_dir), "naics")


def approvals_pivot_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    return petitions.pivot_approvals(common.clean_petitions(spark, data_dir), "employer")


def approvals_long_by_state(spark: SparkSession, data_dir: str, states=DEFAULT_LONG_STATES) -> DataFrame:
    wide = petitions.pivot_approvals(common.clean_petitions(spark, data_dir), "state")
    return petitions.unpivot_years(wide, "state", states)


def top_employers_by_industry(
    spark: SparkSession, data_dir: str, naics: int = DEFAULT_INDUSTRY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    return petitions.top_employers(common.clean_petitions(spark, data_dir), naics, k)


def search_employers(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_SEARCH) -> DataFrame:
    return petitions.search_employers(common.clean_petitions(spark, data_dir), pattern)


def normalization_audit(spark: SparkSession, data_dir: str, like: str = DEFAULT_AUDIT_LIKE) -> DataFrame:
    return petitions.normalization_audit(common.clean_petitions(spark, data_dir), like)
