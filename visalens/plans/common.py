"""Shared first stages of the named queries: cleaned petitions, profiles, filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visalens.operators import cleaning, profiles
from visalens.operators.petitions import rate_by_year_state_employer
from visalens.operators.salaries import employer_rates_for_salary
from visalens.sources import tables
from visalens.sources.postings import decode_postings


def clean_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_petitions(tables.petitions_raw(spark, data_dir))


def decoded_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_postings(tables.postings_raw(spark, data_dir))


def job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.job_profiles(tables.postings_raw(spark, data_dir))


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_salary_filings(tables.salary_filings(spark, data_dir))


def salary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-state-employer rates keyed by the salary employer key."""
    return employer_rates_for_salary(rate_by_year_state_employer(clean_petitions(spark, data_dir)))
