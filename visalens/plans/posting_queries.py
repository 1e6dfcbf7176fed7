"""Named queries over scraped postings: decoding, tags, roles and job profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.functions.roles import filing_role, harmonized_role
from visalens.operators import profiles
from visalens.operators import skill_bundles as bundles
from visalens.operators import skill_reports
from visalens.plans import common
from visalens.sources import tables


def decode_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text postings without header rows or byte-literal wrappers."""
    return common.decoded_postings(spark, data_dir)


def tidy_posting_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tidy_posting_companies(common.decoded_postings(spark, data_dir))


def posting_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.posting_roles(common.decoded_postings(spark, data_dir))


def posting_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.posting_mask(common.decoded_postings(spark, data_dir), "language_mask")


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.posting_mask(common.decoded_postings(spark, data_dir), "skill_mask")


def posting_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.posting_mask(common.decoded_postings(spark, data_dir), "degree_mask")


def job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per (company, role) with the OR of its postings' masks."""
    return common.job_profiles(spark, data_dir)


def language_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.language_flags(common.job_profiles(spark, data_dir))


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_records(common.job_profiles(spark, data_dir))


def demand_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.demand_by_role(common.job_profiles(spark, data_dir))


def decode_legacy_skill_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode profile skill masks re-encoded in the older 23-bit layout.

    The masks are derived from the postings (current skill masks mapped to
    their bits in the old layout), then decoded into names and groups, one
    row per profile.
    """
    prof = common.job_profiles(spark, data_dir)
    legacy = prof.select("company", "role", profiles.to_legacy_mask("skill_mask").alias("legacy_mask"))
    return profiles.decode_legacy_skill_masks(legacy, "legacy_mask")


def filing_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = tables.salary_filings(spark, data_dir).select("job_title").filter(F.col("job_title").isNotNull()).distinct()
    return titles.select("job_title", filing_role("job_title").alias("role"))


def harmonized_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting and filing roles brought to one lower-case vocabulary."""
    posting = posting_roles(spark, data_dir).select(F.lit("posting").alias("source"), F.col("role").alias("role_in")).distinct()
    filing = filing_roles(spark, data_dir).select(F.lit("filing").alias("source"), F.col("role").alias("role_in")).distinct()
    both = posting.unionByName(filing)
    return both.withColumn("role", harmonized_role("role_in"))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages and skills that adverts ask for together, with how often and how far above chance."""
    return bundles.skill_bundles(common.decoded_postings(spark, data_dir))


def profile_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the skills each company asks for in each role, one skill group at a time."""
    return skill_reports.profile_skill_lists(common.job_profiles(spark, data_dir))


def skill_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that employers ask for more or less often now than when their profiles were saved."""
    return skill_reports.skill_demand_shift(tables.saved_profiles(spark, data_dir), common.job_profiles(spark, data_dir))
