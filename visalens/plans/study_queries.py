"""Named queries of the two skill studies: approvals and salaries per language, group and skill."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from visalens.operators import petitions, skill_reports, studies
from visalens.plans import common, jobs
from visalens.session import checkpoint_root


def petition_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalised employer's totals beside every job profile of the same employer."""
    totals = petitions.employer_totals(common.clean_petitions(spark, data_dir), aliases=False)
    return studies.petition_profile_join(totals, common.job_profiles(spark, data_dir))


def _approvals(spark, data_dir, tags, tag_col, aliases, once=False, with_group=False) -> DataFrame:
    totals = petitions.employer_totals(common.clean_petitions(spark, data_dir), aliases=aliases)
    return studies.approvals_by_tag(
        totals, common.job_profiles(spark, data_dir), tags, tag_col,
        aliases=aliases, once_per_employer=once, with_group=with_group,
    )


def approvals_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly initial approvals per language through employers whose postings ask for it."""
    return _approvals(spark, data_dir, studies.language_tags(), "language", aliases=False)


def approvals_by_language_once_per_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approvals(spark, data_dir, studies.language_tags(), "language", aliases=False, once=True)


def approvals_by_skill_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approvals(spark, data_dir, studies.skill_group_tags(), "skill_group", aliases=True)


def approvals_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approvals(spark, data_dir, studies.skill_tags(), "skill", aliases=True, with_group=True)


def approvals_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly initial approvals per degree (BS, MS, PHD) through employers whose postings ask for it."""
    return _approvals(spark, data_dir, studies.degree_tags(), "degree", aliases=False)


def skill_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.skill_league_table(approvals_by_skill(spark, data_dir))


def salary_skill_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.salary_skill_join(common.clean_filings(spark, data_dir), common.job_profiles(spark, data_dir))


def salary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.salary_by_tag(salary_skill_join(spark, data_dir), "language")


def salary_by_skill_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.salary_by_tag(salary_skill_join(spark, data_dir), "skill_group")


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.salary_by_tag(salary_skill_join(spark, data_dir), "skill")


def salary_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (degree, salary) pair linking a filing's salary to a degree its employer's postings ask for."""
    return studies.salary_by_tag(salary_skill_join(spark, data_dir), "degree")


def salary_stats_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.salary_stats_by_tag(common.clean_filings(spark, data_dir), common.job_profiles(spark, data_dir))


def salary_stats_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, median and mean salary for each degree that employers' postings ask for."""
    filings, profiles = common.clean_filings(spark, data_dir), common.job_profiles(spark, data_dir)
    stats = studies.salary_stats_by_tag(filings, profiles, [("degree", studies.degree_tags)])
    return stats.drop("level").withColumnRenamed("tag", "degree")


def language_salary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.language_salary_features(salary_skill_join(spark, data_dir))


def skill_pay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less jobs with a language or skill pay than jobs without it in the same role, state and year."""
    return skill_reports.skill_pay_comparison(common.clean_filings(spark, data_dir), common.job_profiles(spark, data_dir))


def skill_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly approvals and expected salary of every language and skill; the CSV report is kept below ``spark.checkpoint.dir``."""
    return jobs.skill_returns(spark, data_dir, f"{checkpoint_root(spark)}/skill_returns/{uuid.uuid4().hex}")
