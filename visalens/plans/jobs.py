"""End-to-end study jobs that read the input tables and write their outputs.

Each job writes below ``out_dir`` and overwrites what an earlier run left
there, so a rerun after a failure replaces its outputs instead of appending.
Intermediate tables are written once and read back by the later steps: the
written table is the hand-over point, and it cuts the lineage so a lost
executor recomputes from the table rather than from the raw inputs.
Bounded reports (one row per language, state, year or tag) are written as a
single CSV file; tables that grow with the input are written in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.operators import cleaning, models, petitions, profiles, salaries, skill_reports, studies
from visalens.sources import files, tables
from visalens.sources.postings import decode_postings
from visalens.sources.salary_pages import ingest_salary_pages


def _path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def _write_and_read(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    files.write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def clean_petitions_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean the petition export, write it partitioned by fiscal year, report the funnel."""
    raw = tables.petitions_raw(spark, data_dir)
    files.write_report(cleaning.petition_row_funnel(raw), _path(out_dir, "petition_row_funnel"))
    return _write_and_read(cleaning.clean_petitions(raw), _path(out_dir, "petitions_clean"), ["fiscal_year"])


def profiles_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Decode postings (text records), build and write the profiles table and its record lines."""
    decoded = decode_postings(tables.postings_raw(spark, data_dir))
    files.write_records(decoded, _path(out_dir, "postings_decoded"))
    prof = _write_and_read(profiles.merge_profiles(profiles.profile_rows(decoded)), _path(out_dir, "profiles"))
    profiles.write_profile_records(prof, _path(out_dir, "profile_records"))
    return prof


def approval_study(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Approvals per language, skill group and skill, from the raw petitions and postings."""
    clean = clean_petitions_job(spark, data_dir, out_dir)
    prof = profiles_job(spark, data_dir, out_dir)
    plain = petitions.employer_totals(clean, aliases=False)
    aliased = petitions.employer_totals(clean, aliases=True)
    files.write_csv(studies.petition_profile_join(plain, prof), _path(out_dir, "petition_profile_join"))
    files.write_report(
        studies.approvals_by_tag(plain, prof, studies.language_tags(), "language"),
        _path(out_dir, "approvals_by_language"),
    )
    files.write_report(
        studies.approvals_by_tag(aliased, prof, studies.skill_group_tags(), "skill_group", aliases=True),
        _path(out_dir, "approvals_by_skill_group"),
    )
    by_skill = studies.approvals_by_tag(aliased, prof, studies.skill_tags(), "skill", aliases=True, with_group=True)
    # One CSV report per skill group: a folder per group value.
    by_skill.coalesce(1).write.mode("overwrite").partitionBy("skill_group").option("header", True).csv(
        _path(out_dir, "approvals_by_skill")
    )


def petition_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Rate, total and pivot reports of the cleaned petitions."""
    clean = clean_petitions_job(spark, data_dir, out_dir)
    rates = petitions.rate_by_year_state_employer(clean)
    files.write_report(petitions.most_approvals_first(rates), _path(out_dir, "rate_by_year_state_employer"))
    for dim, name in (("state", "state"), ("employer", "employer"), ("naics", "industry")):
        files.write_report(petitions.overall_rate(clean, dim), _path(out_dir, f"overall_rate_by_{name}"))
        files.write_report(petitions.pivot_approvals(clean, dim), _path(out_dir, f"approvals_pivot_by_{name}"))


def salary_rate_study(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Does an employer's median salary predict its approval rate?  Yearly fits."""
    clean = clean_petitions_job(spark, data_dir, out_dir)
    filings = _write_and_read(
        cleaning.clean_salary_filings(tables.salary_filings(spark, data_dir)), _path(out_dir, "salaries_clean")
    )
    rates = _write_and_read(
        salaries.employer_rates_for_salary(petitions.rate_by_year_state_employer(clean)), _path(out_dir, "salary_rates")
    )
    medians = _write_and_read(salaries.exact_median_salary(filings), _path(out_dir, "salary_medians"))
    files.write_report(medians, _path(out_dir, "salary_medians_csv"))
    obs = salaries.median_rate_observations(medians, rates)
    files.write_report(
        obs.groupBy("year").agg(F.count(F.lit(1)).alias("observations"), F.count_if(F.col("y") == 0).alias("zero_rate")),
        _path(out_dir, "observations_per_year"),
    )
    fit = salaries.ols_by_group(obs.filter("y != 0"), "year")
    files.write_table(fit, _path(out_dir, "salary_rate_regression"))


def salary_skill_study(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Salary per language, skill group and skill, from the raw filings and postings."""
    prof = profiles_job(spark, data_dir, out_dir)
    filings = cleaning.clean_salary_filings(tables.salary_filings(spark, data_dir))
    pairs = _write_and_read(studies.salary_skill_join(filings, prof), _path(out_dir, "salary_skill_join"))
    for level in ("language", "skill_group", "skill"):
        files.write_csv(studies.salary_by_tag(pairs, level), _path(out_dir, f"salary_by_{level}"))
    files.write_report(studies.salary_stats_by_tag(filings, prof), _path(out_dir, "salary_stats_by_tag"))


def skill_returns(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Approvals and salaries of every language and skill side by side, from the raw tables to one CSV report."""
    # Summed and written per raw name: both totals then read few rows, and keys are made for names instead of petitions.
    clean = petitions.after_2011(cleaning.clean_petitions(tables.petitions_raw(spark, data_dir)))
    sums = [F.sum(c).alias(c) for c in ("initial_approvals", "initial_denials")]
    clean = _write_and_read(clean.groupBy("fiscal_year", "employer").agg(*sums), _path(out_dir, "petition_sums"))
    # Clean filings have salaries.  Said as a plain condition, it lets the median and the counts share one scan.
    filings = cleaning.clean_salary_filings(tables.salary_filings(spark, data_dir)).filter("base_salary IS NOT NULL")
    prof = _write_and_read(profiles.job_profiles(tables.postings_raw(spark, data_dir)), _path(out_dir, "profiles"))
    by_language = studies.approvals_by_tag(petitions.employer_totals(clean, aliases=False), prof, studies.language_tags(), "language")
    by_skill = studies.approvals_by_tag(petitions.employer_totals(clean, aliases=True), prof, studies.skill_tags(), "skill", aliases=True)
    report = skill_reports.skill_return_report(by_language, by_skill, studies.salary_stats_by_tag(filings, prof))
    files.write_report(report, _path(out_dir, "skill_returns"))
    return spark.read.schema(report.schema).option("header", True).csv(_path(out_dir, "skill_returns"))


def page_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Extract filings from every stored search page into one filings table."""
    files.write_table(ingest_salary_pages(tables.salary_pages(spark, data_dir)), _path(out_dir, "filings_from_pages"))


def page_classifier(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Train, tune and keep the evergreen classifier; score every example."""
    features = models.page_features(tables.examples(spark, data_dir))
    prepared = models.prepare_examples(features)
    _, metrics = models.train_classifier(prepared)
    files.write_report(metrics, _path(out_dir, "page_classifier_training"))
    model, chosen = models.grid_search(prepared)
    files.write_report(chosen, _path(out_dir, "page_classifier_grid_search"))
    prepared.features_model.write().overwrite().save(_path(out_dir, "page_features_model"))
    model.write().overwrite().save(_path(out_dir, "page_classifier_model"))
    files.write_table(models.score_examples(features, prepared.features_model, model), _path(out_dir, "page_scores"))
    prepared.unpersist()


JOBS = {
    "approval_study": approval_study,
    "petition_reports": petition_reports,
    "salary_rate_study": salary_rate_study,
    "salary_skill_study": salary_skill_study,
    "skill_returns": skill_returns,
    "page_ingest": page_ingest,
    "page_classifier": page_classifier,
}
