"""Study jobs write their outputs, and a rerun replaces them instead of appending."""

import os
import tempfile

import pytest

from visalens.__main__ import named_queries
from visalens.plans import jobs


@pytest.mark.parametrize("name", sorted(jobs.JOBS))
def test_job_writes_and_reruns(spark, sf0001, name):
    out = tempfile.mkdtemp(prefix=f"visalens-{name}-")
    jobs.JOBS[name](spark, sf0001, out)
    written = sorted(os.listdir(out))
    assert written
    if name in ("approval_study", "petition_reports", "salary_rate_study"):
        clean = spark.read.parquet(os.path.join(out, "petitions_clean"))
        n = clean.count()
        assert {"fiscal_year"} <= set(clean.columns)
        assert any(d.startswith("fiscal_year=") for d in os.listdir(os.path.join(out, "petitions_clean")))
        jobs.JOBS[name](spark, sf0001, out)
        assert spark.read.parquet(os.path.join(out, "petitions_clean")).count() == n
    if name == "approval_study":
        reports = [f for f in os.listdir(os.path.join(out, "approvals_by_language")) if f.endswith(".csv")]
        assert len(reports) == 1
    if name == "skill_returns":
        sums = spark.read.parquet(os.path.join(out, "petition_sums"))
        assert sums.count() == sums.select("fiscal_year", "employer").distinct().count() > 0


def test_every_query_is_named():
    names = named_queries()
    for expected in ("approvals_by_language", "clean_petitions", "page_classifier_scoring", "ingest_salary_pages"):
        assert expected in names
