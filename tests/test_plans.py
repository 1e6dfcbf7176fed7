"""Physical plans of the studies: no Python evaluation, no Cartesian product, pruned scans."""

import pytest

from visalens.plans import petition_queries, salary_queries, study_queries

STUDIES = [
    study_queries.approvals_by_language,
    study_queries.approvals_by_skill,
    study_queries.salary_stats_by_tag,
    study_queries.salary_skill_join,
    salary_queries.salary_rate_regression,
    petition_queries.approvals_pivot_by_employer,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", STUDIES, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(petition_queries.overall_rate_by_state(spark, sf001))
    assert "FileScan parquet" in plan
    for unused in ("tax_id", "city", "zip"):
        assert unused not in plan


def test_year_filter_reaches_scan(spark, sf001):
    plan = plan_text(study_queries.approvals_by_language(spark, sf001))
    assert "GreaterThanOrEqual(fiscal_year,20" in plan
