"""Salary figures per degree against the list of pairs they summarise."""

from pyspark.sql import functions as F

from helpers import as_multiset, rows_of
from visalens.plans import study_queries


def test_salary_stats_by_degree(spark, sf001):
    pairs = study_queries.salary_by_degree(spark, sf001)
    want = pairs.groupBy(pairs.columns[0]).agg(
        F.count("*"), F.countDistinct("base_salary"), F.percentile("base_salary", F.lit(0.5)), F.avg("base_salary")
    )
    got = study_queries.salary_stats_by_degree(spark, sf001)
    assert got.columns == ["degree", "pairs", "distinct_salaries", "median_salary", "mean_salary"]
    assert as_multiset(rows_of(got)) == as_multiset(rows_of(want)) and got.count() > 0
