"""Study operators on hand-built rows: rates, pivots, approvals per tag, salary statistics, regression."""

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from helpers import as_multiset, rows_of
from visalens.operators import petitions, salaries, studies
from visalens.plans import petition_queries

CLEAN = "fiscal_year int, employer string, initial_approvals int, initial_denials int, continuing_approvals int, continuing_denials int, naics int, state string"


def test_initial_rate_drops_null_and_zero(spark):
    clean = spark.createDataFrame(
        [(2015, "A", 3, 1, 0, 0, 54, "CA"), (2015, "B", 0, 2, 0, 0, 54, "CA"), (2015, "C", 0, 0, 5, 0, 54, "CA"),
         (2010, "D", 9, 0, 0, 0, 54, "CA")],
        CLEAN,
    )
    rows = petitions.rate_by_year_state_employer(clean).collect()
    assert [(r.employer, r.approval_rate) for r in rows] == [("A", 0.75)]


def test_pivot_unpivot_keeps_sums(spark, sf001):
    clean = petition_queries.clean_petitions(spark, sf001)
    wide = petitions.pivot_approvals(clean, "state")
    states = [r.state for r in wide.select("state").collect()]
    long = petitions.unpivot_years(wide, "state", states)
    by_state = {r.state: r.s for r in long.groupBy("state").agg(F.sum("approvals").alias("s")).collect()}
    totals = {r.state: r.total for r in wide.select("state", "total").collect()}
    raw = {r.state: r.s for r in clean.groupBy("state").agg(F.sum("initial_approvals").alias("s")).collect()}
    assert by_state == totals == raw
    assert wide.filter(F.col("total").isNull()).count() == 0


def test_overall_rates_bounded(spark, sf001):
    for dim in ("state", "employer", "naics"):
        df = petitions.overall_rate(petition_queries.clean_petitions(spark, sf001), dim)
        bad = df.filter((F.col("approval_rate") < 0) | (F.col("approval_rate") > 1)
                        | (F.col("total_applications") != F.col("total_approvals") + F.col("total_denials")))
        assert bad.count() == 0


PROFILES = "company string, role string, language_mask long, skill_mask long, degree_mask long"
TOTALS = "employer string, initial_approvals long, initial_denials long, applications long"


def test_approvals_per_language_counts_each_profile(spark):
    totals = spark.createDataFrame([("acme", 80, 0, 80), ("", 1000, 0, 1000)], TOTALS)
    profiles = spark.createDataFrame(
        [("Acme Inc", "Data Analyst", 4, 0, 0), ("ACME", "Software Engineer", 4 | 1, 0, 0),
         ("Global Data", "Data Analyst", 4, 0, 0)],  # keys to '' and must not join
        PROFILES,
    )
    per_pair = dict(rows_of(studies.approvals_by_tag(totals, profiles, studies.language_tags(), "language")))
    assert per_pair == {"Python": 20.0, "C": 10.0}
    once = dict(rows_of(studies.approvals_by_tag(totals, profiles, studies.language_tags(), "language", once_per_employer=True)))
    assert once == {"Python": 10.0, "C": 10.0}


def test_salary_stats_match_explicit_pairs(spark, sf001):
    from visalens.plans import common

    clean = common.clean_filings(spark, sf001)
    profiles = common.job_profiles(spark, sf001)
    stats = studies.salary_stats_by_tag(clean, profiles).filter(F.col("level") == "language")
    pairs = studies.salary_by_tag(studies.salary_skill_join(clean, profiles), "language")
    explicit = pairs.groupBy(F.col("language").alias("tag")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("base_salary").alias("distinct_salaries"),
        F.median("base_salary").alias("median_salary"), F.avg("base_salary").alias("mean_salary"),
    )
    assert as_multiset(rows_of(stats.drop("level"))) == as_multiset(rows_of(explicit))


def test_box_stats_on_small_groups(spark):
    df = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 3.0, 4.0, 100.0]] + [(2, 5.0)], "g int, v double")
    got = {r.g: r for r in salaries.box_stats(df, ["g"], "v").collect()}
    one = got[1]
    assert (one.n, one.q1, one.median, one.q3) == (5, 2.0, 3.0, 4.0)
    assert (one.lower_whisker, one.upper_whisker, one.outliers) == (1.0, 4.0, 1)
    assert (got[2].n, got[2].q1, got[2].outliers) == (1, 5.0, 0)


def test_ols_matches_spark_ml(spark):
    rows = [(2019, float(x), 0.5 + 0.001 * x + (0.05 if x % 3 == 0 else -0.03)) for x in range(1, 60)]
    rows += [(2018, 1.0, 0.5), (2018, 2.0, 0.6)]  # too few points for a fit
    rows += [(2017, 3.0, 0.5), (2017, 3.0, 0.7), (2017, 3.0, 0.9)]  # constant x
    obs = spark.createDataFrame(rows, "year int, x double, y double")
    fit = {r.year: r for r in salaries.ols_by_group(obs).collect()}
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(obs.filter("year = 2019"))
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="normal").fit(data)
    f = fit[2019]
    assert math.isclose(f.slope, model.coefficients[0], rel_tol=1e-9)
    assert math.isclose(f.intercept, model.intercept, rel_tol=1e-9)
    assert math.isclose(f.r2, model.summary.r2, rel_tol=1e-9)
    assert math.isclose(f.mse, model.summary.meanSquaredError, rel_tol=1e-9)
    assert math.isclose(f.p_value, model.summary.pValues[0], rel_tol=1e-6, abs_tol=1e-12)
    assert f.significant == (f.p_value < 0.05)
    assert math.isclose(f.sensitivity, 0.1 * f.slope) and f.n == 59
    for year in (2017, 2018):
        assert fit[year].slope is None and fit[year].p_value is None and fit[year].n in (2, 3)


@pytest.mark.parametrize("name", ["salary_rate_regression", "salary_row_funnel"])
def test_salary_study_runs(spark, sf001, name):
    from visalens.plans import salary_queries

    df = getattr(salary_queries, name)(spark, sf001)
    assert df.count() > 0


def test_salary_row_funnel_laws(spark, sf001):
    from visalens.plans import salary_queries

    rows = {r.stage: r.rows for r in salary_queries.salary_row_funnel(spark, sf001).collect()}
    assert rows["observations"] == rows["joined"] - rows["zero_rate"]
    assert rows["clean_filings"] <= rows["raw_filings"]
    reg = salary_queries.salary_rate_regression(spark, sf001).agg(F.sum("n")).first()[0]
    assert reg == rows["observations"]


def test_empty_keys_join_only_when_kept(spark):
    totals = spark.createDataFrame([("", 50, 0, 50)], TOTALS)
    profiles = spark.createDataFrame([("Global Data", "Data Analyst", 4, 0, 0)], PROFILES)
    tags = studies.language_tags()
    assert studies.approvals_by_tag(totals, profiles, tags, "language").count() == 0
    kept = dict(rows_of(studies.approvals_by_tag(totals, profiles, tags, "language", keep_empty_keys=True)))
    assert kept == {"Python": 50 / 8}
