"""Exact quantiles and yearly fits against Spark's own percentile and points on a line."""

import pytest
from pyspark.sql import functions as F

from visalens.operators import profiling, salaries
from visalens.operators.quantiles import exact_quantiles, interval
from visalens.streaming.pages_stream import start_page_stream


@pytest.mark.parametrize("how", ["plain", "cached", "no reuse"])
def test_quartiles_of_many_values(spark, how):
    """150,000 different values in two groups, one of them with a far outlier."""
    value = F.rand(3) * 1000 + F.when(F.col("id") == 7, 1e7).otherwise(0)
    df = spark.range(150_000).select((F.col("id") % 2).alias("g"), value.alias("x"))
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).collect()}
    if how == "cached":
        df = df.cache()
        df.count()
    before = spark.conf.get("spark.sql.exchange.reuse")
    if how == "no reuse":
        spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_quantiles(df, ["g"], "x", (0.25, 0.5, 0.75), ("a", "b", "c")).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
        df.unpersist()
    assert len(got) == 2
    for r in got:
        assert [r.a, r.b, r.c] == pytest.approx(want[r.g], rel=1e-12)
        assert r.n == 75_000


@pytest.mark.parametrize("extreme", [None, 1e12, -1e12])
def test_one_extreme_value_leaves_others_apart(spark, extreme):
    """Salaries spread over a hundred thousand dollars: no interval holds more than a fiftieth of them."""
    value = F.when((F.col("id") == 7) & F.lit(extreme is not None), extreme).otherwise(30_000 + F.rand(5) * 100_000)
    df = spark.range(20_000).select(value.alias("x"))
    lo, hi = df.agg(F.min("x"), F.max("x")).first()
    placed = df.select("x", interval(F.col("x"), F.lit(lo), F.lit(hi)).alias("place")).toPandas().sort_values("x")
    assert placed["place"].is_monotonic_increasing
    assert placed["place"].value_counts().max() < 400


@pytest.mark.parametrize("slope", [0.1, 1 / 3, 2e-7, -0.7])
def test_points_on_a_line_have_no_fit(spark, slope):
    rows = [(2015, 50_000.0 + 1000 * k, 0.2 + slope * (50_000 + 1000 * k)) for k in range(5)]
    fit = salaries.ols_by_group(spark.createDataFrame(rows, "year int, x double, y double")).first()
    assert fit.n == 5 and fit.mean_salary == 52_000
    assert fit.slope is None and fit.p_value is None and fit.significant is None


def test_key_consistency_without_a_usable_pair(spark):
    raw = spark.createDataFrame([(1, None), (None, "A")], "tax_id int, employer string")
    got = sorted(tuple(r) for r in profiling.key_consistency(raw, "tax_id", "employer", ("a", "b")).collect())
    assert got == [("a", 0, 0, None), ("b", 0, 0, None)]


def test_page_stream_takes_all_files_in_one_batch_and_restarts(spark, sf0001, tmp_path):
    """Files that arrive between two runs are read once, and no page of the first run again."""
    pages = spark.read.parquet(f"{sf0001}/salary_pages.parquet")
    source, out, progress = (str(tmp_path / n) for n in ("pages", "filings", "progress"))
    batches = []
    for _ in range(2):
        pages.repartition(3).write.mode("append").parquet(source)
        query = start_page_stream(spark, source, out, progress)
        query.awaitTermination()
        batches.append(len([p for p in query.recentProgress if p["numInputRows"]]))
    from visalens.sources.salary_pages import ingest_salary_pages

    assert batches == [1, 1]
    assert spark.read.parquet(out).count() == 2 * ingest_salary_pages(pages).count()
