"""Classifier and lasso: deterministic splits and recovery of planted signals."""

import math

from pyspark.sql import functions as F

from visalens.operators import models
from visalens.plans import model_queries


def test_page_features_parse(spark):
    # Made-up example rows for the test: quoted numbers, '?' and junk.
    from visalens.sources.tables import EXAMPLE_FEATURES, EXAMPLES

    base = ['"1"'] * len(EXAMPLE_FEATURES)
    rows = [
        ("http://a.example/x", 1, "{}", '"business"', '"0.5"', *base, 1),
        ('"http://b.example/y"', 2, "{}", "?", "?", *(['"?"', "junk"] + base[2:]), None),
    ]
    got = {r.url_id: r for r in models.page_features(spark.createDataFrame(rows, EXAMPLES)).collect()}
    assert got[1].category == "business" and got[1].category_score == 0.5 and got[1].avg_link_size == 1.0
    assert got[2].url == "http://b.example/y" and got[2].category == "?" and got[2].category_score == 0.0
    assert got[2].avg_link_size == 0.0 and got[2].common_link_ratio_1 == 0.0 and got[2].label is None


def test_split_is_deterministic_and_proportional(spark):
    df = spark.range(20000).select(F.col("id").alias("url_id"), F.lit(1).alias("label"))
    a = models.example_split(df.repartition(7), seed=5)
    b = models.example_split(df.repartition(3), seed=5)
    assert a.exceptAll(b).count() == 0
    shares = {r.part: r["count"] / 20000 for r in a.groupBy("part").count().collect()}
    for part, frac in zip(models.PARTS, (0.8, 0.1, 0.1)):
        assert abs(shares[part] - frac) < 0.03


def test_classifier_recovers_planted_signal(spark):
    n = 3000
    df = spark.range(n).select(
        F.col("id").alias("url_id"),
        F.concat(F.lit("http://p.example/"), F.col("id").cast("string")).alias("url"),
        F.when(F.col("id") % 3 == 0, "news").otherwise("recreation").alias("category"),
        *[((F.col("id") * (i + 7)) % 101 / 101.0).alias(c) for i, c in enumerate(models.NUMERIC_FEATURES)],
    )
    # The label follows the first number; everything else is noise.
    df = df.withColumn("label", (F.col("category_score") > 0.5).cast("int"))
    prepared = models.prepare_examples(df)
    model, metrics = models.train_classifier(prepared, max_iter=20)
    m = metrics.first()
    assert m.train_rows + m.validation_rows + m.test_rows == n
    assert m.validation_auc > 0.9 and m.test_auc > 0.9 and m.training_seconds > 0
    scored = models.score_examples(df, prepared.features_model, model)
    assert scored.filter(~F.col("correct")).count() / n < 0.2
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_classifier_queries_on_tables(spark, sf001):
    sweep = model_queries.page_classifier_sweep(spark, sf001)
    assert sweep.count() == 12
    chosen = model_queries.page_classifier_grid_search(spark, sf001).first()
    assert chosen.max_iterations in (1, 3, 5, 10) and 0.0 <= chosen.test_auc <= 1.0


def test_lasso_recovers_planted_language_effect(spark):
    n = 4000
    df = spark.range(n).select(
        F.col("id").alias("row_index"), F.lit("Acme").alias("company"),
        F.array(*[(F.shiftright(F.col("id"), b) % 2).cast("double") for b in range(9)]).alias("features"),
    )
    # Salary rises by 20,000 with the first feature (SQL) and by nothing else.
    df = df.withColumn("label", 80000.0 + 20000.0 * F.get("features", 0) + ((F.col("row_index") * 7919) % 1000).cast("double"))
    out = {r.language: r for r in models.language_importance(df).collect()}
    assert len(out) == 10
    assert math.isclose(out["SQL"].coefficient, 20000.0, rel_tol=0.05)
    assert all(abs(out[k].coefficient) < 500 for k in out if k not in ("SQL", "(intercept)"))
    assert out["SQL"].test_mse < 1.05 * 300000  # well under the label variance


def test_lasso_held_out_error_bound(spark, data_root):
    # At sf0.1 the pairs hold tens of thousands of rows; smaller tables can
    # put all hundredfold-typo salaries on one side of the split.
    import os

    features = model_queries.language_salary_features(spark, os.path.join(data_root, "sf0.1"))
    assert features.count() >= 1000
    out = models.language_importance(features).collect()
    assert len(out) == 10 and all(math.isfinite(r.coefficient) for r in out)
    parted = features.withColumn(
        "part", models.assign_parts(features, ["row_index", "company"], (0.8, 0.2), 11, ("train", "test"))
    )
    mean = parted.filter("part = 'train'").agg(F.avg("label")).first()[0]
    baseline = parted.filter("part = 'test'").agg(F.avg((F.col("label") - mean) ** 2)).first()[0]
    assert out[0].test_mse <= 1.05 * baseline
