"""Spark ML jobs: the evergreen web-page classifier and the language-salary lasso.

Features are prepared once per split with a Pipeline fitted on the training
rows only (category indexing, one-hot encoding, assembling, scaling), then
cached, so parameter sweeps and grid searches refit only the classifier.
Splits are assigned by a seeded hash of the row key rather than
``randomSplit``: the assignment does not depend on partitioning, so it is
the same on every run, cluster size and task retry.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visalens.functions import taxonomy as TX
from visalens.sources.tables import EXAMPLE_FEATURES

NUMERIC_FEATURES = ("category_score", *EXAMPLE_FEATURES)
PARTS = ("train", "validation", "test")
EVERGREEN, EPHEMERAL = "evergreen", "ephemeral"


def unquote(col: str) -> Column:
    return F.replace(F.col(col), F.lit('"'), F.lit(""))


def page_features(examples: DataFrame) -> DataFrame:
    """Typed classifier inputs: unquoted text, numbers with '?' or junk read as 0.0."""
    nums = [F.coalesce(unquote(c).try_cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    return examples.select(
        "url_id", unquote("url").alias("url"), unquote("category").alias("category"), *nums, F.col("label").cast("int")
    )


def unit_hash(cols: Sequence[str], seed: int) -> Column:
    """A deterministic value in [0, 1) from the row key and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def assign_parts(df: DataFrame, key: Sequence[str], fractions: Sequence[float], seed: int, names: Sequence[str]) -> Column:
    u = unit_hash(key, seed)
    total = float(sum(fractions))
    bounds, acc = [], 0.0
    for f in fractions:
        acc += f / total
        bounds.append(acc)
    out = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds[:-1]))):
        out = F.when(u < bound, F.lit(name)).otherwise(out)
    return out


def example_split(features: DataFrame, fractions=(0.8, 0.1, 0.1), seed: int = 42) -> DataFrame:
    """url_id -> part for every labelled example."""
    labelled = features.filter(F.col("label").isNotNull())
    return labelled.select("url_id", assign_parts(labelled, ["url_id"], fractions, seed, PARTS).alias("part"))


def feature_pipeline() -> Pipeline:
    """Category one-hot (unseen categories all 0) plus numbers, scaled to mean 0, deviation 1."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="_cat_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["_cat_idx"], outputCols=["_cat_vec"], dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=["_cat_vec", *NUMERIC_FEATURES], outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
    ])


@dataclass
class PreparedExamples:
    """Split, featurised examples; ``features_model`` was fitted on train only."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame
    features_model: PipelineModel

    def unpersist(self) -> None:
        for df in (self.train, self.validation, self.test):
            df.unpersist()


def prepare_examples(features: DataFrame, fractions=(0.8, 0.1, 0.1), seed: int = 42) -> PreparedExamples:
    labelled = features.filter(F.col("label").isNotNull())
    parted = labelled.withColumn("part", assign_parts(labelled, ["url_id"], fractions, seed, PARTS))
    parted = parted.withColumn("label", F.col("label").cast("double"))
    train_raw = parted.filter(F.col("part") == "train")
    model = feature_pipeline().fit(train_raw)

    def featurise(part: str) -> DataFrame:
        return model.transform(parted.filter(F.col("part") == part)).select("url_id", "label", "features").persist()

    return PreparedExamples(featurise("train"), featurise("validation"), featurise("test"), model)


def classifier(max_iter: int = 5, reg_param: float = 0.0, elastic_net: float = 0.0) -> LogisticRegression:
    # Features are already standardised on the training rows.
    return LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, standardization=False
    )


def auc(model, df: DataFrame) -> float:
    """Area under the ROC curve from predicted probabilities."""
    scored = model.transform(df)
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))


def timed_fit(estimator, df: DataFrame):
    start = time.perf_counter()
    model = estimator.fit(df)
    return model, time.perf_counter() - start


TRAINING_SCHEMA = T.StructType([
    T.StructField("train_rows", T.LongType()),
    T.StructField("validation_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("validation_auc", T.DoubleType()),
    T.StructField("test_auc", T.DoubleType()),
    T.StructField("training_seconds", T.DoubleType()),
])


def train_classifier(prepared: PreparedExamples, max_iter: int = 5, reg_param: float = 0.0, elastic_net: float = 0.0):
    """Fit on train; return (model, one-row metrics DataFrame)."""
    model, seconds = timed_fit(classifier(max_iter, reg_param, elastic_net), prepared.train)
    sizes = [df.count() for df in (prepared.train, prepared.validation, prepared.test)]  # cached parts
    row = (*sizes, auc(model, prepared.validation), auc(model, prepared.test), float(seconds))
    spark = prepared.train.sparkSession
    return model, spark.createDataFrame([row], TRAINING_SCHEMA)


SWEEP = (
    ("max_iterations", (5, 15, 20, 60, 100)),
    ("reg_param", (0.0, 0.01, 0.1, 1.0)),
    ("elastic_net", (0.0, 0.5, 1.0)),
)
DEFAULTS = {"max_iterations": 5, "reg_param": 0.0, "elastic_net": 0.0}


def _settings(**over) -> dict:
    s = dict(DEFAULTS)
    s.update(over)
    return s


def _estimator(s: dict) -> LogisticRegression:
    return classifier(int(s["max_iterations"]), float(s["reg_param"]), float(s["elastic_net"]))


def parameter_sweep(prepared: PreparedExamples, sweep=SWEEP) -> DataFrame:
    """Validation AUC and training time as one setting varies, the rest at defaults."""
    rows = []
    for param, values in sweep:
        for v in values:
            model, seconds = timed_fit(_estimator(_settings(**{param: v})), prepared.train)
            rows.append((param, float(v), auc(model, prepared.validation), float(seconds)))
    schema = "parameter string, value double, validation_auc double, training_seconds double"
    return prepared.train.sparkSession.createDataFrame(rows, schema)


GRID = {
    "max_iterations": (1, 3, 5, 10),
    "reg_param": (0.0, 0.01, 0.1),
    "elastic_net": (0.0, 0.5, 1.0),
}


def grid_search(prepared: PreparedExamples, grid=GRID, parallelism: int = 8):
    """Best validation AUC over the grid (ties to the earlier point); refit, test.

    Returns (model, one-row DataFrame of the chosen settings and AUCs).
    """
    points = [
        {"max_iterations": it, "reg_param": reg, "elastic_net": en}
        for it in grid["max_iterations"] for reg in grid["reg_param"] for en in grid["elastic_net"]
    ]

    def validation_auc(s: dict) -> float:
        return auc(_estimator(s).fit(prepared.train), prepared.validation)

    # Grid points are independent Spark jobs; submitting several at once keeps
    # the executors busy while each small fit waits on its own stages.
    with ThreadPool(max(1, min(parallelism, len(points)))) as pool:
        scores = pool.map(validation_auc, points)
    best = max(range(len(points)), key=lambda i: (scores[i], -i))
    score, s = scores[best], points[best]
    model = _estimator(s).fit(prepared.train)
    row = (int(s["max_iterations"]), float(s["reg_param"]), float(s["elastic_net"]), score, auc(model, prepared.test))
    schema = "max_iterations int, reg_param double, elastic_net double, validation_auc double, test_auc double"
    return model, prepared.train.sparkSession.createDataFrame([row], schema)


def score_examples(features: DataFrame, features_model: PipelineModel, model) -> DataFrame:
    """Probability of evergreen, predicted class and correctness for every example."""
    scored = model.transform(features_model.transform(features))
    p = F.get(vector_to_array("probability"), 1)
    predicted = F.when(p >= 0.5, F.lit(EVERGREEN)).otherwise(F.lit(EPHEMERAL))
    truth = F.when(F.col("label") == 1, F.lit(EVERGREEN)).when(F.col("label") == 0, F.lit(EPHEMERAL))
    return scored.select(
        "url_id", "url", p.alias("probability"), predicted.alias("predicted"),
        F.when(truth.isNotNull(), predicted == truth).alias("correct"),
    )


# --- language importance ---------------------------------------------------

LANGUAGE_FEATURE_NAMES = tuple(t.name for t in reversed(TX.LANGUAGES))


def language_importance(features: DataFrame, seed: int = 11, test_fraction: float = 0.2) -> DataFrame:
    """Lasso (L1 0.1, up to 1,000 iterations) of salary on nine language flags; held-out MSE."""
    parted = features.withColumn(
        "part", assign_parts(features, ["row_index", "company"], (1 - test_fraction, test_fraction), seed, ("train", "test"))
    ).withColumn("features", array_to_vector("features"))
    train = parted.filter(F.col("part") == "train").persist()
    test = parted.filter(F.col("part") == "test")
    model = LinearRegression(
        featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=0.1, maxIter=1000, fitIntercept=True
    ).fit(train)
    mse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="mse").evaluate(model.transform(test))
    train.unpersist()
    rows = [(n, float(c), float(mse)) for n, c in zip(LANGUAGE_FEATURE_NAMES, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept), float(mse)))
    return features.sparkSession.createDataFrame(rows, "language string, coefficient double, test_mse double")
