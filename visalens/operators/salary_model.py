"""What a filing should pay, by role, state, year and the tags its employer asks for.

The model fits the logarithm of the salary with a Huber loss: a typing error of
two digits is then one row far off, with a bounded pull, instead of one that
outweighs thousands.  Pay differences between states or roles are factors, which
a logarithm turns into sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.functions import taxonomy as TX
from visalens.functions.roles import harmonized_role
from visalens.operators import quantiles as Q
from visalens.operators.cleaning import clean_salary_filings
from visalens.operators.models import assign_parts
from visalens.operators.studies import keyed_profile_roles

CATEGORIES = ("role", "state", "year_name")
TAG_COLUMNS = tuple(f"tag_{i}" for i in range(len(TX.LANGUAGES) + len(TX.SKILLS)))


def model_rows(filings: DataFrame, profiles: DataFrame, seed: int) -> DataFrame:
    """Clean filings with a salary, their features, and the part they belong to.

    The part is a hash of everything but row_index, so a filing that was listed
    twice never stands on both sides.  Tags are those of all profiles with the
    filing's employer key and role; filings without such profiles have none.
    """
    content = [c for c in filings.columns if c != "row_index"]
    rows = clean_salary_filings(filings.withColumn("content", F.xxhash64(F.struct(*content))), keep=["content"]).filter("base_salary > 0")
    rows = rows.select(
        "row_index", "base_salary", "state", F.col("year").cast("string").alias("year_name"), harmonized_role("job_title").alias("role"),
        K.employer_key("employer_raw", K.JOIN).alias("employer"), assign_parts(rows, ["content"], (0.8, 0.2), seed, ("train", "test")).alias("part"),
    )
    masks = keyed_profile_roles(profiles).groupBy("employer", "role").agg(F.bit_or("language_mask").alias("languages"), F.bit_or("skill_mask").alias("skills"))
    met = rows.join(masks, ["employer", "role"], "left").fillna(0, ["languages", "skills"]).fillna("none", ["role"])
    bits = [TX.has_bit("languages", i) for i in range(len(TX.LANGUAGES))] + [TX.has_bit("skills", i) for i in range(len(TX.SKILLS))]
    tags = (bit.cast("double").alias(name) for name, bit in zip(TAG_COLUMNS, bits))
    return met.select("row_index", "part", "base_salary", F.log("base_salary").alias("label"), *CATEGORIES, *tags)


def fit_salary_model(rows: DataFrame) -> PipelineModel:
    """The model of the train rows among ``rows``; what it has not seen of a category later counts as none of them."""
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    steps = [
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *TAG_COLUMNS], outputCol="features"),
        LinearRegression(loss="huber", regParam=0.001, maxIter=100),
    ]
    return Pipeline(stages=steps).fit(rows.filter("part = 'train'"))


def expected_salaries(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """row_index, part, base_salary and expected_salary of every row."""
    # Whatever a later filing looks like, its estimate stays a finite number.
    expected = F.exp(F.greatest(F.least("prediction", F.lit(50.0)), F.lit(-50.0)))
    return model.transform(rows).select("row_index", "part", "base_salary", expected.alias("expected_salary"))


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Median absolute error over the test rows, beside that of giving all of them the train rows' median salary."""
    guess = Q.exact_quantiles(estimates.filter("part = 'train'").select("base_salary"), [], "base_salary", (0.5,), ("median",)).select("median").scalar()
    test = estimates.filter("part = 'test'")
    errors = test.select(F.inline(F.array(
        F.struct(F.lit("model").alias("estimate"), F.abs(F.col("base_salary") - F.col("expected_salary")).alias("error")),
        F.struct(F.lit("median").alias("estimate"), F.abs(F.col("base_salary") - guess).alias("error")),
    )))
    return Q.exact_quantiles(errors, ["estimate"], "error", (0.5,), ("median_error",)).select("estimate", F.col("n").alias("filings"), "median_error")


def salary_model_job(filings: DataFrame, profiles: DataFrame, out_dir: str, seed: int = 17) -> DataFrame:
    """Fits the model, keeps it as out_dir/model, writes the estimates and the held-out error; returns the estimates.

    Tables without train rows give no model and no estimates.
    """
    spark, paths = filings.sparkSession, {name: f"{out_dir}/{name}" for name in ("rows", "model", "estimates", "error")}
    model_rows(filings, profiles, seed).write.mode("overwrite").parquet(paths["rows"])
    rows = spark.read.parquet(paths["rows"])
    if not rows.filter("part = 'train'").head(1):
        return rows.select("row_index", "part", "base_salary", F.lit(None).cast("double").alias("expected_salary")).limit(0)
    model = fit_salary_model(rows)
    model.write().overwrite().save(paths["model"])
    expected_salaries(rows, model).write.mode("overwrite").parquet(paths["estimates"])
    estimates = spark.read.parquet(paths["estimates"])
    held_out_error(estimates).write.mode("overwrite").parquet(paths["error"])
    return estimates
