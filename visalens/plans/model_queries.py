"""Named queries of the web-page classifier and the language-salary lasso."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visalens.operators import models
from visalens.plans import study_queries
from visalens.sources import tables

SPLIT_SEED = 42


def page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.page_features(tables.examples(spark, data_dir))


def page_example_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return models.example_split(page_features(spark, data_dir), seed=seed)


def _prepared(spark: SparkSession, data_dir: str) -> models.PreparedExamples:
    return models.prepare_examples(page_features(spark, data_dir), seed=SPLIT_SEED)


def page_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    _, metrics = models.train_classifier(prepared)
    prepared.unpersist()
    return metrics


def page_classifier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    sweep = models.parameter_sweep(prepared)
    prepared.unpersist()
    return sweep


def page_classifier_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    _, chosen = models.grid_search(prepared)
    prepared.unpersist()
    return chosen


def page_classifier_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    model, _ = models.grid_search(prepared)
    prepared.unpersist()
    return models.score_examples(page_features(spark, data_dir), prepared.features_model, model)


def language_salary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_queries.language_salary_features(spark, data_dir)


def language_salary_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.language_importance(study_queries.language_salary_features(spark, data_dir))
