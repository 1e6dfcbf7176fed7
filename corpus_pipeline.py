"""From raw documents to training token ids.

Each stage takes what the one before it kept, and its result is written as
Parquet and read again for the next.  The order puts the cheap filter first and
removes copies before the costlier passage search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visalens.llm import decontamination, near_dedup, quality, sentencepiece_lattice, substring_dedup
from visalens.llm.storage import held_out, table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    model = quality.fit_on_sample(docs, table(spark, data_dir, "labels"), ~held_out())
    return quality.drop_low_quality(docs, model)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with a shingle similarity of 0.8 or more."""
    return near_dedup.drop_near_duplicates(docs, percent=80, width=5)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has."""
    return substring_dedup.remove_repeated_passages(docs, width=50)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of benchmark items; drops documents that consist mostly of them."""
    return decontamination.remove_benchmark_passages(docs, table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and piece ids of each document."""
    return sentencepiece_lattice.encode(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("shared passages", remove_shared_passages),
    ("benchmark items", remove_benchmark_items),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "stage")
    return docs
