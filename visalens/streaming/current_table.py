"""A table with one current row for each key, kept by a stream.

Each micro-batch writes the table anew: the rows of the version before it merged
with its own.  A version counts once a marker for it is committed, so readers
never see half of one, and a batch that runs again after a failure starts from
the same earlier version and replaces its own.  The cost of a batch grows with
the table, so this suits tables that are small beside the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame], DataFrame]


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest committed version, or the newest one before a batch."""
    try:
        commits = spark.read.schema("version long").parquet(f"{table_dir}/commits/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (commits if before is None else commits.filter(F.col("version") < before)).agg(F.max("version")).first()[0]


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/versions/{version}"


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, merge: Merge) -> None:
    """Commits version ``batch_id``: ``merge`` makes one row per key of the current rows and the batch's."""
    spark = batch.sparkSession
    known = latest_version(spark, table_dir, before=batch_id)
    rows = batch if known is None else batch.unionByName(spark.read.schema(batch.schema).parquet(version_path(table_dir, known)))
    merge(rows).write.mode("overwrite").parquet(version_path(table_dir, batch_id))
    marker = spark.range(1).select(F.lit(batch_id).cast("long").alias("version"))
    marker.write.mode("overwrite").parquet(f"{table_dir}/commits/{batch_id}")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as the newest committed version has it."""
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no batch has been committed to {table_dir}")
    return spark.read.parquet(version_path(table_dir, version))
