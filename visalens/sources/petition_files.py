"""Yearly petition exports: CSV files whose columns differ in number and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.sources.files import read_csv
from visalens.sources.tables import PETITIONS_RAW


def ingest_petition_files(spark: SparkSession, path: str) -> DataFrame:
    """One raw petition table out of all files below ``path``.

    Columns, their order and their types come from the files.  The table has the
    usual columns: one that no file has is null, and counts are text even where
    all of them happen to be plain numbers.
    """
    found = read_csv(spark, path, infer=True)
    column = lambda f: F.col(f.name) if f.name in found.columns else F.lit(None)
    return found.select(*(column(f).cast(f.dataType).alias(f.name) for f in PETITIONS_RAW.fields))
