"""Declared schemas of the input tables and their readers.

Every table is read with its declared schema, so columns bind by name, no
inference pass runs, and only the columns a plan uses reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNT_COLUMNS = ("initial_approvals", "initial_denials", "continuing_approvals", "continuing_denials")

PETITIONS_RAW = _schema(
    ("fiscal_year", I), ("employer", S),
    *[(c, S) for c in COUNT_COLUMNS],
    ("naics", I), ("tax_id", I), ("state", S), ("city", S), ("zip", S),
)

SALARY_FILINGS = _schema(
    ("row_index", L), ("employer", S), ("job_title", S), ("base_salary", L), ("location", S),
    ("submit_date", D), ("start_date", D), ("case_status", S), ("state", S), ("year", I), ("month", I),
)

SALARY_PAGES = _schema(
    ("page_id", L), ("search_title", S), ("search_year", I), ("fetched_at", TS), ("html", S),
)

POSTINGS_RAW = _schema(
    ("title", S), ("company", S), ("location", S), ("job_description", S), ("source_file", S),
)

EXAMPLE_FEATURES = (
    "avg_link_size", "common_link_ratio_1", "common_link_ratio_2", "common_link_ratio_3",
    "common_link_ratio_4", "compression_ratio", "embed_ratio", "frame_based", "frame_tag_ratio",
    "has_domain_link", "html_ratio", "image_ratio", "is_news", "link_word_score",
    "non_markup_chars", "number_of_links", "url_word_count", "spelling_error_ratio",
)

EXAMPLES = _schema(
    ("url", S), ("url_id", L), ("boilerplate", S), ("category", S), ("category_score", S),
    *[(c, S) for c in EXAMPLE_FEATURES],
    ("label", I),
)

STATE_CODES = _schema(("code", S), ("name", S), ("kind", S))

# Job profiles saved earlier, with skills in the older 23-bit layout.
SAVED_PROFILES = _schema(("profile_id", L), ("company", S), ("role", S), ("skill_mask", L), ("degree_mask", L))

SCHEMAS = {
    "petitions_raw": PETITIONS_RAW,
    "salary_filings": SALARY_FILINGS,
    "salary_pages": SALARY_PAGES,
    "postings_raw": POSTINGS_RAW,
    "examples": EXAMPLES,
    "state_codes": STATE_CODES,
    "saved_profiles": SAVED_PROFILES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern for a file stream over table ``name``.

    A file stream watches a folder; the trailing glob lets the table be one
    Parquet file or a folder of part files, and new parts are picked up.
    """
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def petitions_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "petitions_raw")


def salary_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_filings")


def salary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_pages")


def postings_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings_raw")


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "examples")


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_codes")


def saved_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_profiles")


def register_views(spark: SparkSession, data_dir: str, names=None) -> list[str]:
    """Register input tables as temporary views for ad hoc SQL; returns the view names."""
    chosen = list(names or SCHEMAS)
    for name in chosen:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return chosen
