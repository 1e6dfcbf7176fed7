"""Salary filings extracted from result pages as the pages are fetched.

Extraction is stateless per page (see ``sources.salary_pages``), so the
stream is a plain projection and explode.  The Parquet file sink records
each committed batch in its own metadata log next to the data, and the
source offsets live in the checkpoint: a restart neither loses nor repeats
a page, and readers of the sink folder only see committed files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visalens.session import checkpoint_root, file_stream
from visalens.sources.salary_pages import ingest_salary_pages
from visalens.sources.tables import SALARY_PAGES, stream_source


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    pages = file_stream(spark, max_files_per_trigger).schema(SALARY_PAGES).parquet(source)
    return ingest_salary_pages(pages)


def start_page_stream(
    spark: SparkSession, source: str, filings_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append extracted filings to ``filings_dir``; ``available_now`` stops when caught up."""
    writer = (
        page_stream(spark, source)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", filings_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def salary_page_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every stored page through extraction and read the filings table back.

    Output and stream progress go to a new folder below ``spark.checkpoint.dir``.
    """
    run = os.path.join(checkpoint_root(spark), "salary_page_stream_ingest", uuid.uuid4().hex)
    filings_dir, ckpt = os.path.join(run, "filings"), os.path.join(run, "checkpoint")
    query = start_page_stream(spark, stream_source(data_dir, "salary_pages"), filings_dir, ckpt)
    query.awaitTermination()
    return spark.read.parquet(filings_dir)
