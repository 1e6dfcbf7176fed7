"""Monthly salary figures for each job search, kept current while result pages arrive.

A page that is fetched again has the same search and html.  The stream remembers
a hash of every page it has seen, so a refetch is recognised however much later
it comes.  New pages give filings, which are counted by search and month of
their submit date, late ones in their own month; the counts of a micro-batch are
added to the results table.  All figures are sums and extremes, so neither the
order of pages nor the size of batches changes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visalens.session import checkpoint_root, file_stream
from visalens.sources.salary_pages import ingest_salary_pages
from visalens.sources.tables import SALARY_PAGES, stream_source
from visalens.streaming.current_table import merge_batch, read_current

KEYS = ("search_title", "year", "month")


def month_figures(pages: DataFrame) -> DataFrame:
    """Figures of the filings in ``pages``, one row per search, year and month; filings without a date are left out."""
    filings = ingest_salary_pages(pages, keys=["search_title"]).filter("submit_date IS NOT NULL")
    return filings.groupBy(*KEYS).agg(
        F.count("*").alias("filings"), F.count("base_salary").alias("salaries"), F.sum("base_salary").alias("total_salary"),
        F.min("base_salary").alias("min_salary"), F.max("base_salary").alias("max_salary"),
    )


def add_figures(rows: DataFrame) -> DataFrame:
    """One row per search and month out of several batches' figures."""
    sums = (F.sum(c).alias(c) for c in ("filings", "salaries", "total_salary"))
    return rows.groupBy(*KEYS).agg(*sums, F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary"))


def start_month_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the results table current; ``available_now`` processes what is there and stops."""
    pages = file_stream(spark, max_files_per_trigger).schema(SALARY_PAGES).parquet(source)
    new = pages.select("search_title", "search_year", "html", F.sha2("html", 256).alias("page")).dropDuplicates(["search_title", "search_year", "page"])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(month_figures(batch), batch_id, table_dir, add_figures)

    writer = new.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(add_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """Filings and the mean, smallest and largest salary of each search and month."""
    mean = F.try_divide("total_salary", "salaries").alias("mean_salary")
    return read_current(spark, table_dir).select(*KEYS, "filings", mean, "min_salary", "max_salary")


def salary_month_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over all stored pages and read the results table.

    Output and stream progress go to a new folder below ``spark.checkpoint.dir``.
    """
    run = os.path.join(checkpoint_root(spark), "salary_month_stream", uuid.uuid4().hex)
    table_dir = os.path.join(run, "months")
    start_month_stream(spark, stream_source(data_dir, "salary_pages"), table_dir, os.path.join(run, "checkpoint")).awaitTermination()
    return current_months(spark, table_dir)
