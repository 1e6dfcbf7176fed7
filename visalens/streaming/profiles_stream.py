"""Job profiles kept current while scraped postings arrive as a stream.

Postings are appended as files.  The stream decodes and tags each new row,
and a stateful aggregation keyed by (company, role) ORs the masks into the
state store, so the state is spread over tasks by key and checkpointed with
the stream.  In update mode every micro-batch emits the full current masks
of the profiles it changed, and ``foreachBatch`` merges them into the profiles
table, which has one current row per profile (see ``current_table``).  Masks
only gain bits, so merging is a bitwise OR, and a micro-batch that runs again
after a failure changes nothing.

Restarting with the same checkpoint location resumes after the last
committed batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visalens.operators.profiles import merge_profiles, profile_rows
from visalens.session import checkpoint_root, file_stream
from visalens.sources.postings import decode_postings
from visalens.sources.tables import POSTINGS_RAW, stream_source
from visalens.streaming.current_table import merge_batch, read_current


def profile_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming profiles (update mode) from a folder or file pattern of raw postings."""
    raw = file_stream(spark, max_files_per_trigger).schema(POSTINGS_RAW).parquet(source)
    return merge_profiles(profile_rows(decode_postings(raw)))


def start_profile_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what is there and stops."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, merge_profiles)

    writer = profile_stream(spark, source).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The profiles table: current masks per (company, role)."""
    return read_current(spark, table_dir)


def posting_stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile stream over the postings table to completion and read the result.

    Output and stream progress go to a new folder below ``spark.checkpoint.dir``.
    """
    run = os.path.join(checkpoint_root(spark), "posting_stream_profiles", uuid.uuid4().hex)
    table_dir, ckpt = os.path.join(run, "profiles"), os.path.join(run, "checkpoint")
    query = start_profile_stream(spark, stream_source(data_dir, "postings_raw"), table_dir, ckpt)
    query.awaitTermination()
    return current_profiles(spark, table_dir)
