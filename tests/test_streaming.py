"""Streaming ingests: final state equals the batch job, and restarts neither lose nor repeat rows."""

import os
import tempfile

from helpers import as_multiset, rows_of
from visalens.operators.profiles import job_profiles
from visalens.sources import tables
from visalens.sources.salary_pages import ingest_salary_pages
from visalens.streaming import pages_stream, profiles_stream


def test_profile_stream_equals_batch(spark, sf0001):
    streamed = profiles_stream.posting_stream_profiles(spark, sf0001)
    batch = job_profiles(tables.postings_raw(spark, sf0001))
    assert as_multiset(rows_of(streamed)) == as_multiset(rows_of(batch))


def test_profile_stream_survives_restart(spark, sf0001):
    raw = tables.postings_raw(spark, sf0001)
    root = tempfile.mkdtemp(prefix="visalens-stream-")
    source, table, ckpt = (os.path.join(root, n) for n in ("source", "profiles", "checkpoint"))
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.mode("overwrite").parquet(os.path.join(source, "part=1"))
    profiles_stream.start_profile_stream(spark, source + "/*", table, ckpt).awaitTermination()
    first = profiles_stream.current_profiles(spark, table)
    final_first = {(r.company, r.role): r for r in first.collect()}
    # A second batch of files arrives; the restarted stream resumes from its checkpoint.
    halves[1].write.mode("overwrite").parquet(os.path.join(source, "part=2"))
    profiles_stream.start_profile_stream(spark, source + "/*", table, ckpt).awaitTermination()
    final = profiles_stream.current_profiles(spark, table)
    assert as_multiset(rows_of(final)) == as_multiset(rows_of(job_profiles(raw)))
    for r in final.collect():
        before = final_first.get((r.company, r.role))
        if before is not None:
            for m in ("language_mask", "skill_mask", "degree_mask"):
                assert before[m] & r[m] == before[m]


def test_page_stream_equals_batch(spark, sf0001):
    streamed = pages_stream.salary_page_stream_ingest(spark, sf0001)
    batch = ingest_salary_pages(tables.salary_pages(spark, sf0001))
    assert streamed.count() > 0
    assert as_multiset(rows_of(streamed.select(*batch.columns))) == as_multiset(rows_of(batch))
