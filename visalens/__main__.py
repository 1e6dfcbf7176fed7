"""Command line: run a study job, or one named query written as Parquet.

    python -m visalens job approval_study --data /path/to/tables --out /path/to/out
    python -m visalens query approvals_by_language --data /path/to/tables --out /path/to/result
    python -m visalens stream postings --data /path/to/tables --out /path/to/out
"""

from __future__ import annotations

import argparse
import inspect

from visalens.plans import jobs, model_queries, petition_queries, posting_queries, salary_queries, study_queries
from visalens.session import build_session
from visalens.sources import files
from visalens.sources.tables import stream_source
from visalens.streaming import pages_stream, profiles_stream

QUERY_MODULES = (petition_queries, posting_queries, salary_queries, study_queries, model_queries)


def named_queries() -> dict:
    out = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    out["posting_stream_profiles"] = profiles_stream.posting_stream_profiles
    out["salary_page_stream_ingest"] = pages_stream.salary_page_stream_ingest
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="visalens")
    parser.add_argument("kind", choices=["job", "query", "stream"])
    parser.add_argument("name")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="output folder (overwritten)")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--follow", action="store_true", help="keep a stream running instead of catching up and stopping")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"visalens-{args.name}", master=args.master)
    if args.kind == "job":
        jobs.JOBS[args.name](spark, args.data, args.out)
    elif args.kind == "query":
        files.write_table(named_queries()[args.name](spark, args.data), args.out)
    else:
        ckpt = f"{args.out}/_checkpoint"
        if args.name == "postings":
            q = profiles_stream.start_profile_stream(
                spark, stream_source(args.data, "postings_raw"), f"{args.out}/profiles", ckpt, not args.follow
            )
        else:
            q = pages_stream.start_page_stream(
                spark, stream_source(args.data, "salary_pages"), f"{args.out}/filings", ckpt, not args.follow
            )
        q.awaitTermination()
    spark.stop()


if __name__ == "__main__":
    main()
