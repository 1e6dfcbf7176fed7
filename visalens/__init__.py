"""visalens: labour-market analytics on Spark.

The package cleans work-visa petition counts, salary filings and scraped job
postings, keys employers across them by a normalised name, tags postings with
the languages, skills and degrees they ask for, and reports approval rates,
salaries and approvals per skill, data profiles, a salary-versus-approval
regression and a web-page classifier.  Every job is a DataFrame plan.

Layout:
    sources/    table readers and writers (Parquet, CSV, text records, HTML pages)
    functions/  Column-expression builders: employer keys, roles, tag masks, statistics
    operators/  DataFrame -> DataFrame jobs (cleaning, aggregation, joins, models)
    plans/      named queries of (spark, data_dir) and the end-to-end study jobs
    streaming/  Structured Streaming versions of the posting and page ingests
"""

__version__ = "0.1.0"
