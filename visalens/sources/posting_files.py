"""Posting files as the scraper saves them: one advert a line, fields parted by ``-+*-``.

The scraper never quotes, so a field may begin with a quotation mark, and a line
break inside a field breaks the record.  Lines that do not have exactly the four
fields go to a quarantine table with the file they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.sources.files import RECORD_SEPARATOR, read_raw_records, write_in_two
from visalens.sources.postings import HEADER_VALUES, decode_byte_literal

HEADER_LINE = RECORD_SEPARATOR.join(HEADER_VALUES)
FIELDS = ("title", "company", "location", "description")


def ingest_posting_files(spark: SparkSession, path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Postings and malformed lines of all files below ``path``, written below ``out_dir`` in one pass.

    ``path`` has a folder source_file=<name> for each scraped file.  Postings have
    title, company, location, description (without their byte-literal wrappers;
    empty fields stay empty) and source_file, one row for each line.  Malformed
    lines have line and source_file.
    """
    lines = read_raw_records(spark, path, HEADER_LINE, keep=["source_file"])
    whole = F.size("fields") == len(FIELDS)
    named = lines.select(*(F.when(whole, F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(FIELDS)), "source_file", F.when(~whole, F.col("line")).alias("line"))
    decoded = named.select(*(decode_byte_literal(name).alias(name) for name in FIELDS), "source_file", "line")
    postings, malformed = write_in_two(decoded, F.col("line").isNull(), out_dir)
    return postings.drop("line"), malformed.select("line", "source_file")
