"""Scraped job postings: byte-literal decoding and header-row removal.

The scraper saved every field as the text of a Python bytes literal, such as
``b'Data Analyst'`` or ``b"We\\xe2\\x80\\x99re hiring\\n"``.  Decoding is done
with built-in string functions only:

1. cut exactly the ``b'...'`` or ``b"..."`` wrapper;
2. protect literal ``%`` and ``+`` as ``%25`` and ``%2B``;
3. turn each escaped backslash into ``%5C`` (scanning left to right, so every
   remaining backslash starts a different escape);
4. turn ``\\n \\r \\t`` into ``%0A %0D %09``, ``\\' \\"`` into the quotes and
   ``\\xHH`` into ``%HH``;
5. ``url_decode`` the result, which turns the percent-escaped bytes back into
   UTF-8 text.

Values that are not byte literals (already plain text) pass unchanged, nulls
stay null and ``b''`` gives ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visalens.functions.sql_text import ident, quote

POSTING_FIELDS = ("title", "company", "location", "job_description")
# Escapes of a bytes literal, in the order they are rewritten (regex, replacement).
# An escaped backslash goes first so that every backslash left starts another escape.
ESCAPES = (
    (r"\\\\", "%5C"),
    (r"\\n", "%0A"),
    (r"\\r", "%0D"),
    (r"\\t", "%09"),
    (r"\\'", "'"),
    (r'\\"', '"'),
    (r"\\x([0-9a-fA-F]{2})", "%$1"),
)
# A scraped file's header line, as it appears when read as data.
HEADER_VALUES = ("title", "company", "location", "job description")


def decode_byte_literal_sql(expr: str) -> str:
    """SQL text: plain text of a bytes-literal string; other values unchanged."""
    body = f"substr({expr}, 3, length({expr}) - 3)"
    body = f"replace(replace({body}, '%', '%25'), '+', '%2B')"
    for pattern, replacement in ESCAPES:
        body = f"regexp_replace({body}, {quote(pattern)}, {quote(replacement)})"
    single = f"(startswith({expr}, \"b'\") AND endswith({expr}, \"'\"))"
    double = f"(startswith({expr}, 'b\"') AND endswith({expr}, '\"'))"
    literal = f"(length({expr}) >= 3 AND ({single} OR {double}))"
    return f"CASE WHEN {literal} THEN url_decode({body}) ELSE {expr} END"


def decode_byte_literal(col: str) -> Column:
    return F.expr(decode_byte_literal_sql(ident(col)))


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Remove header lines that were read as data."""
    is_header = F.lit(True)
    for field, header in zip(POSTING_FIELDS, HEADER_VALUES):
        is_header = is_header & F.coalesce(F.col(field) == F.lit(header), F.lit(False))
    return raw.filter(~is_header)


def decode_postings(raw: DataFrame) -> DataFrame:
    """Plain-text postings: headers dropped, byte-literal wrappers removed.

    Columns: title, company, location, description, source_file.  Repeated
    adverts stay repeated; one output row per kept input row.
    """
    return drop_header_rows(raw).select(
        decode_byte_literal("title").alias("title"),
        decode_byte_literal("company").alias("company"),
        decode_byte_literal("location").alias("location"),
        decode_byte_literal("job_description").alias("description"),
        F.col("source_file"),
    )
