"""File readers and writers: CSV reports, Parquet tables and text records.

Reports are small (one row per state, year or tag) and may be written as a
single CSV file; tables that grow with the input are always written by every
task in parallel.  All writers overwrite, so a rerun after a failure replaces
its output instead of appending to it.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SEPARATOR = "-+*-"
INTEGER = r"\A(0|-?[1-9][0-9]{0,9})\z"


def ticked(name: str) -> str:
    """A column name that may hold dots or spaces, as Spark wants it."""
    return "`" + name.replace("`", "``") + "`"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing what ``path`` held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write CSV with a header.  ``single_file`` is for bounded reports only."""
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("header", header).csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """A report as one CSV file with a header (one task writes it)."""
    write_csv(df, path, header=True, single_file=True)


def whole_number(value: Column) -> Column:
    """Whether a text is exactly how an integer prints, so that the number loses nothing of it.

    Only texts that look like one are cast, as a failed cast costs as much as reading many rows.
    """
    return F.when(value.rlike(INTEGER), value).try_cast("int").cast("string").eqNullSafe(value)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",", infer: bool = False
) -> DataFrame:
    """Read CSV files with headers into one table, binding columns by each file's own header.

    Files may have more, fewer or reordered columns; a column that a file lacks is
    null, and of columns with the same name the first counts.  With a ``schema``
    the declared columns are kept and cast (null where a value does not parse).
    Without one all columns of all files are kept as text; ``infer`` makes those
    integers whose every value is an integer as it prints, so leading zeros and
    thousands commas keep a column text.  Empty values are null.

    Values may hold line breaks inside quotes.  Files are then read by one task
    each; without such values, large files are split.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    first = F.min_by(F.when(F.col("at") == 0, F.col("value")), F.struct("at", "row"))
    tops = lines.withColumn("row", F.monotonically_increasing_id()).groupBy("file").agg(first.alias("header"), F.max(quotes % 2).alias("open"))
    # One row for each file, like Spark's own list of them.
    files = [(r.file, next(csv.reader([r.header.lstrip("\ufeff")], delimiter=sep), []), r.open) for r in tops.orderBy("file").collect()]
    if not files:
        return spark.createDataFrame([], schema or T.StructType([]))
    names = schema.names if schema is not None else list(dict.fromkeys(name for _, found, _ in files for name in found))
    layouts = spark.createDataFrame(
        [(file, [found.index(name) if name in found else None for name in names]) for file, found, _ in files], "file string, places array<int>"
    )

    own = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(len(found) for _, found, _ in files))])
    reader = spark.read.schema(own).option("header", True).option("enforceSchema", True).option("sep", sep).option("escape", '"')
    rows = reader.option("multiLine", any(is_open for _, _, is_open in files)).csv(path)
    rows = rows.select(F.array(*own.names).alias("found"), F.col("_metadata.file_path").alias("file")).join(F.broadcast(layouts), "file")
    # One expression over all columns: a copy for each would make code too long to be compiled.
    rows = rows.select(F.transform("places", lambda place: F.nullif(F.get("found", place), F.lit(""))).alias("values"))
    value = lambda i: F.get("values", F.lit(i))
    if schema is not None:
        return rows.select(*(value(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)))
    numbers = set()
    if infer:
        seen = rows.select(F.transform("values", whole_number).alias("whole")).distinct().select(F.posexplode("whole"))
        numbers = {r.pos for r in seen.groupBy("pos").agg(F.bool_and("col").alias("whole")).filter("whole").collect()}
    return rows.select(*(value(i).cast("int" if i in numbers else "string").alias(name) for i, name in enumerate(names)))


def read_positional(
    spark: SparkSession,
    path: str,
    fields: Sequence[tuple[int, str, T.DataType]],
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read delimited lines and keep fields by position: (index, name, type).

    Each file's header line is skipped when ``header`` is set; a field that
    is missing or does not parse becomes null.
    """
    raw = spark.read.option("header", header).option("sep", sep).option("quote", "").csv(path)
    cols = raw.columns
    out = []
    for index, name, dtype in fields:
        v = F.col(f"`{cols[index]}`") if index < len(cols) else F.lit(None).cast("string")
        out.append((v if isinstance(dtype, T.StringType) else v.try_cast(dtype)).alias(name))
    return raw.select(*out)


def write_records(df: DataFrame, path: str, sep: str = RECORD_SEPARATOR) -> None:
    """Write rows as text records whose fields are separated by ``sep``.

    Each file starts with a header line; fields holding line breaks or the
    separator are quoted so that :func:`read_records` gets them back.
    """
    df.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"').csv(path)


def read_records(spark: SparkSession, path: str, sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Read text records written by :func:`write_records`, skipping each file's header.

    These files quote fields; :func:`read_raw_records` reads files that do not.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_raw_records(spark: SparkSession, path: str, header: str, sep: str = RECORD_SEPARATOR, keep: Sequence[str] = ()) -> DataFrame:
    """Lines of text files as (line, fields), split at every ``sep``; quotes have no meaning.

    Lines equal to ``header`` are left out wherever they stand.  ``keep`` names
    text columns that the folder layout gives, such as ``source_file=a.csv``.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("value", *keep)])
    lines = spark.read.schema(schema).text(path).filter(F.col("value") != header)
    return lines.select(F.col("value").alias("line"), F.split("value", re.escape(sep), -1).alias("fields"), *keep)


def write_in_two(df: DataFrame, sound: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` in one pass as two tables, rows that are ``sound`` and a quarantine of the others; returns both."""
    df.withColumn("table", F.when(sound, "sound").otherwise("quarantine")).write.mode("overwrite").partitionBy("table").parquet(path)
    written = df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField("table", T.StringType())])).parquet(path)
    return tuple(written.filter(F.col("table") == name).drop("table") for name in ("sound", "quarantine"))


def tuple_line(*cols: Column) -> Column:
    """'(a,b,c)' text of the given columns."""
    return F.concat(F.lit("("), F.concat_ws(",", *[c.cast("string") for c in cols]), F.lit(")"))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as a folder of text files, one line per row."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def parse_tuple_lines(lines: DataFrame, fields: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Read '(a,b,c)' lines back: delete every parenthesis, split on commas, name by position."""
    parts = F.split(F.translate(F.col("value"), "()", ""), ",")
    out = []
    for i, (name, dtype) in enumerate(fields):
        v = F.get(parts, i)
        out.append((v if isinstance(dtype, T.StringType) else v.try_cast(dtype)).alias(name))
    return lines.select(*out)


def read_tuple_lines(spark: SparkSession, path: str, fields: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    return parse_tuple_lines(spark.read.text(path), fields)
