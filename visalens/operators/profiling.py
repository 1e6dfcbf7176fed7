"""Data profiles: distinct counts, ranges, frequency tables and consistency checks.

Each profile is one aggregation (or two, for distinct counts), returned in
long form with one row per column or value.  Exact quantiles come from
``operators.quantiles``, which ranks values by range partitions instead of
gathering a column into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.operators import quantiles as Q
from visalens.operators.petitions import after_2011
from visalens.sources.tables import COUNT_COLUMNS


def _long_rows(one_row: DataFrame, rows: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into several rows via ``inline``."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return one_row.select(F.inline(F.array(*structs)))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values per column, one row per column."""
    agg = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    return _long_rows(agg, [[F.lit(c), F.col(c).cast("long")] for c in columns], ["column", "distinct_values"])


def petition_distinct_counts(clean: DataFrame) -> DataFrame:
    """Distinct values per cleaned column plus distinct join keys after 2011 (empty key included)."""
    cols = list(clean.columns)
    per_col = distinct_counts(clean, cols)
    names = after_2011(clean).select("employer").distinct()
    keys = names.select(K.employer_key("employer", K.JOIN).alias("k")).agg(
        F.count_distinct("k").cast("long").alias("distinct_values")
    )
    return per_col.unionByName(keys.select(F.lit("employer_key").alias("column"), "distinct_values"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency table of ``col`` (null is its own value), most common first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.desc("rows"), F.col(col).asc_nulls_last()
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with their row counts, ascending."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).orderBy(col)


def value_ranges(petitions: DataFrame, salaries: DataFrame) -> DataFrame:
    """Minimum and maximum of the petition counts and of base salary."""
    p = petitions.agg(*[f(c).alias(f"{n}_{c}") for c in COUNT_COLUMNS for f, n in ((F.min, "min"), (F.max, "max"))])
    p_long = _long_rows(
        p,
        [[F.lit("petitions"), F.lit(c), F.col(f"min_{c}").cast("long"), F.col(f"max_{c}").cast("long")] for c in COUNT_COLUMNS],
        ["source", "column", "min_value", "max_value"],
    )
    s = salaries.agg(F.min("base_salary").alias("lo"), F.max("base_salary").alias("hi"))
    s_long = s.select(
        F.lit("salaries").alias("source"), F.lit("base_salary").alias("column"),
        F.col("lo").cast("long").alias("min_value"), F.col("hi").cast("long").alias("max_value"),
    )
    return p_long.unionByName(s_long)


def global_rates(clean: DataFrame) -> DataFrame:
    """Initial and continuing approval rate of the whole table."""
    s = clean.agg(*[F.sum(c).cast("double").alias(c) for c in COUNT_COLUMNS])
    return s.select(
        F.try_divide(F.col("initial_approvals"), F.col("initial_approvals") + F.col("initial_denials")).alias("initial_rate"),
        F.try_divide(
            F.col("continuing_approvals"), F.col("continuing_approvals") + F.col("continuing_denials")
        ).alias("continuing_rate"),
    )


SUMMARY_FIELDS = ("non_null", "distinct_values", "mean", "stddev", "min_value", "q1", "median", "q3", "max_value")


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null and distinct counts, mean, sample deviation and exact quartiles per column.

    Counts, moments and extremes come from one aggregation; the quartiles from
    the columns stacked into (column, value) rows and ``exact_quantiles``, so
    no column's values are gathered into one task.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__non_null"),
            F.count_distinct(x).alias(f"{c}__distinct_values"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min_value"),
            F.max(x).alias(f"{c}__max_value"),
        ]
    one = df.agg(*aggs)
    rows = []
    for c in columns:
        rows.append([
            F.lit(c),
            F.col(f"{c}__non_null").cast("long"),
            F.col(f"{c}__distinct_values").cast("long"),
            F.col(f"{c}__mean").cast("double"),
            F.col(f"{c}__stddev").cast("double"),
            F.col(f"{c}__min_value").cast("double"),
            F.col(f"{c}__max_value").cast("double"),
        ])
    main = _long_rows(one, rows, ["column", "non_null", "distinct_values", "mean", "stddev", "min_value", "max_value"])
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    quart = Q.exact_quantiles(stacked, ["column"], "value", (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    return main.join(quart.drop("n"), "column", "left").select("column", *SUMMARY_FIELDS)


def key_consistency(raw: DataFrame, key: str, name: str, labels: tuple[str, str]) -> DataFrame:
    """Does ``key`` identify ``name`` (and the reverse)?  Keys, ambiguous keys, worst fan-out.

    The (key, name) pairs are de-duplicated first, so a dominant value spreads
    over tasks by the pair hash; one grouping-sets aggregation then counts the
    fan-out per key and per name.
    """
    pairs = raw.select(key, name).filter(F.col(key).isNotNull() & F.col(name).isNotNull()).distinct()
    # Both directions in one aggregation over grouping sets: one scan, one shuffle.
    fan = pairs.groupingSets([[key], [name]], key, name).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")
    )
    by_key = F.col("_gid") == 1  # grouped by key, name rolled up
    out = fan.groupBy(F.when(by_key, F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("direction")).agg(
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("ambiguous"),
        F.max("n").cast("long").alias("max_values"),
    )
    # Both directions are reported, also when no row has both values.
    both = raw.sparkSession.createDataFrame([(label,) for label in labels], "direction string")
    return both.join(out, "direction", "left").fillna(0, ["keys", "ambiguous"])


def validate_codes(states: DataFrame, valid: DataFrame, col: str = "state", code_col: str = "code") -> DataFrame:
    """Per distinct observed value: row count and whether it is a valid code.

    ``valid`` is the fixed list of postal codes (56 rows), broadcast.
    """
    counts = states.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    codes = valid.select(F.col(code_col).alias("_code")).distinct()
    joined = counts.join(F.broadcast(codes), counts[col] == codes["_code"], "left")
    return joined.select(col, "rows", F.col("_code").isNotNull().alias("valid")).orderBy(col)


def status_shares(filings: DataFrame) -> DataFrame:
    """Count, total and share (2 decimals, half up) per case status.

    The total is a window sum over the handful of status groups, not a join.
    """
    counts = filings.groupBy("case_status").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy(F.lit(1)))
    out = counts.withColumn("total", total.cast("long"))
    return out.withColumn("share", F.round(F.col("records") / F.col("total"), 2).cast("double")).orderBy(F.desc("records"))


def top_k_per_group(counts: DataFrame, group: str, item: str, score: str, k: int, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` items per group by ``score`` (ties by item), with a ``rank`` column.

    Ranking a whole group in one window would put every distinct item of a
    large group into one task.  Items are first ranked inside hash buckets of
    the group, keeping ``k`` per bucket; every item of the true top ``k`` is
    in its bucket's top ``k``, so the final window sees at most
    ``k * buckets`` rows per group.
    """
    order = [F.desc(score), F.asc(item)]
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).drop("_b", "_r")


def name_suffix_frequencies(df: DataFrame, col: str = "employer", depth: int = 4, k: int = 40) -> DataFrame:
    """The ``k`` commonest words at each of the last ``depth`` positions of a name.

    Words come from splitting the lower-cased name on U+0020 only; position 1
    is the last word.  Words are counted per row (map-side combined) before
    ranking, and the ranking runs per hash bucket first (``top_k_per_group``).
    """
    words = F.filter(F.split(F.lower(F.col(col)), " "), lambda w: w != F.lit(""))
    tail = F.slice(F.reverse(words), 1, depth)
    exploded = df.filter(F.col(col).isNotNull()).select(F.posexplode(tail).alias("p", "word"))
    counts = exploded.groupBy("p", "word").agg(F.count(F.lit(1)).alias("filings"))
    ranked = top_k_per_group(counts, "p", "word", "filings", k)
    return ranked.select(
        (F.col("p") + 1).cast("int").alias("position"), F.col("rank").cast("int"), "word", F.col("filings").cast("long")
    ).orderBy("position", "rank")
