"""Exact quantiles without gathering a group into one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer in one task, so a group holding a large share of the rows (a year, a
whole column) lands on one executor.  Here the work stays distributed:

1. values are counted per (group, value), map-side combined;
2. every value falls into an interval between the smallest and the largest
   value of its group, a pure function of the data, so a recomputed or cached
   input gives the same intervals (see ``interval``);
3. running totals of the intervals tell which of them hold a wanted position;
   only the values of those few are ranked and picked.

Linear interpolation at 0-based position (n - 1) * p gives the quartiles and
the median; the lower median is the value at position ceil(n / 2) - 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_qgroup"
#: A group has at most twice as many intervals.
BUCKETS = 4096
#: Intervals still tell values apart that lie this share of the group's range from its ends.
NEAREST = 2.0**-40


def _with_group(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def interval(value: Column, least: Column, most: Column) -> Column:
    """Number of the interval that holds ``value``; larger values never have a smaller one.

    It is the sum of two numbers that both grow with the value: one counts equal steps
    from end to end, the other steps that double with the distance from either end.
    The first parts evenly spread values.  The second parts values that a single
    extreme one would otherwise press into one interval.
    """
    share = (value - least) / (most - least)
    doublings = F.log2(share + NEAREST) - F.log2(1 - share + NEAREST)
    steps = F.floor(share * BUCKETS) + F.floor((doublings / (-2 * math.log2(NEAREST)) + 0.5) * BUCKETS)
    return F.when(most > least, steps).otherwise(0)


def value_spans(df: DataFrame, keys: Sequence[str], col: str, wanted: Sequence[Column], weight: str | None = None) -> DataFrame:
    """Per (keys, value) near a wanted position: its count, the first sorted position it covers, and group size _n.

    ``wanted`` are 0-based positions, as expressions of _n.
    """
    w = F.col(weight) if weight else F.lit(1)
    value = F.col(col).cast("double")
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.sum(w).cast("long").alias("_c"))
    extremes = counts.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.sum("_c").alias("_n"))
    placed = counts.join(extremes, list(keys)).withColumn("_bucket", interval(value, F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")
    totals = placed.groupBy(*keys, "_n", "_bucket").agg(F.sum("_c").alias("_total"))
    # A bounded number of rows for each group: how many values lie before each interval.
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    holds = [(F.col("_offset") <= p) & (p < F.col("_offset") + F.col("_total")) for p in wanted]
    near = placed.join(offsets.filter(reduce(or_, holds)).select(*keys, "_bucket", "_offset"), [*keys, "_bucket"])
    running = Window.partitionBy(*keys, "_bucket").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    return near.select(*keys, col, "_c", (F.col("_offset") + F.sum("_c").over(running) - F.col("_c")).alias("_start"), "_n")


def _value_at(index: Column, col: str) -> Column:
    inside = (F.col("_start") <= index) & (index < F.col("_start") + F.col("_c"))
    return F.max(F.when(inside, F.col(col)))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Per group: n and the linear-interpolation quantile of ``col`` for each p (as doubles)."""
    df, keys = _with_group(df, keys)
    positions = [(F.col("_n") - 1).cast("double") * F.lit(float(p)) for p in probs]
    below = [F.floor(pos).cast("long") for pos in positions]
    spans = value_spans(df, keys, col, below + [lo + 1 for lo in below], weight)
    aggs = [F.first("_n").alias("n")]
    for pos, lo, name in zip(positions, below, names):
        aggs += [_value_at(lo, col).alias(f"_{name}_lo"), _value_at(lo + 1, col).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
    g = spans.groupBy(*keys).agg(*aggs)
    out = [*keys, F.col("n").cast("long").alias("n")]
    for name in names:
        lo, hi, frac = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col(f"_{name}_frac")
        out.append(F.when(frac > 0, lo + (hi - lo) * frac).otherwise(lo).alias(name))
    result = g.select(*out)
    return result.drop(_GROUP) if _GROUP in keys else result


def exact_lower_median(df: DataFrame, keys: Sequence[str], col: str, name: str = "median") -> DataFrame:
    """Per group: the smallest value with at least half of the group at or below it."""
    df, keys = _with_group(df, keys)
    index = F.ceil(F.col("_n") / 2.0).cast("long") - 1
    spans = value_spans(df, keys, col, [index])
    result = spans.groupBy(*keys).agg(_value_at(index, col).alias(name))
    return result.drop(_GROUP) if _GROUP in keys else result
