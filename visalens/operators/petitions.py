"""Approval-rate reports over cleaned petitions.

*Initial rate* = sum(initial approvals) / (sum(initial approvals) + sum(initial denials)).
*Total rate* = sum(all approvals) / sum(all approvals and denials).
Rates come from group sums, never from averaging row rates, and a zero
denominator gives null (``try_divide``).

Reports keyed by a normalised employer first sum by the raw name: the map
side combines the rows of a dominant employer before any shuffle, and the
regular-expression key runs once per distinct name instead of once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K

YEARS = tuple(range(2009, 2020))
STUDY_FIRST_YEAR = 2012  # the studies use fiscal years after 2011
TECH_INDUSTRIES = (33, 45, 51, 52, 54)


def initial_rate(approvals: Column | str, denials: Column | str) -> Column:
    a = F.col(approvals) if isinstance(approvals, str) else approvals
    d = F.col(denials) if isinstance(denials, str) else denials
    return F.try_divide(a.cast("double"), (a + d).cast("double"))


def after_2011(df: DataFrame) -> DataFrame:
    return df.filter(F.col("fiscal_year") >= STUDY_FIRST_YEAR)


def _sums(cols: Sequence[str]) -> list[Column]:
    return [F.sum(c).cast("long").alias(c) for c in cols]


def rekeyed_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    rules: K.KeyRules,
    sum_cols: Sequence[str],
    aliases: bool = False,
    raw_col: str = "employer",
    out_col: str = "employer",
) -> DataFrame:
    """Sum ``sum_cols`` by ``group_cols`` plus the key of the raw employer.

    First sums per raw name (map-side combined), then keys each distinct name
    and sums again per key.
    """
    per_name = df.groupBy(*group_cols, raw_col).agg(*_sums(sum_cols))
    keyed = K.with_key(per_name, raw_col, "_key", rules, aliases)
    return keyed.groupBy(*group_cols, F.col("_key").alias(out_col)).agg(*_sums(sum_cols))


def rate_by_year_state_employer(clean: DataFrame) -> DataFrame:
    """Initial rate per (year, state, raw employer) after 2011; null and zero rates dropped."""
    g = after_2011(clean).groupBy("fiscal_year", "state", "employer").agg(
        *_sums(["initial_approvals", "initial_denials"])
    )
    g = g.withColumn("approval_rate", initial_rate("initial_approvals", "initial_denials"))
    return g.filter(F.col("approval_rate") > 0)


def rate_by_year_industry_employer(clean: DataFrame, min_approvals: int = 10) -> DataFrame:
    """Initial rate per (year, naics, aliased employer) for groups with > ``min_approvals``."""
    g = rekeyed_sums(
        after_2011(clean), ["fiscal_year", "naics"], K.PETITION, ["initial_approvals", "initial_denials"], aliases=True
    )
    g = g.withColumn("approval_rate", initial_rate("initial_approvals", "initial_denials"))
    return g.filter((F.col("approval_rate") > 0) & (F.col("initial_approvals") > min_approvals)).select(
        "fiscal_year", "naics", "employer", "initial_approvals", "initial_denials", "approval_rate"
    )


def add_totals(df: DataFrame) -> DataFrame:
    """Add total approvals, total denials (initial + continuing) and their sum per row."""
    return df.withColumns({
        "total_approvals": F.col("initial_approvals") + F.col("continuing_approvals"),
        "total_denials": F.col("initial_denials") + F.col("continuing_denials"),
    }).withColumn("total_applications", F.col("total_approvals") + F.col("total_denials"))


def sorted_report(df: DataFrame, keys: Sequence[Column | str], n: int | None = None) -> DataFrame:
    """Sort on keys of mixed direction (Columns such as ``F.desc('x')``); keep the first n rows if given."""
    out = df.orderBy(*keys)
    return out.limit(n) if n is not None else out


def most_approvals_first(rates: DataFrame) -> DataFrame:
    """Rates by descending approvals.

    Most groups have very few approvals; the other keys keep the sort from
    putting all of those in one task.
    """
    return sorted_report(rates, [F.desc("initial_approvals"), "fiscal_year", "state", "employer"])


def _total_columns() -> dict[str, Column]:
    return {
        "_approvals": F.col("initial_approvals") + F.col("continuing_approvals"),
        "_denials": F.col("initial_denials") + F.col("continuing_denials"),
    }


def _totals(grouped_by: Sequence[str], df: DataFrame) -> DataFrame:
    g = df.withColumns(_total_columns()).groupBy(*grouped_by).agg(
        F.sum("_approvals").cast("long").alias("total_approvals"),
        F.sum("_denials").cast("long").alias("total_denials"),
    )
    return g.withColumn("total_applications", F.col("total_approvals") + F.col("total_denials"))


def overall_rate(clean: DataFrame, dim: str) -> DataFrame:
    """Total approvals, denials, applications and total rate per ``dim`` after 2011."""
    g = _totals([dim], after_2011(clean))
    g = g.withColumn(
        "approval_rate", F.try_divide(F.col("total_approvals").cast("double"), F.col("total_applications").cast("double"))
    )
    return g.orderBy(F.desc("total_applications"), F.asc(dim))


def yearly_totals(clean: DataFrame, dim: str) -> DataFrame:
    """Total approvals, denials and applications per (fiscal year, ``dim``), all years."""
    return _totals(["fiscal_year", dim], clean).orderBy("fiscal_year", F.desc("total_applications"), dim)


def most_frequent(clean: DataFrame, col: str) -> DataFrame:
    """One-row frame with the value of ``col`` on most rows, ties by value ascending."""
    counts = clean.groupBy(col).count()
    return counts.orderBy(F.desc("count"), F.asc(col)).limit(1).select(col)


def _select_value(clean: DataFrame, col: str, value) -> DataFrame:
    if isinstance(value, DataFrame):
        # value is a one-row frame (a bounded side): a semi join keeps the plan lazy.
        return clean.join(F.broadcast(value), on=col, how="left_semi")
    return clean.filter(F.col(col) == F.lit(value))


def approval_trend(clean: DataFrame, dim: str, value) -> DataFrame:
    """Initial sums and rate per year for one employer or state, newest first.

    ``value`` is a literal or a one-row DataFrame holding it.
    """
    g = _select_value(clean, dim, value).groupBy("fiscal_year").agg(
        *_sums(["initial_approvals", "initial_denials"])
    )
    g = g.withColumn("approval_rate", initial_rate("initial_approvals", "initial_denials"))
    return g.orderBy(F.desc("fiscal_year"))


def industry_trend(clean: DataFrame, naics: int = 54) -> DataFrame:
    """Total sums and rate per year for one industry code, newest first."""
    g = _totals(["fiscal_year"], clean.filter(F.col("naics") == F.lit(naics)))
    g = g.withColumn(
        "approval_rate", F.try_divide(F.col("total_approvals").cast("double"), F.col("total_applications").cast("double"))
    )
    return g.orderBy(F.desc("fiscal_year"))


def employer_totals(clean: DataFrame, aliases: bool = False) -> DataFrame:
    """Initial approvals, denials and applications per join key after 2011."""
    g = rekeyed_sums(after_2011(clean), [], K.JOIN, ["initial_approvals", "initial_denials"], aliases=aliases)
    return g.withColumn("applications", F.col("initial_approvals") + F.col("initial_denials"))


def pivot_approvals(clean: DataFrame, dim: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Initial approvals with one column per year, per ``dim``; ``total`` counts nulls as 0.

    ``dim='employer'`` groups by the petition key with brand aliases.  The
    year list is given, so the pivot needs no extra pass to find its values.
    """
    if dim == "employer":
        base = rekeyed_sums(clean, ["fiscal_year"], K.PETITION, ["initial_approvals"], aliases=True)
    else:
        base = clean
    wide = base.groupBy(dim).pivot("fiscal_year", list(years)).agg(F.sum("initial_approvals").cast("long"))
    year_cols = [str(y) for y in years]
    total = F.lit(0).cast("long")
    for y in year_cols:
        total = total + F.coalesce(F.col(f"`{y}`"), F.lit(0).cast("long"))
    wide = wide.withColumn("total", total)
    last = year_cols[-1]
    return wide.orderBy(F.col(f"`{last}`").desc_nulls_last(), F.asc(dim))


def unpivot_years(wide: DataFrame, dim: str, members: Sequence, years: Sequence[int] = YEARS) -> DataFrame:
    """Year columns back to rows (nulls kept) for the chosen ``members`` of ``dim``."""
    chosen = wide.filter(F.col(dim).isin(list(members)))
    return chosen.unpivot(
        dim, [f"`{y}`" for y in years], "fiscal_year", "approvals"
    ).select(dim, F.col("fiscal_year").cast("int").alias("fiscal_year"), F.col("approvals").cast("long"))


def industry_rate_summary(industry_rates: DataFrame, codes: Sequence[int] = TECH_INDUSTRIES) -> DataFrame:
    """Unweighted mean employer rate and summed applications per (year, naics)."""
    return (
        industry_rates.filter(F.col("naics").isin(list(codes)))
        .groupBy("fiscal_year", "naics")
        .agg(
            F.count(F.lit(1)).alias("employers"),
            F.avg("approval_rate").alias("mean_rate"),
            F.sum(F.col("initial_approvals") + F.col("initial_denials")).cast("long").alias("applications"),
        )
    )


def top_employers(clean: DataFrame, naics: int = 54, k: int = 20) -> DataFrame:
    """The ``k`` raw employers with most initial approvals in one industry, with petition keys."""
    g = clean.filter(F.col("naics") == F.lit(naics)).groupBy("employer").agg(
        *_sums(["initial_approvals", "initial_denials"])
    )
    top = g.orderBy(F.desc("initial_approvals"), F.asc("employer")).limit(k)
    return top.select(
        # at most k rows remain, so one window over them is cheap
        F.row_number().over(Window.orderBy(F.desc("initial_approvals"), F.asc("employer"))).alias("rank"),
        "employer",
        K.employer_key("employer", K.PETITION).alias("employer_key"),
        "initial_approvals",
        "initial_denials",
    )


def search_employers(clean: DataFrame, pattern: str = "amazon") -> DataFrame:
    """Raw spellings matching a case-insensitive regex, largest initial approvals first."""
    return (
        clean.filter(F.col("employer").rlike("(?i)" + pattern))
        .groupBy("employer")
        .agg(F.sum("initial_approvals").cast("long").alias("initial_approvals"), F.count(F.lit(1)).alias("petition_rows"))
        .orderBy(F.desc("initial_approvals"), F.asc("employer"))
    )


def normalization_audit(clean: DataFrame, like: str = "%amazon%") -> DataFrame:
    """Distinct (raw name, aliased petition key) pairs whose key matches a LIKE pattern."""
    names = clean.select("employer").distinct()
    keyed = K.with_key(names, "employer", "alias", K.PETITION, aliases=True)
    return keyed.filter(F.col("alias").like(like)).orderBy("alias", "employer")
