"""The joins behind the studies, and the reports per language, skill group and skill.

Approvals per tag: an employer's initial approvals go to every tag of every
job profile that shares its key.  Rather than materialise the many-to-many
(employer, profile) product and explode it, both sides are first reduced to
one row per key: the petition side already is (``employer_totals``), and the
profile side becomes per-key counts of profiles carrying each tag.  The join
is then one-to-one and the report is a single global aggregation.

Salary per tag: the (filing, profile) pairs are a multiset whose size is the
product of matches.  The pair lists are produced as asked; the statistics
reuse the per-key tag counts as weights, so the product is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.functions import taxonomy as TX
from visalens.functions.roles import harmonized_role
from visalens.functions.sql_text import quote
from visalens.operators import quantiles as Q

YEARS_IN_STUDY = 8  # the approval studies divide by a fixed eight fiscal years


def keyed_profiles(profiles: DataFrame, aliases: bool = False, keep_empty_keys: bool = False) -> DataFrame:
    """Profiles with their employer key.

    Names made only of generic words key to ''; such keys never join unless
    ``keep_empty_keys`` restores the old behaviour in which they all met.
    """
    keyed = K.with_key(profiles, "company", "employer", K.JOIN, aliases)
    return keyed if keep_empty_keys else keyed.filter(F.col("employer") != F.lit(""))


def petition_profile_join(
    totals: DataFrame, profiles: DataFrame, aliases: bool = False, keep_empty_keys: bool = False
) -> DataFrame:
    """Each employer's totals beside every job profile sharing its key."""
    t = totals if keep_empty_keys else totals.filter(F.col("employer") != F.lit(""))
    joined = t.join(keyed_profiles(profiles, aliases, keep_empty_keys), "employer", "inner")
    return joined.select(
        "employer", "initial_approvals", "initial_denials", "applications",
        "company", "role", "language_mask", "skill_mask", "degree_mask",
    )


TagList = Sequence[tuple[str, str | None, str]]


def language_tags() -> list[tuple[str, str | None, str]]:
    """(name, group, SQL condition on the masks) per language."""
    return [(t.name, None, TX.has_bit_sql("language_mask", i)) for i, t in enumerate(TX.LANGUAGES)]


def skill_tags() -> list[tuple[str, str | None, str]]:
    return [(t.name, t.group, TX.has_bit_sql("skill_mask", i)) for i, t in enumerate(TX.SKILLS)]


def degree_tags() -> list[tuple[str, str | None, str]]:
    return [(t.name, None, TX.has_bit_sql("degree_mask", i)) for i, t in enumerate(TX.DEGREES)]


def skill_group_tags() -> list[tuple[str, str | None, str]]:
    return [(g, None, f"(skill_mask & {TX.group_bits(TX.SKILLS, g)}L) != 0") for g in TX.SKILL_GROUPS]


def tag_rows(tags: TagList, level: str | None = None) -> Column:
    """Array of (level, tag, skill_group) structs for the tags a row carries."""
    return leveled_tag_rows([(level, name, group, cond) for name, group, cond in tags])


def leveled_tag_rows(tags: Sequence[tuple[str | None, str, str | None, str]]) -> Column:
    """As ``tag_rows`` for (level, name, group, condition) entries of several levels at once."""
    items = []
    for level, name, group, cond in tags:
        lvl = quote(level) if level else "CAST(NULL AS STRING)"
        grp = quote(group) if group else "CAST(NULL AS STRING)"
        items.append(f"CASE WHEN {cond} THEN named_struct('level', {lvl}, 'tag', {quote(name)}, 'skill_group', {grp}) END")
    return F.expr(f"filter(array({', '.join(items)}), x -> x IS NOT NULL)")


def per_key_tag_counts(keyed: DataFrame, tags: TagList, keys: Sequence[str], level: str | None = None) -> DataFrame:
    """Per key and tag: how many profiles carry the tag (rows without tags vanish)."""
    exploded = keyed.select(*keys, F.inline(tag_rows(tags, level)))
    return exploded.groupBy(*keys, "level", "tag", "skill_group").agg(F.count(F.lit(1)).alias("n"))


def approvals_by_tag(
    totals: DataFrame,
    profiles: DataFrame,
    tags: TagList,
    tag_col: str,
    aliases: bool = False,
    once_per_employer: bool = False,
    n_years: int = YEARS_IN_STUDY,
    with_group: bool = False,
    keep_empty_keys: bool = False,
) -> DataFrame:
    """Initial approvals per year that go with each tag, through shared employer keys.

    Each employer gives its approvals once per (matching profile, tag), or
    once per tag with ``once_per_employer``; the profile side is first
    counted per (key, tag), so the join meets one row per key and tag.
    """
    per_key = per_key_tag_counts(keyed_profiles(profiles, aliases, keep_empty_keys), tags, ["employer"])
    if once_per_employer:
        per_key = per_key.withColumn("n", F.lit(1).cast("long"))
    t = totals if keep_empty_keys else totals.filter(F.col("employer") != F.lit(""))
    joined = t.join(per_key, "employer", "inner")
    out = joined.groupBy("skill_group", "tag").agg(
        (F.sum(F.col("initial_approvals") * F.col("n")).cast("double") / F.lit(float(n_years))).alias("approvals_per_year")
    )
    cols = (["skill_group"] if with_group else []) + [F.col("tag").alias(tag_col), "approvals_per_year"]
    return out.select(*cols)


def skill_league_table(by_skill: DataFrame) -> DataFrame:
    """Skills ranked by approvals within their group (31 rows at most)."""
    rank = F.row_number().over(Window.partitionBy("skill_group").orderBy(F.desc("approvals_per_year"), F.asc("skill")))
    return by_skill.withColumn("rank_in_group", rank.cast("int")).orderBy("skill_group", "rank_in_group")


# --- salary side ----------------------------------------------------------

def keyed_filings(clean_filings: DataFrame) -> DataFrame:
    """Clean filings keyed by the join key of the raw name and the harmonized role."""
    return clean_filings.select(
        "row_index",
        K.employer_key("employer_raw", K.JOIN).alias("employer"),
        harmonized_role("job_title").alias("role"),
        "base_salary",
    ).filter(F.col("employer") != F.lit(""))


def keyed_profile_roles(profiles: DataFrame) -> DataFrame:
    return keyed_profiles(profiles).withColumn("role", harmonized_role("role"))


def salary_skill_join(clean_filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every (filing, profile) pair with the same employer key and role."""
    joined = keyed_filings(clean_filings).join(keyed_profile_roles(profiles), ["employer", "role"], "inner")
    return joined.select(
        "row_index", "company", "employer", "role", "base_salary", "language_mask", "skill_mask", "degree_mask"
    )


def salary_by_tag(pairs: DataFrame, level: str) -> DataFrame:
    """(tag, salary) rows for each set tag of each pair; duplicates kept."""
    if level == "language":
        tags, col = TX.decode("language_mask", TX.LANGUAGES), "language"
    elif level == "skill_group":
        tags, col = TX.decode_groups("skill_mask"), "skill_group"
    elif level == "skill":
        tags, col = TX.decode("skill_mask", TX.SKILLS), "skill"
    elif level == "degree":
        tags, col = TX.decode("degree_mask", TX.DEGREES), "degree"
    else:
        raise ValueError(f"unknown level {level!r}")
    return pairs.select(F.explode(tags).alias(col), "base_salary")


LEVELS = (
    ("language", language_tags),
    ("skill_group", skill_group_tags),
    ("skill", skill_tags),
)


def salary_stats_by_tag(clean_filings: DataFrame, profiles: DataFrame, levels=LEVELS) -> DataFrame:
    """Pairs, distinct salaries, median and mean salary per (level, tag).

    A filing meets every profile of its (key, role); per key the number of
    profiles carrying a tag is its weight.  Filings are counted per (key, role,
    salary), meet those per-key counts, are summed to (level, tag, salary) weights on the map side,
    and the statistics use them, so the pair product is never built; the
    median is an exact weighted quantile over those weights.
    """
    keyed = keyed_profile_roles(profiles)
    # One explode over all levels, so the profiles are derived once.
    all_tags = [(level, name, group, cond) for level, fn in levels for name, group, cond in fn()]
    exploded = keyed.select("employer", "role", F.inline(leveled_tag_rows(all_tags)))
    per_key = exploded.groupBy("employer", "role", "level", "tag").agg(F.count(F.lit(1)).alias("n"))
    counted = keyed_filings(clean_filings).groupBy("employer", "role", "base_salary").agg(F.count(F.lit(1)).alias("filings"))
    filings = counted.join(per_key, ["employer", "role"], "inner")
    weight = F.sum(F.col("n") * F.col("filings")).cast("long").alias("w")
    per_salary = filings.groupBy("level", "tag", "base_salary").agg(weight)
    stats = per_salary.groupBy("level", "tag").agg(
        F.sum("w").cast("long").alias("pairs"),
        F.count(F.lit(1)).cast("long").alias("distinct_salaries"),
        (F.sum(F.col("w") * F.col("base_salary")).cast("double") / F.sum("w")).alias("mean_salary"),
    )
    median = Q.exact_quantiles(per_salary, ["level", "tag"], "base_salary", (0.5,), ("median_salary",), weight="w")
    return stats.join(median.drop("n"), ["level", "tag"], "inner").select(
        "level", "tag", "pairs", "distinct_salaries", "median_salary", "mean_salary"
    )


def salary_rate_join(clean_filings: DataFrame, rates_by_employer: DataFrame) -> DataFrame:
    """Each filing with every raw employer spelling that shares its join key."""
    f = clean_filings.select(
        "row_index", K.employer_key("employer_raw", K.JOIN).alias("employer_key"), "job_title", "base_salary"
    ).filter(F.col("employer_key") != F.lit(""))
    r = rates_by_employer.select(
        "employer", K.employer_key("employer", K.JOIN).alias("employer_key"), "total_approvals", "approval_rate"
    ).filter(F.col("employer_key") != F.lit(""))
    return f.join(r, "employer_key", "inner").select(
        "row_index", "employer_key", "job_title", "base_salary", "employer", "total_approvals", "approval_rate"
    )


def language_salary_features(pairs: DataFrame) -> DataFrame:
    """Nine 0/1 features per pair (bits 8 down to 0 of the language mask), salary as label."""
    feats = [F.when(TX.has_bit("language_mask", b), 1.0).otherwise(0.0) for b in range(len(TX.LANGUAGES) - 1, -1, -1)]
    return pairs.select("row_index", "company", F.col("base_salary").cast("double").alias("label"), F.array(*feats).alias("features"))
