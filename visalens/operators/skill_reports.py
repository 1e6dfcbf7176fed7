"""Reports that help to choose a skill: what it returns, how its pay compares, and how demand for it moved.

Tags are fixed vocabularies, so every report but the company lists has one row
per tag, zeros kept, whatever the input holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.functions import taxonomy as TX
from visalens.functions.roles import harmonized_role
from visalens.operators import studies
from visalens.operators.profiles import LEGACY_BIT_OF

LEVELS = (("language", TX.LANGUAGES, "language_mask"), ("skill", TX.SKILLS, "skill_mask"))


def _tag_flags(flag) -> Column:
    """Array of (level, tag, carried) for all languages and skills; ``flag(mask, bit)`` fills ``carried``."""
    return F.array(*[
        F.struct(F.lit(level).alias("level"), F.lit(t.name).alias("tag"), flag(mask, bit).alias("carried"))
        for level, tags, mask in LEVELS for bit, t in enumerate(tags)
    ])


def _every_tag(df: DataFrame) -> DataFrame:
    """(level, tag) of all languages and skills."""
    return df.sparkSession.range(1).select(F.inline(_tag_flags(lambda mask, bit: F.lit(True)))).drop("carried")


def profile_skill_lists(profiles: DataFrame) -> DataFrame:
    """Per company, role and skill group the names of the skills asked for, in bit order; empty lists are left out."""
    groups = F.array(*[
        F.struct(F.lit(g).alias("skill_group"), TX.decode("skill_mask", TX.SKILLS, g).alias("skills")) for g in TX.SKILL_GROUPS
    ])
    return profiles.select("company", "role", F.inline(groups)).filter(F.size("skills") > 0)


def skill_return_report(by_language: DataFrame, by_skill: DataFrame, salary_stats: DataFrame) -> DataFrame:
    """Yearly approvals and median salary of every language and skill, each with its rank within the level.

    Takes the approvals per language and per skill, and the salary statistics
    per tag.  Tied tags share a rank, and a tag without salaries has none.
    """
    approvals = by_language.select(F.lit("language").alias("level"), F.col("language").alias("tag"), "approvals_per_year").unionByName(
        by_skill.select(F.lit("skill").alias("level"), F.col("skill").alias("tag"), "approvals_per_year")
    )
    salaries = salary_stats.select("level", "tag", "pairs", "median_salary")
    report = _every_tag(by_language).join(approvals, ["level", "tag"], "left").join(salaries, ["level", "tag"], "left")
    report = report.fillna(0, ["approvals_per_year", "pairs"])

    def rank(column: str) -> Column:
        return F.rank().over(Window.partitionBy("level").orderBy(F.desc_nulls_last(column)))

    return report.select(
        "level", "tag", "approvals_per_year", "pairs", F.col("median_salary").cast("double").alias("median_salary"),
        rank("approvals_per_year").alias("approvals_rank"),
        F.when(F.col("median_salary").isNotNull(), rank("median_salary")).alias("salary_rank"),
    )


def skill_pay_comparison(clean_filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pay of filings with a language or skill against those without it, within the same role, state and year.

    A filing carries the tags of all profiles of its employer and role, and
    counts once however many there are.  A group's ratio is that of the
    geometric mean salaries of its n filings with the tag and its m without;
    ``pay_ratio`` is their geometric mean with weights n·m / (n + m).  Groups
    with only one of the two kinds are not compared.
    """
    masks = studies.keyed_profile_roles(profiles).groupBy("employer", "role").agg(
        *[F.bit_or(mask).alias(mask) for _, _, mask in LEVELS]
    )
    filings = clean_filings.filter("base_salary > 0").select(
        K.employer_key("employer_raw", K.JOIN).alias("employer"), harmonized_role("job_title").alias("role"),
        "state", "year", F.ln("base_salary").alias("log_salary"),
    )
    # Summed per employer first: tags are told apart on far fewer rows than filings, and a large employer is no hot key.
    filings = filings.groupBy("employer", "role", "state", "year").agg(F.count("*").alias("n"), F.sum("log_salary").alias("total"))
    tagged = filings.join(masks, ["employer", "role"]).select("role", "state", "year", "n", "total", F.inline(_tag_flags(TX.has_bit)))

    def total(column: str, carried: bool) -> Column:
        return F.sum(F.when(F.col("carried") == carried, F.col(column)))

    groups = tagged.groupBy("level", "tag", "role", "state", "year").agg(
        total("n", True).alias("n"), total("total", True).alias("with"), total("n", False).alias("m"), total("total", False).alias("without")
    )
    weight = F.col("n") * F.col("m") / (F.col("n") + F.col("m"))
    ratios = groups.filter("n > 0 AND m > 0").withColumn("weight", weight)
    compared = ratios.groupBy("level", "tag").agg(
        F.sum("n").alias("with_tag"), F.sum("m").alias("without_tag"),
        F.exp(F.sum(F.expr("weight * (with / n - without / m)")) / F.sum("weight")).alias("pay_ratio"),
    )
    return _every_tag(profiles).join(compared, ["level", "tag"], "left").fillna(0, ["with_tag", "without_tag"])


def skill_demand_shift(saved_profiles: DataFrame, profiles: DataFrame) -> DataFrame:
    """How many companies' roles asked for each skill when their profiles were saved, and how many do now.

    Saved masks use the older layout; only skills that both layouts name are
    compared, over the (company, role) pairs that both sides have.
    """
    then = saved_profiles.filter("skill_mask IS NOT NULL").select(K.tidy_company("company").alias("company"), "role", "skill_mask")
    then = then.groupBy("company", "role").agg(F.bit_or("skill_mask").alias("saved_mask"))
    both = then.join(profiles.select("company", "role", "skill_mask"), ["company", "role"])
    old_bits = {name.lower(): bit for name, bit in LEGACY_BIT_OF.items()}
    skills = [(t.name, old_bits[t.name.lower()], bit) for bit, t in enumerate(TX.SKILLS) if t.name.lower() in old_bits]
    counts = [F.count("*").alias("profiles")]
    for name, old, new in skills:
        was, now = TX.has_bit("saved_mask", old), TX.has_bit("skill_mask", new)
        counts.append(F.struct(
            F.count_if(was).alias("asked_then"), F.count_if(now).alias("asked_now"),
            F.count_if(now & ~was).alias("gained"), F.count_if(was & ~now).alias("dropped"),
        ).alias(f"bit{new}"))
    rows = F.array(*[F.struct(F.lit(name).alias("skill"), F.col(f"bit{new}").alias("counts")) for name, _, new in skills])
    return both.agg(*counts).select("profiles", F.inline(rows)).select("skill", "profiles", "counts.*")
