"""Posting tags and job profiles.

A posting is tagged once with three masks (languages, skills, degrees); a
profile is the bitwise OR of the masks of every posting of one (company,
role).  ``bit_or`` is partially aggregated on the map side, so a company
that holds many postings is merged in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visalens.functions import employer_keys as K
from visalens.functions import taxonomy as TX
from visalens.functions.roles import NAMED_ROLES, posting_role
from visalens.sources import files
from visalens.sources.postings import decode_postings

MASKS = ("language_mask", "skill_mask", "degree_mask")


def tag_postings(postings: DataFrame) -> DataFrame:
    """Add the three tag masks to decoded postings (one pass over the text)."""
    lowered = postings.withColumn("_lower", F.lower("description"))
    return lowered.withColumns({
        "language_mask": TX.encode("description", TX.LANGUAGES, "_lower"),
        "skill_mask": TX.encode("description", TX.SKILLS, "_lower"),
        "degree_mask": TX.encode("description", TX.DEGREES, "_lower"),
    }).drop("_lower")


def posting_mask(postings: DataFrame, mask: str) -> DataFrame:
    """Per decoded posting: title, company, source file and one mask."""
    taxonomy = {"language_mask": TX.LANGUAGES, "skill_mask": TX.SKILLS, "degree_mask": TX.DEGREES}[mask]
    return postings.select("title", "company", "source_file", TX.encode("description", taxonomy).alias(mask))


def profile_rows(postings: DataFrame) -> DataFrame:
    """Decoded postings keyed for profiles: tidy company, role and masks."""
    usable = postings.filter(F.col("company").isNotNull() & F.col("title").isNotNull())
    tagged = tag_postings(usable)
    return tagged.select(
        K.tidy_company("company").alias("company"),
        posting_role("title").alias("role"),
        *MASKS,
    )


def merge_profiles(rows: DataFrame) -> DataFrame:
    """One profile per (company, role): OR of the members' masks."""
    return rows.groupBy("company", "role").agg(*[F.bit_or(m).alias(m) for m in MASKS])


def job_profiles(raw_postings: DataFrame) -> DataFrame:
    """Profiles from raw scraped postings (decode, tag, merge)."""
    return merge_profiles(profile_rows(decode_postings(raw_postings)))


def tidy_posting_companies(postings: DataFrame) -> DataFrame:
    names = postings.select("company").filter(F.col("company").isNotNull()).distinct()
    return names.select("company", K.tidy_company("company").alias("company_tidy"))


def posting_roles(postings: DataFrame) -> DataFrame:
    titles = postings.select("title").filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", posting_role("title").alias("role"))


def language_flags(profiles: DataFrame) -> DataFrame:
    """Nine boolean language columns per profile."""
    flags = [TX.has_bit("language_mask", i).alias(n) for i, n in enumerate(TX.LANGUAGE_FLAG_COLUMNS)]
    return profiles.select("company", "role", *flags)


def profile_records(profiles: DataFrame) -> DataFrame:
    """Two interchange lines per profile: '(company,role,mask,degree_mask)'."""
    def line(mask: str) -> Column:
        return files.tuple_line(F.col("company"), F.col("role"), F.col(mask), F.col("degree_mask"))

    return profiles.select(F.inline(F.array(
        F.struct(F.lit("languages").alias("kind"), line("language_mask").alias("line")),
        F.struct(F.lit("skills").alias("kind"), line("skill_mask").alias("line")),
    )))


RECORD_FIELDS = (
    ("company", T.StringType()),
    ("role", T.StringType()),
    ("mask", T.LongType()),
    ("degree_mask", T.LongType()),
)


def write_profile_records(profiles: DataFrame, out_dir: str) -> None:
    """Write each kind of record line as its own folder of text files."""
    records = profile_records(profiles)
    for kind in ("languages", "skills"):
        files.write_lines(records.filter(F.col("kind") == kind), "line", f"{out_dir}/{kind}")


def demand_by_role(profiles: DataFrame) -> DataFrame:
    """Profiles per (role, language) and (role, degree); all 60 cells, zeros kept.

    One aggregation counts every tag per role; ``stack`` lays the counts out
    as rows.  Roles and tags are fixed vocabularies, so the grid is built
    from literals, and a role absent from the data still gets zero rows.
    """
    tags = [("language", t.name, "language_mask", i) for i, t in enumerate(TX.LANGUAGES)]
    tags += [("degree", t.name, "degree_mask", i) for i, t in enumerate(TX.DEGREES)]
    named = profiles.filter(F.col("role").isin(list(NAMED_ROLES)))
    counts = named.groupBy("role").agg(
        *[F.count_if(TX.has_bit(m, i)).alias(f"c{j}") for j, (_, _, m, i) in enumerate(tags)]
    )
    grid_rows = F.array(*[
        F.struct(F.lit(r).alias("role"), F.lit(k).alias("kind"), F.lit(n).alias("tag"), F.lit(j).alias("j"))
        for r in NAMED_ROLES for j, (k, n, _, _) in enumerate(tags)
    ])
    grid = profiles.sparkSession.range(1).select(F.inline(grid_rows))
    long = counts.select(
        "role",
        F.inline(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"c{j}").alias("profiles")) for j in range(len(tags))])),
    )
    out = grid.join(long, ["role", "j"], "left")
    return out.select("role", "kind", "tag", F.coalesce(F.col("profiles"), F.lit(0)).cast("long").alias("profiles")).orderBy(
        "role", "kind", "tag"
    )


# The legacy 23-bit layout names these skills of the current taxonomy.
LEGACY_BIT_OF = {name: i for i, name in enumerate(TX.LEGACY_SKILL_NAMES) if name}


def to_legacy_mask(skill_mask_col: str = "skill_mask"):
    """Re-encode a 31-bit skill mask in the older 23-bit layout (named bits only)."""
    out = F.lit(0).cast("long")
    current = {t.name.lower(): i for i, t in enumerate(TX.SKILLS)}
    for name, legacy_bit in LEGACY_BIT_OF.items():
        bit = current.get(name.lower())
        if bit is None:
            continue
        out = out.bitwiseOR(F.when(TX.has_bit(skill_mask_col, bit), F.lit(1 << legacy_bit)).otherwise(0).cast("long"))
    return out


def decode_legacy_skill_masks(masks: DataFrame, mask_col: str = "legacy_mask") -> DataFrame:
    """Skill names and groups of masks saved in the older 23-bit layout."""
    names, groups = TX.decode_legacy(mask_col)
    return masks.withColumn("skills", names).withColumn("skill_groups", groups)
