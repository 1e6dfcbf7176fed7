"""Sets of languages and skills that adverts ask for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.functions import taxonomy as TX
from visalens.operators.profiles import tag_postings
from visalens.session import checkpoint_root

TAGS = (*TX.LANGUAGES, *TX.SKILLS)


def advert_tags(postings: DataFrame) -> DataFrame:
    """tags: the places in TAGS of every distinct advert's languages and skills.

    Adverts are the same if title, company, location and description are, in whatever file.
    """
    adverts = postings.select("title", "company", "location", "description").distinct()
    masks = tag_postings(adverts).select(F.expr(f"language_mask | shiftleft(skill_mask, {len(TX.LANGUAGES)})").alias("mask"))
    held = (F.when(TX.has_bit("mask", i), F.lit(i)) for i in range(len(TAGS)))
    return masks.select(F.array_compact(F.array(*held)).alias("tags"))


def skill_bundles(postings: DataFrame, percent: int = 2, least: int = 5) -> DataFrame:
    """Sets of two or more tags that ``percent`` of all adverts, and at least ``least``, carry in full.

    Returns bundle (names in the order of TAGS), size, adverts, support (their
    share of all adverts) and lift (support over what independent tags would have).
    Frequent sets grow from frequent ones only; adverts with equal tags are merged
    in each task first.
    """
    checkpoint_root(postings.sparkSession)
    adverts = advert_tags(postings).checkpoint()
    total = adverts.count()
    # Slightly below the limit, as a share times a count is rounded; the exact test follows.
    sets = FPGrowth(itemsCol="tags", minSupport=percent / 100 * (1 - 1e-9)).fit(adverts).freqItemsets
    sets = sets.filter((F.col("freq") >= least) & (F.col("freq") * 100 >= percent * total)).select(F.array_sort("items").alias("items"), "freq")
    single = sets.filter(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), F.col("freq").alias("own"))
    # At most one row for each tag.
    alone = dict(single.collect())
    names, shares = F.array(*(F.lit(t.name) for t in TAGS)), F.array(*(F.lit(alone.get(i, 0) / max(total, 1)) for i in range(len(TAGS))))
    chance = F.aggregate("items", F.lit(1.0), lambda product, i: product * F.get(shares, i))
    support = F.col("freq") / F.lit(total)
    return sets.filter(F.size("items") > 1).select(
        F.array_join(F.transform("items", lambda i: F.get(names, i)), ", ").alias("bundle"), F.size("items").alias("size"),
        F.col("freq").alias("adverts"), support.alias("support"), (support / chance).alias("lift"),
    )
