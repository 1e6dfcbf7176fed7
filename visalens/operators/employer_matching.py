"""How well employer names of different sources meet, and which nearly do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K

RULES = (K.JOIN, K.PETITION, K.SALARY, K.AGGRESSIVE)
#: Shorter keys have too many neighbours to mean anything.
SHORTEST_KEY = 5


def counted_names(names: DataFrame) -> DataFrame:
    """(employer, records) of a table whose one column holds employer names; nulls are left out."""
    named = names.toDF("employer").filter("employer IS NOT NULL")
    return named.groupBy("employer").agg(F.count("*").alias("records"))


def keyed_counts(names: DataFrame) -> DataFrame:
    """(employer key, records) of ``counted_names``, for the join key."""
    keyed = names.select(K.employer_key("employer", K.JOIN).alias("key"), "records")
    return keyed.groupBy("key").agg(F.sum("records").alias("records"))


def one_deletion(keys: DataFrame) -> DataFrame:
    """Every key by itself and by each text that is left when one of its characters is deleted.

    Two keys that differ by one inserted, deleted or replaced character share one
    of these, so an equality join finds them without comparing all pairs.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length("key")), lambda i: F.concat(F.substring("key", F.lit(1), i - 1), F.substring("key", i + 1, F.length("key"))))
    variants = F.when(F.length("key") > 0, F.array_distinct(F.concat(F.array("key"), cut))).otherwise(F.array("key"))
    return keys.withColumn("variant", F.explode(variants))


def near_matches(filing_names: DataFrame, petition_names: DataFrame) -> DataFrame:
    """Pairs of a filing key without a petition and a petition key that is one character away.

    Both tables have one column of employer names.  Returns filing_key,
    petition_key and filings, the number of rows with that filing key.
    """
    petitions = keyed_counts(counted_names(petition_names)).select("key")
    filings = keyed_counts(counted_names(filing_names)).filter(F.length("key") >= SHORTEST_KEY).join(petitions, "key", "left_anti")
    # One edit changes the length by one at most.
    asked = one_deletion(filings).withColumnRenamed("key", "filing_key")
    known = one_deletion(petitions.filter(F.length("key") >= SHORTEST_KEY - 1)).withColumnRenamed("key", "petition_key")
    close = asked.join(known, "variant").filter(F.levenshtein("filing_key", "petition_key") == 1)
    return close.select("filing_key", "petition_key", F.col("records").alias("filings")).distinct()


def match_rates(petition_names: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """For each key rule and source, how many records and keys meet a petition.

    Every distinct name is keyed once by all rules.  A record counts as matched if
    its key is not empty and also the key of a petition employer.
    """
    by_rule = F.inline(F.array(*(F.struct(F.lit(rule.name).alias("rule"), K.employer_key("employer", rule).alias("key")) for rule in RULES)))
    petitions = counted_names(petition_names).select(by_rule).filter("key <> ''").distinct().withColumn("known", F.lit(True))
    counted = [counted_names(names).withColumn("source", F.lit(source)) for source, names in sources.items()]
    union = counted[0]
    for names in counted[1:]:
        union = union.unionByName(names)
    keys = union.select("source", "records", by_rule).groupBy("rule", "source", "key").agg(F.sum("records").alias("records"))
    met = keys.join(petitions, ["rule", "key"], "left")
    found = met.groupBy("rule", "source").agg(
        F.sum("records").alias("records"), F.count_if(F.col("key") != "").alias("keys"), F.count_if("known").alias("matched_keys"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("records"))), F.lit(0)).alias("matched_records"),
    )
    # Every rule and source has a row, also a source without records.
    grid = F.array(*(F.struct(F.lit(rule.name).alias("rule"), F.lit(source).alias("source")) for rule in RULES for source in sources))
    whole = petitions.sparkSession.range(1).select(F.inline(grid)).join(found, ["rule", "source"], "left").fillna(0)
    return whole.withColumn("match_rate", F.try_divide("matched_records", "records"))
