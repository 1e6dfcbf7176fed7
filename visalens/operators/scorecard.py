"""One row for each employer with what petitions, filings and adverts say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.functions import taxonomy as TX
from visalens.operators import quantiles as Q
from visalens.operators.petitions import initial_rate
from visalens.operators.studies import keyed_profiles


def employer_scorecard(totals: DataFrame, clean_filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Approvals, salaries and asked-for tags per employer key found in any of the three.

    ``totals`` has one row for each key; filings and profiles are reduced to that
    before the joins, which are then one to one.  What a source does not have gives
    counts of 0, null rates or medians, and empty lists.
    """
    filed = clean_filings.select(K.employer_key("employer_raw", K.JOIN).alias("employer"), "base_salary").filter("employer <> ''")
    filings = Q.exact_quantiles(filed, ["employer"], "base_salary", (0.5,), ("median_salary",)).withColumnRenamed("n", "filings")
    masks = keyed_profiles(profiles).groupBy("employer").agg(
        F.count("*").alias("profiles"), F.bit_or("language_mask").alias("language_mask"), F.bit_or("skill_mask").alias("skill_mask")
    )
    petitions = totals.filter("employer <> ''").select("employer", "initial_approvals", "initial_denials")
    whole = petitions.join(filings, "employer", "full").join(masks, "employer", "full")
    counts = ["initial_approvals", "initial_denials", "filings", "profiles", "language_mask", "skill_mask"]
    return whole.fillna(0, counts).select(
        "employer", "initial_approvals", "initial_denials", initial_rate("initial_approvals", "initial_denials").alias("approval_rate"),
        "filings", "median_salary", "profiles",
        TX.decode("language_mask", TX.LANGUAGES).alias("languages"), TX.decode("skill_mask", TX.SKILLS).alias("skills"),
    )
