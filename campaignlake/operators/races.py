"""House and Senate races: how the candidates compare in money raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def race_fundraising(campaigns: DataFrame) -> DataFrame:
    """Each candidate's receipts beside those of the other candidates of the race.

    A race is one office (H or S, the first letter of the candidate id), state
    and district in one cycle; a missing state or district is a value of its own.
    Missing receipts count as 0, equal ones share a rank, and the share is NULL
    unless the race raised anything. Repeated rows of a candidate count once.
    """
    candidates = campaigns.select(
        "year",
        "cand_id",
        "cand_name",
        F.substring("cand_id", 1, 1).alias("office"),
        "cand_office_st",
        "cand_office_district",
        F.coalesce("ttl_receipts", F.lit(0)).cast("decimal(14,2)").alias("receipts"),
        "gen_election",
    ).where(F.col("office").isin("H", "S")).dropDuplicates(["year", "cand_id"])
    race = Window.partitionBy("year", "office", "cand_office_st", "cand_office_district")
    total = F.sum("receipts").over(race)
    share = F.when(total > 0, F.col("receipts").cast("double") / total.cast("double"))
    return candidates.select(
        "year",
        "cand_id",
        "cand_name",
        "office",
        "cand_office_st",
        "cand_office_district",
        "receipts",
        F.count("*").over(race).alias("n_candidates"),
        F.rank().over(race.orderBy(F.desc("receipts"))).alias("race_rank"),
        share.alias("race_share"),
        (F.max("receipts").over(race) - F.col("receipts")).cast("decimal(15,2)").alias("behind_leader"),
        "gen_election",
    )
