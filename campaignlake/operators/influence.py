"""Committees ranked by their place in the network of transfers.

A committee ranks high when it receives much of what high-ranking committees
give. Every committee starts with the same weight and passes 85% of it on to
its receivers; what they get they pass on likewise, until hardly anything is
left. A committee's rank is all weight it ever held, as a share of its year's.
Dividing by the year's sum also spreads the weight of committees that give
nothing evenly over all of them, so that needs no step of its own.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_root

# Transfers reported by the committee that received them.
RECEIVED_TRANSFERS = ("18G", "18K")
PASSED_ON = 0.85
# Weight still on its way, per committee of the year, at which the ranks are final.
LEFT = 1e-10


def transfer_links(transactions: DataFrame) -> DataFrame:
    """(year, giver, receiver, amount) of the committees with a positive sum of transfers."""
    received = F.col("transaction_tp").isin(*RECEIVED_TRANSFERS) & (F.col("other_id") != F.col("cmte_id"))
    return (
        transactions.where(received)
        .groupBy("year", F.col("other_id").alias("giver"), F.col("cmte_id").alias("receiver"))
        .agg(F.sum("transaction_amt").cast("decimal(24,2)").alias("amount"))
        .where("amount > 0")
    )


def _passed_on(weights: DataFrame, parts: DataFrame) -> DataFrame:
    """The weights after every committee has passed its own on.

    The tables meet in a shuffle: a broadcast would send one of them through the driver in every step.
    """
    handed = weights.join(parts.hint("merge"), ["year", "cmte_id"])
    return handed.groupBy("year", F.col("receiver").alias("cmte_id")).agg(F.sum(F.col("weight") * F.col("part")).alias("weight"))


def committee_money_rank(transactions: DataFrame) -> DataFrame:
    """Per year and committee with a transfer: sums received and given, and ``money_rank``.

    ``transactions`` are transfers between committees, one row per transaction.
    The ranks of a year add up to 1. An empty table gives an empty result.
    """
    spark = transactions.sparkSession
    work = new_work_root(spark, "money-rank")
    transfer_links(transactions).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")

    zero = F.lit(0).cast("decimal(24,2)")
    sides = links.select("year", F.col("receiver").alias("cmte_id"), F.col("amount").alias("received"), zero.alias("given"))
    sides = sides.unionByName(links.select("year", F.col("giver").alias("cmte_id"), zero.alias("received"), F.col("amount").alias("given")))
    committees = sides.groupBy("year", "cmte_id").agg(
        F.sum("received").cast("decimal(24,2)").alias("received"), F.sum("given").cast("decimal(24,2)").alias("given")
    )
    committees.write.parquet(f"{work}/committees")
    committees = spark.read.parquet(f"{work}/committees")
    given = committees.select("year", F.col("cmte_id").alias("giver"), "given")
    part = F.col("amount").cast("double") / F.col("given").cast("double")
    links.join(given, ["year", "giver"]).select(
        "year", F.col("giver").alias("cmte_id"), "receiver", (PASSED_ON * part).alias("part")
    ).write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")

    weights = committees.select("year", "cmte_id", F.lit(1.0).alias("weight"))
    # One row per year.
    sizes = {r.year: r["count"] for r in committees.groupBy("year").count().collect()}
    for step in count():
        weights.write.parquet(f"{work}/weights/step={step}")
        weights = spark.read.schema("year int, cmte_id string, weight double").parquet(f"{work}/weights/step={step}")
        left = weights.groupBy("year").agg(F.sum("weight").alias("weight")).collect()
        if all(r.weight <= LEFT * sizes[r.year] for r in left):
            break
        weights = _passed_on(weights, parts)
    held = spark.read.schema("year int, cmte_id string, weight double").parquet(f"{work}/weights")
    held = held.groupBy("year", "cmte_id").agg(F.sum("weight").alias("weight"))
    totals = held.groupBy("year").agg(F.sum("weight").alias("total"))
    ranks = held.join(totals, "year").select("year", "cmte_id", (F.col("weight") / F.col("total")).alias("money_rank"))
    return committees.join(ranks, ["year", "cmte_id"])
