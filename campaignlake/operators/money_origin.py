"""Committees' money traced to the states of the people who first gave it.

A committee mixes all it receives and passes it on in that mix. So its share of a
state is what people there gave it, plus what each giving committee sent times
that committee's own share of the state. Shares start from the gifts and follow the
transfers one committee further per step, until all money is traced. Money
that no gift ever reaches circles among committees; its origin is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .influence import transfer_links

REFUND = "22Y"
# Part of a committee's money that may stay untraced.
UNTRACED = 1e-8
# Steps between two looks at what is still untraced.
STEPS = 4

COMMITTEE = ["year", "cmte_id"]


def gifts_by_state(contributions: DataFrame) -> DataFrame:
    """(year, cmte_id, state, amount) of the states from which a committee got a positive sum."""
    given = contributions.where(~F.col("transaction_tp").eqNullSafe(REFUND) & F.col("cmte_id").isNotNull())
    sums = given.groupBy(*COMMITTEE, "state").agg(F.sum("transaction_amt").cast("decimal(24,2)").alias("amount"))
    return sums.where("amount > 0")


def _one_further(shares: DataFrame, parts: DataFrame, direct: DataFrame) -> DataFrame:
    """Shares once every giver has handed on the ones it has."""
    givers = shares.withColumnRenamed("cmte_id", "giver")
    handed = parts.join(givers, ["year", "giver"]).select(*COMMITTEE, "state", (F.col("part") * F.col("share")).alias("share"))
    return direct.union(handed).groupBy(*COMMITTEE, "state").agg(F.sum("share").alias("share"))


def trace_committee_money(contributions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per year and committee with money: the ``share`` and ``amount`` of it that came from each state.

    ``contributions`` are gifts of people, ``transactions`` transfers between
    committees, one row per transaction each. A committee's shares add up to 1.
    State NULL holds gifts without a state, money of committees that report no
    receipts, and money that only circles. Empty tables give an empty result.
    """
    gifts = written(gifts_by_state(contributions), "gifts")
    links = written(transfer_links(transactions), "links")
    received = gifts.select(*COMMITTEE, "amount").union(links.select("year", "receiver", "amount"))
    money = written(received.groupBy(*COMMITTEE).agg(F.sum("amount").cast("double").alias("money")), "money")

    incoming = links.withColumnRenamed("receiver", "cmte_id").join(money, COMMITTEE)
    incoming = incoming.select(*COMMITTEE, "giver", (F.col("amount") / F.col("money")).cast("double").alias("part"))
    funded = money.select("year", F.col("cmte_id").alias("giver"))
    parts = written(incoming.join(funded, ["year", "giver"], "left_semi").select(*incoming.columns), "parts")

    unknown = F.lit(None).cast("string").alias("state")
    direct = gifts.join(money, COMMITTEE).select(*COMMITTEE, "state", (F.col("amount") / F.col("money")).cast("double").alias("share"))
    unfunded = incoming.join(funded, ["year", "giver"], "left_anti").select(*COMMITTEE, unknown, F.col("part").alias("share"))
    direct = written(direct.union(unfunded), "direct")

    shares, reached, circling = direct, None, None
    while True:
        for _ in range(STEPS):
            shares = _one_further(shares, parts, direct)
        shares = written(shares, "shares")
        traced = shares.groupBy(*COMMITTEE).agg(F.sum("share").alias("traced"))
        now = traced.agg(F.count("*").alias("committees"), F.count_if(F.col("traced") < 1 - UNTRACED).alias("open")).first()
        if now.open == 0 and (circling is not None or now.committees == money.count()):
            break
        if circling is None and now.committees == reached:
            # No step reaches further: what is left has no gift behind it.
            circling = written(money.join(traced, COMMITTEE, "left_anti").select(*COMMITTEE, unknown, F.lit(1.0).alias("share")), "circling")
            parts = written(parts.join(circling, COMMITTEE, "left_anti").select(*parts.columns), "parts")
            direct = written(direct.union(circling), "direct")
        reached = now.committees
    return shares.join(money, COMMITTEE).select(*COMMITTEE, "state", "share", (F.col("share") * F.col("money")).alias("amount"))
