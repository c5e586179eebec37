"""Groups of committees that back the same candidates.

Committees and candidates are the members of a network whose links are the money
spent for a candidate. A division into blocs scores high when more money stays
inside blocs than would by chance (modularity). Every committee starts with the
candidate it backs most. Then whole blocs merge, and single members move, as long
as that raises the score. Many do so in one step: a bloc either gives or takes
members in a step, and each move must still pay after those ahead of it.

The tables of a step grow with the members, so they meet in shuffles: broadcasts
would send them through the driver again in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

SUPPORT = ("24K", "24E", "24F")
# Moves that raise the score by less are left out.
LEAST_GAIN = 5e-7


def support_links(contributions: DataFrame) -> DataFrame:
    """(year, committee, candidate, money) of the pairs with a positive sum of support, in cents."""
    support = F.col("transaction_tp").isin(*SUPPORT) & F.col("cand_id").isNotNull()
    return (
        contributions.where(support)
        .groupBy("year", F.concat(F.lit("committee "), "cmte_id").alias("committee"), F.concat(F.lit("candidate "), "cand_id").alias("candidate"))
        .agg((F.sum("transaction_amt") * 100).cast("long").alias("money"))
        .where("money > 0")
    )


def _best_moves(units: DataFrame, ties: DataFrame, step: int) -> DataFrame:
    """(year, unit, target): moves of one step, which together raise the score.

    ``units`` (year, unit, bloc, money, total) are members or whole blocs, ``ties``
    (year, unit, other, money) the links between them in both directions.
    """
    share = F.col("money") / F.col("total")
    blocs = units.groupBy("year", "bloc").agg((F.sum("money") / F.max("total")).alias("bloc_share"))
    units = units.join(blocs.hint("merge"), ["year", "bloc"])
    others = units.select("year", F.col("unit").alias("other"), F.col("bloc").alias("target"), F.col("bloc_share").alias("target_share"))
    pulls = ties.join(others.hint("merge"), ["year", "other"]).groupBy("year", "unit", "target").agg(
        F.sum("money").alias("pull"), F.max("target_share").alias("target_share")
    )
    own = units.select("year", "unit", F.col("bloc").alias("source"), "bloc_share", share.alias("share"), "total")
    # What joining a bloc brings, apart from what leaving the present one costs.
    value = F.col("pull") / F.col("total") - F.col("share") * F.col("target_share") / 2
    elsewhere = F.when(F.col("target") != F.col("source"), F.struct((-value).alias("loss"), "target"))
    found = pulls.join(own.hint("merge"), ["year", "unit"]).groupBy("year", "unit", "source", "bloc_share", "share").agg(
        F.min(elsewhere).alias("best"),
        F.coalesce(F.max(F.when(F.col("target") == F.col("source"), F.col("pull") / F.col("total"))), F.lit(0.0)).alias("stay"),
    )
    alone = F.coalesce(F.col("best.loss") >= 0, F.lit(True))
    leaving = F.col("share") * (F.col("bloc_share") - F.col("share")) / 2 - F.col("stay")
    offers = (
        found.withColumn("target", F.when(alone, F.concat("unit", F.lit(f" {step}"))).otherwise(F.col("best.target")))
        .withColumn("gain", leaving + F.when(alone, 0.0).otherwise(-F.col("best.loss")))
        .where(F.col("gain") > LEAST_GAIN)
        .select("year", "unit", "source", "target", "share", "gain")
    )
    # Used three times below; Spark would plan and partly run all of the above for each.
    offers = written(offers, "offers")

    # The best offer that touches a bloc decides whether it gives or takes in this step.
    rank = F.struct(-F.col("gain"), F.col("unit"))
    sides = F.explode(F.array(*(F.struct(F.col(s).alias("bloc"), F.lit(s).alias("role")) for s in ("source", "target"))))
    roles = offers.select("year", rank.alias("rank"), sides.alias("side")).groupBy("year", "side.bloc").agg(F.min_by("side.role", "rank").alias("role"))
    for side in ("source", "target"):
        fitting = roles.where(F.col("role") == side).select("year", F.col("bloc").alias(side))
        offers = offers.join(fitting.hint("merge"), ["year", side], "left_semi")

    ahead = F.lit(0.0)
    for side in ("source", "target"):
        before = Window.partitionBy("year", side).orderBy(F.desc("gain"), "unit").rowsBetween(Window.unboundedPreceding, -1)
        ahead = ahead + F.coalesce(F.sum("share").over(before), F.lit(0.0))
    return offers.withColumn("ahead", ahead).where(F.col("gain") - F.col("share") * F.col("ahead") / 2 > LEAST_GAIN).select("year", "unit", "target")


def committee_blocs(contributions: DataFrame) -> DataFrame:
    """Per year and member: ``kind`` (committee or candidate), ``member_id`` and ``bloc_id``, the smallest id in its bloc.

    ``contributions`` are those of committees about candidates, one row per
    transaction. At the end neither a merger of two blocs nor the move of one
    member raises the score of a year by a millionth. Rows in another order give
    the same blocs. An empty table gives an empty result.
    """
    links = written(support_links(contributions), "support-links")
    ties = written(
        links.select("year", F.col("committee").alias("unit"), F.col("candidate").alias("other"), "money")
        .unionByName(links.select("year", F.col("candidate").alias("unit"), F.col("committee").alias("other"), "money")),
        "support-ties",
    )
    most = F.struct((-F.col("money")).alias("less"), "other")
    totals = links.groupBy("year").agg(F.sum("money").alias("total"))
    start = F.when(F.col("unit").startswith("committee "), F.col("most.other")).otherwise(F.col("unit"))
    members = ties.groupBy("year", "unit").agg(F.sum("money").alias("money"), F.min(most).alias("most")).join(totals, "year")
    members = written(members.select("year", "unit", start.alias("bloc"), "money", "total"), "blocs")

    step, quiet, whole = 0, 0, True
    while quiet < 2:
        step += 1
        if whole:
            units = members.groupBy("year", "bloc").agg(F.sum("money").alias("money"), F.max("total").alias("total")).withColumn("unit", F.col("bloc"))
            ends = [members.select("year", F.col("unit").alias(c), F.col("bloc").alias(f"{c}_bloc")) for c in ("unit", "other")]
            between = ties.join(ends[0].hint("merge"), ["year", "unit"]).join(ends[1].hint("merge"), ["year", "other"]).where("unit_bloc != other_bloc")
            between = between.groupBy("year", F.col("unit_bloc").alias("unit"), F.col("other_bloc").alias("other")).agg(F.sum("money").alias("money"))
            moves = _best_moves(units, between, step).withColumnRenamed("unit", "bloc")
        else:
            moves = _best_moves(members, ties, step)
        moved = members.join(moves.hint("merge"), ["year", "bloc" if whole else "unit"], "left")
        moved = written(moved.select("year", "unit", F.coalesce("target", "bloc").alias("bloc"), "money", "total", F.col("target").isNotNull().alias("moved")), "blocs")
        members = moved.drop("moved")
        if moved.where("moved").isEmpty():
            quiet, whole = quiet + 1, not whole
        else:
            quiet = 0

    named = members.select("year", "bloc", F.split("unit", " ", 2).alias("name")).select(
        "year", "bloc", F.col("name")[0].alias("kind"), F.col("name")[1].alias("member_id")
    )
    smallest = named.groupBy("year", "bloc").agg(F.min("member_id").alias("bloc_id"))
    return named.join(smallest.hint("merge"), ["year", "bloc"]).select("year", "kind", "member_id", "bloc_id")
