"""Waves in which employees of one employer give to the same committee within days.

The gifts are first summed per donor and day. Waves are then told from the days
alone, of which a cycle has few, so an employer with very many gifts to one
committee is no large group for any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .donors import NO_EMPLOYER, plain_text
from .money_origin import REFUND

# Days without a gift that a wave can outlast, and the donors that make it one.
GAP_DAYS = 7
DONORS = 5

GROUP = ["year", "cmte_id", "employer"]


def employer_giving_waves(contributions: DataFrame, gap_days: int = GAP_DAYS, donors: int = DONORS) -> DataFrame:
    """One row per wave of gifts with at least ``donors`` different names.

    ``contributions`` has one row per transaction. A gift belongs to the wave of the
    one before it, of the same year, committee and employer, if it is dated at most
    ``gap_days`` later. Refunds and gifts without a name, date or employer are left
    out, as are entries such as RETIRED. Names and employers are compared regardless of
    case and punctuation.
    """
    gifts = (
        contributions.where(~F.col("transaction_tp").eqNullSafe(REFUND) & F.col("transaction_dt").isNotNull())
        .select(
            "year", "cmte_id", plain_text(F.col("employer")).alias("employer"), plain_text(F.col("name")).alias("donor"),
            F.col("transaction_dt").alias("day"), "transaction_amt",
        )
        .where((F.col("donor") != "") & ~F.col("employer").isin("", *NO_EMPLOYER))
        .groupBy(*GROUP, "day", "donor")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("transaction_amt"), F.lit(0)).cast("decimal(24,2)").alias("total"))
    )
    gifts = written(gifts, "giving-days")

    before = Window.partitionBy(*GROUP).orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(before)) > gap_days, F.lit(True))
    days = gifts.select(*GROUP, "day").distinct().withColumn("start", F.when(starts, F.col("day")))
    days = days.withColumn("first_dt", F.last("start", ignorenulls=True).over(before)).drop("start")

    per_donor = gifts.join(days, [*GROUP, "day"]).groupBy(*GROUP, "first_dt", "donor").agg(
        F.max("day").alias("last_dt"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    waves = per_donor.groupBy(*GROUP, "first_dt").agg(
        F.max("last_dt").alias("last_dt"),
        F.count("*").alias("n_donors"),
        F.sum("n").alias("n_contributions"),
        F.sum("total").cast("decimal(24,2)").alias("total"),
    )
    return waves.where(F.col("n_donors") >= donors)
