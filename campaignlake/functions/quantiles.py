"""Exact discrete quantiles without gathering a column in one place.

``percentile_disc`` merges every distinct value into a single buffer in the
final task. Instead, a mergeable quantile sketch (``percentile_approx``) brackets
the wanted rank, the values outside the bracket are counted, and the next sketch
covers only those inside. Once few distinct values are left, they are collected
with their counts, and walking them in order gives the exact one. The driver
never sees more than ``MOST_VALUES`` values, however large the column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
MOST_VALUES = 10_000


def discrete_quantile(
    df: DataFrame, col: str, q: float = 0.5, accuracy: int = DEFAULT_ACCURACY, most_values: int = MOST_VALUES
):
    """The smallest value v of ``col`` such that at least a fraction ``q`` of
    the non-NULL values are at most v; ``None`` when there are none."""
    inside = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = inside.count()
    if not n:
        return None
    rank = max(1, math.ceil(q * n))  # from 1, among the values still inside
    width = 2.0 / accuracy
    while True:
        counts = inside.groupBy("v").count().limit(most_values + 1).collect()
        if len(counts) <= most_values:
            for row in sorted(counts, key=lambda r: r["v"]):
                rank -= row["count"]
                if rank <= 0:
                    return row["v"]
        share = rank / n
        low, high = inside.agg(
            F.percentile_approx("v", [max(0.0, share - width), min(1.0, share + width)], accuracy)
        ).first()[0]
        below, upto = inside.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v") <= high)).first()
        if below < rank <= upto and upto - below < n:
            inside = inside.where(F.col("v").between(low, high))
            rank, n = rank - below, upto - below
        else:
            width *= 4 if not below < rank <= upto else 0.5
