"""Approximate cards for very large tables, with stated error bounds.

* ``approx_median_indiv_contr_tot`` uses Spark's mergeable quantile sketch
  (``percentile_approx``): each task summarizes its values in bounded memory
  and the sketches merge, so no task holds the whole column. The result is an
  input value whose rank is within ``n / accuracy`` of the exact median's.

* ``approx_top_donors`` shrinks the shuffle of a high-cardinality group-by.
  Each task sums amounts per donor name over its own rows, then forwards only
  the partial sums that matter: those whose absolute value is at least
  ``delta`` times the task's total absolute amount, plus the task's own
  top ``n``. Every dropped partial is below its task's threshold, so the
  forwarded total of any name differs from its exact total by less than
  ``delta * T`` (T: the sum of absolute amounts over all rows). With
  ``delta = error / 2`` the returned names and totals satisfy: each returned
  name's exact total is at least ``t_n - error * T`` (t_n: the exact n-th
  largest total), every name above ``t_n + error * T`` is returned, and each
  approximate total is within ``error * T`` of the exact one. The long tail of
  small donors never crosses the network.

  A name that no task forwards has a total that close to zero. Such names count
  as 0.00. They are looked up only if a forwarded name with a negative total
  would otherwise be returned, which takes more refunds than contributions.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import top_order

# The functions below run inside Python tasks. Pickling this module by value
# ships them with the job, so executors need only pyarrow and numpy installed,
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MEDIAN_ACCURACY = 10_000
DEFAULT_TOP_ERROR = 1 / 1000


def approx_median_indiv_contr_tot(by_cand: DataFrame, accuracy: int = DEFAULT_MEDIAN_ACCURACY) -> DataFrame:
    return by_cand.agg(
        F.percentile_approx("total_contributions", 0.5, accuracy).alias("approx_median_total")
    )


def _partial_sums(batches, n: int, delta: float):
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    schema = pa.schema([("name", pa.string()), ("partial", pa.decimal128(38, 2))])

    def combine(tables):
        merged = pa.concat_tables(tables)
        return merged.group_by("name").aggregate([("partial", "sum")]).rename_columns(["name", "partial"]).cast(schema)

    pending = []
    absolute = 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        absolute += pc.sum(pc.abs(table["amount"])).as_py() or 0
        grouped = table.group_by("name").aggregate([("amount", "sum")]).rename_columns(["name", "partial"])
        pending.append(grouped.cast(schema))
        if len(pending) >= 64:
            pending = [combine(pending)]
    sums = combine(pending) if pending else None
    if sums is None or sums.num_rows == 0:
        return
    threshold = float(absolute) * delta
    partial = sums["partial"]
    magnitude = pc.fill_null(pc.abs(pc.cast(partial, pa.float64())), 0.0)
    heavy = pc.greater_equal(magnitude, threshold)
    order = pc.sort_indices(sums, sort_keys=[("partial", "descending")], null_placement="at_end")
    top = np.zeros(sums.num_rows, dtype=bool)
    top[order.to_numpy()[:n]] = True
    kept = sums.filter(pc.or_(heavy, pa.array(top)))
    yield from kept.to_batches()


def approx_top_donors(stg_indiv: DataFrame, n: int = 10, error: float = DEFAULT_TOP_ERROR) -> DataFrame:
    """Approximately the n donor names with the largest totals, as
    (name, approx_total); see the module notes for the bound."""
    # Half the error, with a margin for the floating-point threshold test.
    delta = error / 2 * 0.999
    rows = stg_indiv.select("name", F.col("transaction_amt").alias("amount"))
    partials = rows.mapInArrow(
        lambda it: _partial_sums(it, n, delta), "name string, partial decimal(38,2)"
    )
    totals = partials.groupBy("name").agg(F.sum("partial").cast("decimal(24,2)").alias("approx_total"))
    top = totals.orderBy(*top_order("approx_total", "name")).limit(n)
    found = top.collect()
    if len(found) < n or any(r.approx_total is None or r.approx_total < 0 for r in found):
        forwarded = totals.select(F.col("name").alias("known"))
        others = rows.join(forwarded, F.col("name").eqNullSafe(F.col("known")), "left_anti").select("name").distinct()
        others = others.limit(n).withColumn("approx_total", F.lit(0).cast("decimal(24,2)"))
        return totals.unionByName(others).orderBy(*top_order("approx_total", "name")).limit(n)
    return stg_indiv.sparkSession.createDataFrame(found, top.schema)
