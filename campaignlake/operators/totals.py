"""Load reconciliation: row counts and amount totals per dataset and cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cycle_totals(table: DataFrame, dataset: str) -> DataFrame:
    """Per cycle of one transaction table: rows, distinct sub_ids, amount total,
    rows without an amount, and the date range.

    Rows are first combined per (cycle, sub_id) -- repeated rows share a sub_id
    -- so the distinct count needs no separate pass; partial aggregation keeps
    the shuffle to one row per sub_id and task.
    """
    per_id = table.groupBy("year", "sub_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("transaction_amt").alias("amt"),
        F.count_if(F.col("transaction_amt").isNull()).alias("null_amt"),
        F.min("transaction_dt").alias("min_dt"),
        F.max("transaction_dt").alias("max_dt"),
    )
    return per_id.groupBy("year").agg(
        F.lit(dataset).alias("dataset"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("sub_id").alias("n_sub_ids"),
        F.sum("amt").cast("decimal(24,2)").alias("total_amt"),
        F.sum("null_amt").cast("bigint").alias("null_amt"),
        F.min("min_dt").alias("min_dt"),
        F.max("max_dt").alias("max_dt"),
    ).select("dataset", "year", "n_rows", "n_sub_ids", "total_amt", "null_amt", "min_dt", "max_dt")


def cycle_totals_by_dataset(tables: dict[str, DataFrame]) -> DataFrame:
    """``cycle_totals`` of several tables (name -> DataFrame), stacked."""
    out = None
    for name, df in tables.items():
        part = cycle_totals(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def date_cycle(date_col: str) -> F.Column:
    """The election cycle a date falls in: its year rounded up to even."""
    y = F.year(date_col)
    return y + F.pmod(y, F.lit(2))


def late_rows(table: DataFrame, dataset: str) -> DataFrame:
    """Per cycle of one transaction table: rows, rows dated in an earlier
    cycle than the one they were filed in (late rows), their amount, and the
    earliest such date. Rows without a date are not late."""
    late = F.coalesce(date_cycle("transaction_dt") < F.col("year"), F.lit(False))
    return table.groupBy("year").agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("transaction_amt"))), F.lit(0)).cast("decimal(24,2)").alias("late_amt"),
        F.min(F.when(late, F.col("transaction_dt"))).alias("first_late_dt"),
    ).select("dataset", "year", "n_rows", "n_late", "late_amt", "first_late_dt")


def late_filings_by_cycle(tables: dict[str, DataFrame]) -> DataFrame:
    """``late_rows`` of several tables (name -> DataFrame), stacked."""
    out = None
    for name, df in tables.items():
        part = late_rows(df, name)
        out = part if out is None else out.unionByName(part)
    return out
