"""Sinks: fully rebuilt tables and per-cycle partitions of raw tables.

Tables are Parquet folders. A raw table is partitioned by ``year`` (one folder
``year=<cycle>`` per election cycle), so replacing one cycle rewrites only that
folder and readers that filter on ``year`` prune the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.archives import staged_name


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Fully rebuild the table at ``path`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_cycles(df: DataFrame, path: str) -> DataFrame:
    """Fully rebuild a table with one folder per cycle and return it read back."""
    df.write.mode("overwrite").partitionBy("year").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    if table.isEmpty():
        # A cycle without rows keeps the columns readable.
        df.drop("year").limit(0).write.mode("overwrite").parquet(cycle_path(path, 0))
    return table


def mart_path(warehouse: str, name: str) -> str:
    """Where the daily rebuild writes a mart."""
    return f"{warehouse.rstrip('/')}/marts/{name}"


def cycle_path(table: str, cycle: int) -> str:
    return f"{table.rstrip('/')}/year={int(cycle)}"


def replace_cycle(rows: DataFrame, table: str, cycle: int) -> None:
    """Replace one cycle of a year-partitioned table with ``rows`` (which may be
    empty); other cycles are left alone. ``rows`` should come from a finished
    staging write, so a rerun after a stop writes the same partition again."""
    (
        rows.where(F.col("year") == int(cycle))
        .drop("year")
        .write.mode("overwrite")
        .parquet(cycle_path(table, cycle))
    )


def stage_parquet(df: DataFrame, root: str, dataset: str, cycle: int, as_of: dt.date, run_date: str) -> str:
    """Write one dataset-cycle as Parquet under ``<root>/<cycle>/<staged name>``,
    replacing an earlier staging of the same name; returns the path."""
    path = f"{root.rstrip('/')}/{int(cycle)}/{staged_name(dataset, cycle, as_of, run_date)}"
    df.write.mode("overwrite").parquet(path)
    return path
