"""Ingest jobs: archive lines -> staged rows -> raw table cycles + quarantine.

Warehouse layout under one root folder:

* ``raw/<dataset>.parquet/year=<cycle>/`` -- the typed raw tables, so that
  ``<warehouse>/raw`` is itself a folder of raw tables for the model graph;
* ``quarantine/dataset=<dataset>/year=<cycle>/`` -- rejected lines with the
  names of their offending columns;
* ``_staging/<dataset>/`` -- the parsed lines of the latest run.

A run parses its lines once and writes them to the dataset's staging folder,
replacing those of the run before. Only
after staging has finished are the affected cycles of the raw table and of
the quarantine replaced from it, so a rerun after a stop at any point writes
the same partitions again: the job is idempotent, and cycles it does not touch
stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import (
    PROVENANCE,
    archive_code,
    archive_cycle,
    find_rejects,
    parse_dataset_lines,
)
from ..operators.realign import parse_realigned
from ..schemas import DATASETS, Dataset
from .store import cycle_path


def raw_table_path(warehouse: str, dataset: Dataset | str) -> str:
    name = dataset if isinstance(dataset, str) else dataset.name
    return f"{warehouse.rstrip('/')}/raw/{name}.parquet"


def quarantine_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/quarantine"


def _staging_path(warehouse: str, dataset: Dataset) -> str:
    return f"{warehouse.rstrip('/')}/_staging/{dataset.name}"


def stage_lines(lines: DataFrame, dataset: Dataset, staging: str) -> DataFrame:
    """Parse the dataset's lines once and write them, accepted and rejected,
    to ``staging``; returns the staged rows read back."""
    parsed = parse_dataset_lines(lines, dataset).withColumn("rejected", F.size("bad_columns") > 0)
    parsed.write.mode("overwrite").partitionBy("year", "rejected").parquet(staging)
    return lines.sparkSession.read.schema(parsed.schema).parquet(staging)


def _quarantine_rows(staged: DataFrame, dataset: Dataset) -> DataFrame:
    return staged.where(F.col("rejected")).select(
        *PROVENANCE, "bad_columns", F.lit(dataset.name).alias("dataset"), "year"
    )


def _publish(staged: DataFrame, dataset: Dataset, warehouse: str, cycles: list[int] | None) -> list[int]:
    """Replace ``cycles`` (default: every staged cycle) of the raw table and of
    the quarantine from staging; returns the cycles replaced."""
    # One row per staged partition: a handful of (cycle, rejected) pairs.
    present = {(r["year"], r["rejected"]) for r in staged.select("year", "rejected").distinct().collect()}
    if cycles is None:
        cycles = sorted({year for year, _ in present if year is not None})
    if not cycles and not present:
        return []
    raw = raw_table_path(warehouse, dataset)
    quarantine = quarantine_path(warehouse)
    accepted = staged.where(~F.col("rejected") & F.col("year").isin(cycles)).select(*dataset.columns, "year")
    # Lines without a cycle can only be quarantined.
    rejected = _quarantine_rows(staged, dataset).where(F.col("year").isin(cycles) | F.col("year").isNull())
    dynamic = {"partitionOverwriteMode": "dynamic"}
    accepted.write.mode("overwrite").options(**dynamic).partitionBy("year").parquet(raw)
    rejected.write.mode("overwrite").options(**dynamic).partitionBy("dataset", "year").parquet(quarantine)
    # A cycle without rows of a kind still has to be emptied of earlier ones.
    for cycle in cycles:
        if (cycle, False) not in present:
            accepted.drop("year").limit(0).write.mode("overwrite").parquet(cycle_path(raw, cycle))
        if (cycle, True) not in present:
            (
                rejected.drop("dataset", "year")
                .limit(0)
                .write.mode("overwrite")
                .parquet(cycle_path(f"{quarantine}/dataset={dataset.name}", cycle))
            )
    return cycles


def ingest_dataset(
    lines: DataFrame, dataset: Dataset | str, warehouse: str, cycles: list[int] | None = None
) -> DataFrame:
    """Ingest the dataset's archive lines into its raw table, replacing the
    cycles they cover (or ``cycles``), and quarantine the rejects. Returns the
    raw table read back."""
    dataset = DATASETS[dataset] if isinstance(dataset, str) else dataset
    if cycles is not None:
        lines = lines.where(archive_cycle(F.col("archive")).isin([int(c) for c in cycles]))
    staged = stage_lines(lines, dataset, _staging_path(warehouse, dataset))
    replaced = _publish(staged, dataset, warehouse, None if cycles is None else [int(c) for c in cycles])
    if not replaced:
        return lines.sparkSession.createDataFrame([], dataset.schema)
    return read_raw_table(lines.sparkSession, warehouse, dataset)


def reload_cycle(lines: DataFrame, dataset: Dataset | str, warehouse: str, cycle: int) -> DataFrame:
    """Rerun the ingest of one cycle into a raw table that holds many cycles.

    The cycle is emptied even when none of its lines is accepted."""
    return ingest_dataset(lines, dataset, warehouse, cycles=[int(cycle)])


def ingest_realigned(lines: DataFrame, dataset: Dataset | str, warehouse: str) -> DataFrame:
    """Load cleaned ``lines`` after repairing those with a stray separator.

    Replaces the cycles that the lines cover in the raw table and the
    quarantine, as ``ingest_dataset`` does. The original text of every repaired line is
    kept under ``<warehouse>/repairs/dataset=<dataset>``. Returns the accepted
    rows with their provenance and ``repaired``.
    """
    dataset = DATASETS[dataset] if isinstance(dataset, str) else dataset
    parsed = parse_realigned(lines, dataset).withColumn("rejected", F.size("bad_columns") > 0)
    staging = _staging_path(warehouse, dataset)
    parsed.write.mode("overwrite").partitionBy("year", "rejected").parquet(staging)
    staged = lines.sparkSession.read.schema(parsed.schema).parquet(staging)
    _publish(staged, dataset, warehouse, None)
    repairs = staged.where("original is not null").select(*PROVENANCE, "year", "original")
    repairs.write.mode("overwrite").parquet(f"{warehouse.rstrip('/')}/repairs/dataset={dataset.name}")
    return staged.where("not rejected").select(
        *PROVENANCE, F.col("original").isNotNull().alias("repaired"), *dataset.columns, "year"
    )


def read_raw_table(spark: SparkSession, warehouse: str, dataset: Dataset | str) -> DataFrame:
    dataset = DATASETS[dataset] if isinstance(dataset, str) else dataset
    return spark.read.schema(dataset.schema).parquet(raw_table_path(warehouse, dataset))


def quarantine_rejects(lines: DataFrame, warehouse: str, datasets: list[Dataset] | None = None) -> DataFrame:
    """Find the rejected lines of every dataset in one pass and write them as the
    quarantine, replacing the (dataset, cycle) partitions that ``lines`` cover,
    also where nothing is rejected any more. Returns them read back."""
    datasets = list(datasets or DATASETS.values())
    rejects = find_rejects(lines, datasets).select(*PROVENANCE, "bad_columns", "dataset", "year")
    path = quarantine_path(warehouse)
    # Few rows, staged first so that the lines are parsed once.
    staging = f"{warehouse.rstrip('/')}/_staging/rejects"
    rejects.write.mode("overwrite").parquet(staging)
    staged = lines.sparkSession.read.schema(rejects.schema).parquet(staging)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "year")
        .parquet(path)
    )
    # One row per dataset and cycle that landed.
    names = {d.file_code: d.name for d in datasets}
    landed = lines.select(
        archive_code(F.col("archive"), datasets).alias("code"), archive_cycle(F.col("archive")).alias("year")
    ).distinct()
    covered = {(names[r.code], r.year) for r in landed.collect() if r.code and r.year}
    broken = {tuple(r) for r in staged.select("dataset", "year").distinct().collect()}
    for dataset, cycle in sorted(covered - broken):
        empty = rejects.drop("dataset", "year").limit(0)
        empty.write.mode("overwrite").parquet(cycle_path(f"{path}/dataset={dataset}", cycle))
    return lines.sparkSession.read.schema(rejects.schema).parquet(path)
