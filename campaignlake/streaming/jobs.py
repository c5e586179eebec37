"""Structured Streaming jobs: live by-state totals and continuous ingest.

Progress is recorded in a checkpoint folder on shared storage, so a stopped
query resumes where it left off. Both sinks are idempotent per micro-batch: a
batch that is replayed after a failure writes the same output again instead
of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import PROVENANCE, parse_dataset_lines
from ..operators.marts import agg_indiv_contr_by_state
from ..operators.staging import stg_individual_contributions
from ..schemas import DATASETS, Dataset
from ..sources.tables import Codebooks


def indiv_contr_by_state_stream(contributions: DataFrame, codebooks: Codebooks) -> DataFrame:
    """By-state totals over a stream of raw individual contributions.

    The code lookups are static and joined to each micro-batch. The running
    state is one row per state code, so it stays small however long the stream
    runs, and late rows (dated in an earlier cycle or arriving after others)
    are simply added to their state's total.
    """
    return agg_indiv_contr_by_state(stg_individual_contributions(contributions, codebooks))


def _with_trigger(writer, available_now: bool, processing_time: str | None):
    """Process what is available and stop, or run on a processing-time trigger."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def publish_totals(batch: DataFrame, output: str) -> None:
    """Replace ``output`` with one complete-mode result; replaying a batch
    writes the same table again."""
    batch.write.mode("overwrite").parquet(output)


def start_state_totals(
    totals: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``output`` equal to the current totals: complete-mode results,
    each micro-batch overwriting the table with the full (small) result."""
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: publish_totals(batch, output))
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, available_now, processing_time).start()


def publish_ingest_batch(
    batch: DataFrame, batch_id: int, dataset: Dataset | str, table: str, quarantine: str
) -> None:
    """Parse one micro-batch of archive lines and write its accepted rows and
    rejects to the ``batch_id`` partitions of ``table`` and ``quarantine``.

    Dynamic partition overwrite replaces exactly those partitions, so running
    the same batch again -- after a stop at any point -- leaves the same rows.
    """
    dataset = DATASETS[dataset] if isinstance(dataset, str) else dataset
    parsed = parse_dataset_lines(batch, dataset).withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        dynamic = {"partitionOverwriteMode": "dynamic"}
        (
            parsed.where(F.size("bad_columns") == 0)
            .select(*dataset.columns, "year", "batch_id")
            .write.mode("overwrite")
            .options(**dynamic)
            .partitionBy("year", "batch_id")
            .parquet(table)
        )
        (
            parsed.where(F.size("bad_columns") > 0)
            .select(*PROVENANCE, "bad_columns", F.lit(dataset.name).alias("dataset"), "year", "batch_id")
            .write.mode("overwrite")
            .options(**dynamic)
            .partitionBy("dataset", "year", "batch_id")
            .parquet(quarantine)
        )
    finally:
        parsed.unpersist()


def start_ingest_stream(
    lines: DataFrame,
    dataset: Dataset | str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of archive lines into ``table`` (partitioned by
    ``year`` and ``batch_id``) and quarantine its rejects, one micro-batch at
    a time with ``publish_ingest_batch``. Progress is kept in ``checkpoint``,
    so a restarted query resumes after the last finished batch and replays an
    unfinished one."""
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: publish_ingest_batch(batch, batch_id, dataset, table, quarantine)
    ).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, available_now, processing_time).start()


def read_streamed_table(spark, table: str, dataset: Dataset | str) -> DataFrame:
    """The rows an ingest stream has written, in the raw table's columns."""
    dataset = DATASETS[dataset] if isinstance(dataset, str) else dataset
    schema = dataset.schema.add("batch_id", "long")
    return spark.read.schema(schema).parquet(table).select(*dataset.columns, "year")
