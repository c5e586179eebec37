"""Session construction and the shared working folder.

Jobs that write intermediate tables (staging areas, marts, quarantines,
checkpoints) put them under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting points at shared storage that every executor can reach;
the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime statistics, and splits skewed join
# partitions (one filer or candidate can hold a large share of the rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "campaignlake",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sized_conf(
    largest_shuffle_bytes: int, target_partition_bytes: int = 256 << 20, cores: int | None = None
) -> dict[str, str]:
    """Settings that keep shuffle partitions near ``target_partition_bytes``.

    ``largest_shuffle_bytes`` is the biggest exchange a job is expected to
    write -- for these jobs the projected columns of the largest table, since
    every group-by aggregates partially before its shuffle. The initial
    shuffle partition count covers it at the target size (never fewer than
    the cores, so every core has work); adaptive
    execution then coalesces the partitions of smaller stages and splits
    skewed ones, using the same target. Input splits use the same size, so a
    scan task and a shuffle partition hold about the same data and fit in
    executor memory with room for aggregation buffers.
    """
    partitions = max(cores or 1, -(-largest_shuffle_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and work tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_base(spark))


def new_work_root(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder for one run's work tables, under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/campaignlake/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Long jobs cut their lineage this way: a lost executor then costs the tasks
    it was running, not the stages before them.
    """
    path = f"{new_work_root(df.sparkSession, purpose)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
