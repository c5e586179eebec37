"""Landed bulk archives: discovery, and reading ZIP members as lines.

An archive is ``<folder>/<cycle>/<code><yy>.zip``. Archives are read on the
executors: the list of paths is distributed, tasks read each archive's
directory to list its members, and the (archive, member) pairs are spread
again so that every member is streamed by its own task through a
Hadoop-style URI with ``pyarrow.fs``, line by line in bounded Arrow batches.
No archive passes through the driver and memory per task stays flat whatever
the archive size. A member cannot be split, so the lines are rebalanced
after reading to spread the parsing.
"""

from __future__ import annotations

import datetime as dt
import sys
import zipfile
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import archive_code, archive_cycle
from ..schemas import DATASETS

# The functions below run inside Python tasks. Pickling this module by value
# ships them with the job, so executors need only pyarrow and numpy installed,
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "archive string, member string, line_no bigint, line binary, landed_at timestamp_ntz"
MEMBERS_SCHEMA = "archive string, member string, landed_at timestamp_ntz"

# Lines per Arrow batch emitted while streaming a member.
LINES_PER_BATCH = 50_000


def dataset_for_code(code):
    """Column mapping a file code to its dataset name."""
    pairs = [x for d in DATASETS.values() for x in (F.lit(d.file_code), F.lit(d.name))]
    return F.create_map(*pairs)[code]


def current_cycle(as_of: dt.date) -> int:
    """The as-of year rounded up to an even election year."""
    return as_of.year + as_of.year % 2


def staged_name(dataset: str, cycle: int, as_of: dt.date, run_date: str) -> str:
    """Name of a staged file: ``<dataset>_<cycle>`` for a closed cycle, with a
    ``<run_date>_`` prefix for the current or a later one."""
    base = f"{dataset}_{int(cycle)}"
    return base if int(cycle) < current_cycle(as_of) else f"{run_date}_{base}"


def discover_archives(lines: DataFrame, as_of: dt.date, run_date: str) -> DataFrame:
    """One row per archive: its dataset, cycle, staged output name, latest
    landing time and number of distinct top-level members.

    A cycle before the current one is staged as ``<dataset>_<cycle>``; the
    current or a later cycle gains a ``<run_date>_`` prefix, because its data
    can still change.
    """
    per_archive = lines.groupBy("archive").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_distinct(F.when(~F.col("member").contains("/"), F.col("member"))).alias("members"),
    )
    return _tag_archives(per_archive, as_of, run_date)


def _tag_archives(per_archive: DataFrame, as_of: dt.date, run_date: str) -> DataFrame:
    cycle = archive_cycle(F.col("archive"))
    dataset = dataset_for_code(archive_code(F.col("archive")))
    base = F.concat(dataset, F.lit("_"), cycle.cast("string"))
    staged = F.when(cycle < F.lit(current_cycle(as_of)), base).otherwise(
        F.concat(F.lit(run_date), F.lit("_"), base)
    )
    return per_archive.select(
        "archive",
        dataset.alias("dataset"),
        cycle.alias("cycle"),
        staged.alias("staged_name"),
        "landed_at",
        "members",
    )


def _count_members(batches):
    import pyarrow as pa

    for batch in batches:
        archives, counts = [], []
        for archive in batch.column("archive").to_pylist():
            filesystem, path = _filesystem_path(archive)
            # Only the central directory at the end of the file is read.
            with filesystem.open_input_file(path) as raw, zipfile.ZipFile(raw) as zf:
                names = {i.filename for i in zf.infolist() if not i.is_dir() and "/" not in i.filename}
            archives.append(archive)
            counts.append(len(names))
        yield pa.RecordBatch.from_arrays(
            [pa.array(archives, pa.string()), pa.array(counts, pa.int64())], names=["archive", "members"]
        )


def discover_landed_archives(spark: SparkSession, root: str, as_of: dt.date, run_date: str) -> DataFrame:
    """``discover_archives`` straight from a landing folder: the ``.zip`` files
    are listed without reading their contents, and each archive's top-level
    members are counted from its ZIP directory on an executor."""
    listed = list_landed_archives(spark, root)
    members = (
        listed.select("archive")
        .repartition(spark.sparkContext.defaultParallelism, "archive")
        .mapInArrow(_count_members, "archive string, members bigint")
    )
    return _tag_archives(listed.join(members, "archive"), as_of, run_date)


def list_landed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Paths and landing times of the ``.zip`` files under ``root``; file
    contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
        .select(F.col("path").alias("archive"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"))
    )


def _filesystem_path(uri: str):
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def _member_line_chunks(handle, chunk_bytes: int = 1 << 22) -> Iterator[list[bytes]]:
    """Lists of consecutive lines of one member, split at newlines (a trailing
    carriage return is dropped), read ``chunk_bytes`` at a time."""
    tail = b""
    while True:
        chunk = handle.read(chunk_bytes)
        if not chunk:
            break
        parts = (tail + chunk).split(b"\n")
        tail = parts.pop()
        yield [p[:-1] if p.endswith(b"\r") else p for p in parts]
    if tail:
        yield [tail[:-1] if tail.endswith(b"\r") else tail]


def _list_members(batches, include_nested: bool):
    """(archive, member, landed_at) for the file members of each archive, read
    from the ZIP directory only."""
    import pyarrow as pa

    for batch in batches:
        archives, members, landed = [], [], []
        for archive, landed_at in zip(batch.column("archive").to_pylist(), batch.column("landed_at").to_pylist()):
            filesystem, path = _filesystem_path(archive)
            with filesystem.open_input_file(path) as raw, zipfile.ZipFile(raw) as zf:
                for info in zf.infolist():
                    if info.is_dir() or ("/" in info.filename and not include_nested):
                        continue
                    archives.append(archive)
                    members.append(info.filename)
                    landed.append(landed_at)
        yield pa.RecordBatch.from_arrays(
            [pa.array(archives, pa.string()), pa.array(members, pa.string()), pa.array(landed, pa.timestamp("us"))],
            names=["archive", "member", "landed_at"],
        )


def _read_members(batches, lines_per_batch: int):
    """Stream the lines of each listed (archive, member) in bounded batches."""
    import pyarrow as pa

    def emit(archive, member, first_no, lines, landed_at):
        n = len(lines)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([archive] * n, pa.string()),
                pa.array([member] * n, pa.string()),
                pa.array(range(first_no, first_no + n), pa.int64()),
                pa.array(lines, pa.binary()),
                pa.array([landed_at] * n, pa.timestamp("us")),
            ],
            names=["archive", "member", "line_no", "line", "landed_at"],
        )

    for batch in batches:
        rows = zip(
            batch.column("archive").to_pylist(),
            batch.column("member").to_pylist(),
            batch.column("landed_at").to_pylist(),
        )
        for archive, member_name, landed_at in rows:
            filesystem, path = _filesystem_path(archive)
            with filesystem.open_input_file(path) as raw, zipfile.ZipFile(raw) as zf:
                next_no = 0
                with zf.open(member_name) as member:
                    for lines in _member_line_chunks(member):
                        for start in range(0, len(lines), lines_per_batch):
                            part = lines[start : start + lines_per_batch]
                            yield emit(archive, member_name, next_no, part, landed_at)
                            next_no += len(part)


def read_zip_lines(
    archives: DataFrame,
    include_nested: bool = False,
    partitions: int | None = None,
    lines_per_batch: int = LINES_PER_BATCH,
) -> DataFrame:
    """Lines of the members of the archives listed in ``archives`` (columns
    ``archive`` and ``landed_at``), as the archive-lines table.

    First each archive's directory is read to list its members; the
    (archive, member) pairs are then spread over ``partitions`` tasks (default:
    the cluster's parallelism, since the work is decompression, not the few
    bytes of the listing), so the members of one archive decompress in
    parallel, each streamed in bounded batches. A member is one compressed
    stream and cannot be split, so the lines are rebalanced afterwards
    (adaptive execution sizes those partitions by bytes) for the parsing that
    follows.
    """
    spark = archives.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    members = (
        archives.select("archive", "landed_at")
        .repartition(n, "archive")
        .mapInArrow(lambda it: _list_members(it, include_nested), MEMBERS_SCHEMA)
    )
    lines = members.repartition(n, "archive", "member").mapInArrow(
        lambda it: _read_members(it, lines_per_batch), LINES_SCHEMA
    )
    return lines.hint("rebalance")


def landed_lines(spark: SparkSession, landing: str, dataset: str | None = None, **options) -> DataFrame:
    """The archive lines under ``landing``; with ``dataset``, only the archives
    of that dataset are opened (chosen by file name from the listing)."""
    listed = list_landed_archives(spark, landing)
    if dataset is not None:
        code = DATASETS[dataset].file_code
        listed = listed.where(archive_code(F.col("archive")) == code)
    return read_zip_lines(listed, **options)
