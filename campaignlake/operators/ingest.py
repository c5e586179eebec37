"""From landed archive lines to typed raw rows, and rejects with reasons.

Input is a table of archive lines: ``archive`` (``.../<cycle>/<code><yy>.zip``),
``member`` (file inside the archive), ``line_no`` and the raw ``line`` bytes.
Per line, in order: bytes that are not valid UTF-8 are deleted; each ``,|``
becomes ``|`` in one left-to-right pass; double and single quotes are deleted;
blank lines are skipped; fields split on ``|`` and are named by position
(missing or empty fields are NULL, surplus fields ignored, no header line).
Numbers that do not parse become NULL; dates read MMDDYYYY, else MM/DD/YYYY.
A line with text longer than its declared width, or a number beyond its
declared precision, is rejected and its offending columns are named.

Members whose name contains ``/`` are nested (for example ``by_date/...``
copies) and are skipped. Everything is built-in expressions in one narrow
stage per dataset.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import NUMERIC_TEXT, reject_reasons, typed_value
from ..functions.text import decode_line, field, file_name, is_blank, parent_folder, split_fields
from ..schemas import DATASETS, Dataset

PROVENANCE = ["archive", "member", "line_no"]


def archive_cycle(archive: Column) -> Column:
    """The election cycle: the four-digit folder that holds the archive."""
    folder = parent_folder(archive)
    return F.when(folder.rlike(r"^\d{4}$"), folder.cast("int"))


def archive_code(archive: Column, datasets: Iterable[Dataset] = DATASETS.values()) -> Column:
    """The dataset file code an archive name starts with (NULL if none)."""
    name = file_name(archive)
    expr = None
    # Longer codes first, so that no code shadows another that extends it.
    for d in sorted(datasets, key=lambda d: -len(d.file_code)):
        cond = name.startswith(d.file_code)
        expr = F.when(cond, F.lit(d.file_code)) if expr is None else expr.when(cond, F.lit(d.file_code))
    return expr


def top_level_lines(lines: DataFrame) -> DataFrame:
    """Non-nested, non-blank lines, cleaned, with their cycle and dataset code."""
    text = decode_line(F.col("line"))
    return (
        lines.where(~F.col("member").contains("/"))
        .select(
            *PROVENANCE,
            archive_code(F.col("archive")).alias("file_code"),
            archive_cycle(F.col("archive")).alias("year"),
            text.alias("text"),
        )
        .where(~is_blank(F.col("text")))
    )


def split_delimited(lines: DataFrame, dataset: Dataset, text: str = "text") -> DataFrame:
    """Name the pipe-separated fields of ``text`` by the dataset's column order.

    Every field stays text here; a missing or empty field is NULL and surplus
    fields are ignored. Other columns of ``lines`` (provenance, ``year``) are
    kept ahead of the fields.
    """
    keep = [c for c in lines.columns if c not in (text, "file_code")]
    split = lines.select(*keep, split_fields(F.col(text)).alias("_fields"))
    return split.select(*keep, *[field(F.col("_fields"), i).alias(f.name) for i, f in enumerate(dataset.fields)])


def cast_by_dictionary(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Type each text field by its declaration. A number that does not parse
    becomes NULL; a value too wide or too large for its declaration also
    becomes NULL here -- ``reject_reasons`` tells those apart."""
    declared = {f.name: f for f in dataset.fields}
    return raw.select(
        *[typed_value(F.col(c), declared[c]).alias(c) if c in declared else F.col(c) for c in raw.columns]
    )


def with_reject_reasons(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``bad_columns``: the fields whose text is longer than its declared
    width or whose number exceeds its declared precision, in file order."""
    return raw.withColumn("bad_columns", reject_reasons([(f, F.col(f.name)) for f in dataset.fields]))


def parse_dataset_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """The dataset's lines as typed columns, plus ``year``, provenance and
    ``bad_columns`` (empty for an accepted line). A line of an archive outside a
    cycle folder has no year; that is named first.

    The steps -- clean, split, find reasons, type -- are separate projections
    that Catalyst fuses into one code-generated stage.
    """
    cleaned = lines.where(file_name(F.col("archive")).startswith(dataset.file_code)).transform(top_level_lines)
    raw = with_reject_reasons(split_delimited(cleaned, dataset), dataset)
    unplaced = F.when(F.col("year").isNull(), F.concat(F.array(F.lit("year")), "bad_columns"))
    raw = raw.withColumn("bad_columns", F.coalesce(unplaced, "bad_columns"))
    return cast_by_dictionary(raw, dataset).select(*dataset.columns, "year", *PROVENANCE, "bad_columns")


def declared_layout(spark, datasets: Sequence[Dataset]) -> DataFrame:
    """One row per (dataset code, field position): the declared column name,
    its text width, and for numbers the scale and the first magnitude that no
    longer fits (10 ** (precision - scale)). Position 0 is the year, which holds
    text only if it can't be told."""
    rows = [(d.file_code, d.name, 0, "year", 0, None, None) for d in datasets]
    for d in datasets:
        for pos, f in enumerate(d.fields, 1):
            limit = Decimal(10) ** (f.precision - f.scale) if f.kind == "decimal" else None
            rows.append((d.file_code, d.name, pos, f.name, f.width, f.scale, limit))
    return spark.createDataFrame(
        rows,
        "file_code string, dataset string, pos int, name string, width int, scale int, limit decimal(38,0)",
    )


def find_rejects(lines: DataFrame, datasets: Sequence[Dataset] | None = None) -> DataFrame:
    """Rejected lines of several datasets in a single pass over ``lines``.

    Each line's fields are exploded with their positions and joined to the
    declared layout (a small broadcast table of at most a few hundred rows),
    so one simple check serves every dataset and position. Only the fields
    that break their declaration are shuffled, to gather each rejected line's
    column names in file order. Equivalent to
    the rejected rows of ``parse_dataset_lines`` for each dataset, without one
    scan of the lines per dataset. A repeated line counts once.
    """
    datasets = list(datasets or DATASETS.values())
    layout = F.broadcast(declared_layout(lines.sparkSession, datasets))
    no_year = F.when(F.col("year").isNull(), F.lit("none"))
    fields = (
        lines.transform(top_level_lines)
        .where(F.col("file_code").isin([d.file_code for d in datasets]))
        .select(*PROVENANCE, "year", "file_code", F.posexplode(F.concat(F.array(no_year), split_fields(F.col("text")))).alias("pos", "value"))
        .select(
            *PROVENANCE,
            "year",
            "file_code",
            F.col("pos").cast("int").alias("pos"),
            F.nullif("value", F.lit("")).alias("raw"),
        )
        .where(F.col("raw").isNotNull())
    )
    raw = F.col("raw")
    too_long = F.coalesce(F.length(raw) > F.col("width"), F.lit(False))
    too_large = F.lit(False)
    for scale in sorted({f.scale for d in datasets for f in d.fields if f.kind == "decimal"}):
        wide = raw.try_cast(f"decimal(38,{scale})")
        over = F.when(wide.isNull(), raw.rlike(NUMERIC_TEXT)).otherwise(F.abs(wide) >= F.col("limit"))
        too_large = too_large | ((F.col("scale") == scale) & F.coalesce(over, F.lit(False)))
    broken = fields.join(layout, ["file_code", "pos"]).where(too_long | too_large)
    return broken.groupBy(*PROVENANCE, "year", "dataset").agg(
        F.sort_array(F.collect_set(F.struct("pos", "name"))).getField("name").alias("bad_columns")
    )


def conform_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Map a staged file's columns onto a declared table by name, ignoring case.

    Declared columns missing from ``df`` become typed NULLs, extra columns are
    dropped, and the columns come out in declared order and types.
    """
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_cycles(table: DataFrame, cycles: Iterable[int]) -> DataFrame:
    """The chosen cycles of a year-partitioned raw table, every row kept."""
    return table.where(F.col("year").isin([int(c) for c in cycles]))


def union_cycle_tables(tables: dict[int, DataFrame]) -> DataFrame:
    """``UNION ALL`` of separate per-cycle tables, adding each one's ``year``."""
    out = None
    for cycle, df in tables.items():
        part = df.withColumn("year", F.lit(int(cycle)))
        out = part if out is None else out.unionByName(part)
    return out
