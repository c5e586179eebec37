"""Load whatever archives the data dictionaries declare.

The columns, types and widths of every dataset come from its dictionary rows, so
a new dataset needs such rows and no new code. Each dataset and cycle is parsed
once into a staged file; the raw table and the quarantine are then replaced from
it for that cycle only, so a run that stopped can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import file_name
from ..operators.ingest import PROVENANCE, archive_cycle, conform_by_name, parse_dataset_lines
from ..schemas import Dataset, Field
from ..sources.metadata import derive_dataset_schemas
from .ingest import quarantine_path, raw_table_path
from .store import replace_cycle, stage_parquet


def _field(name: str, spark_type: str, width: int | None) -> Field:
    number = re.fullmatch(r"decimal\((\d+),(\d+)\)", spark_type)
    if number:
        return Field(name, "decimal", precision=int(number[1]), scale=int(number[2]))
    if spark_type not in ("string", "date"):
        raise ValueError(f"column {name}: archives can't be read as {spark_type}")
    return Field(name, spark_type, width=width)


def declared_datasets(dictionaries: DataFrame) -> dict[Dataset, list[int]]:
    """Each dataset of the dictionaries (dataset, file_code, position, attribute,
    data_type), with the positions of its columns."""
    types = derive_dataset_schemas(dictionaries.withColumnRenamed("data_type", "type_text"))
    codes = {r.dataset: r.file_code for r in dictionaries.select("dataset", "file_code").distinct().collect()}
    # One row per declared column.
    columns: dict[str, list] = {name: [] for name in codes}
    for row in types.orderBy("dataset", "position").collect():
        columns[row.dataset].append(row)
    return {
        Dataset(name, codes[name], tuple(_field(r.column, r.spark_type, r.width) for r in rows)): [r.position for r in rows]
        for name, rows in columns.items()
    }


def _column_counts(staged: DataFrame, dataset: Dataset, positions: list[int], cycle: int) -> DataFrame:
    """One row per column: lines accepted and rejected, and accepted ones that fill it."""
    accepted = F.size("bad_columns") == 0
    columns = [
        F.struct(
            F.lit(position).cast("long").alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.spark_type.simpleString()).alias("column_type"),
            F.count_if(accepted & F.col(field.name).isNotNull()).alias("filled"),
        )
        for position, field in zip(positions, dataset.fields)
    ]
    counts = staged.agg(
        F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected"), F.array(*columns).alias("columns")
    )
    return counts.select("accepted", "rejected", F.explode("columns").alias("c")).select(
        F.lit(dataset.name).alias("dataset"), F.lit(cycle).alias("year"),
        "c.position", "c.column_name", "c.column_type", "accepted", "rejected", "c.filled",
    )


def load_by_dictionary(
    lines: DataFrame, dictionaries: DataFrame, warehouse: str, as_of: dt.date, run_date: str
) -> DataFrame:
    """Load the landed ``lines`` of every declared dataset into ``warehouse``.

    Archives are named ``<file_code><yy>.zip`` and lie in a folder named for their
    cycle; others are left out. Returns, per dataset, cycle and declared column,
    how many lines were accepted and rejected and how many accepted ones have a
    value there.
    """
    spark = lines.sparkSession
    # One row per archive: a few per dataset and cycle.
    code = F.regexp_extract(file_name(F.col("archive")), r"^(.+)\d\d\.zip$", 1)
    landed = lines.select("archive", code.alias("code"), archive_cycle(F.col("archive")).alias("cycle")).distinct().collect()
    reports = []
    for dataset, positions in declared_datasets(dictionaries).items():
        for cycle in sorted({r.cycle for r in landed if r.code == dataset.file_code and r.cycle}):
            archives = [r.archive for r in landed if (r.code, r.cycle) == (dataset.file_code, cycle)]
            parsed = parse_dataset_lines(lines.where(F.col("archive").isin(archives)), dataset)
            staged = spark.read.schema(parsed.schema).parquet(
                stage_parquet(parsed, f"{warehouse}/_staging", dataset.name, cycle, as_of, run_date)
            )
            good = F.size("bad_columns") == 0
            replace_cycle(conform_by_name(staged.where(good), dataset.schema), raw_table_path(warehouse, dataset), cycle)
            rejects = staged.where(~good).select(*PROVENANCE, "bad_columns", "year")
            replace_cycle(rejects, f"{quarantine_path(warehouse)}/dataset={dataset.name}", cycle)
            reports.append(_column_counts(staged, dataset, positions, cycle))
    if not reports:
        return spark.createDataFrame(
            [],
            "dataset string, year int, position long, column_name string, column_type string, "
            "accepted long, rejected long, filled long",
        )
    return reduce(DataFrame.unionByName, reports)
