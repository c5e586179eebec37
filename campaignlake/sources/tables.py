"""Readers for the stored raw tables and the code lookups.

A raw table lives at ``<root>/<name>.parquet``: either one Parquet file or a
folder partitioned by ``year``. Reading is lazy; filters on ``year`` prune
partitions and only the columns a query uses are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..codes import CODEBOOK_COLUMNS

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table, or ``None`` when it does not exist under ``root``."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


@dataclass
class Codebooks:
    """The code lookups, held as one table of (codebook, code, description).

    ``lookup(name)`` returns the two columns the models join on, named as they
    expect (for example ``party_code`` and ``party``). The joins carry no hint:
    adaptive execution broadcasts a list whose measured size is small.
    """

    table: DataFrame

    def lookup(self, name: str) -> DataFrame:
        """The code list ``name`` as (key, label) columns."""
        key, label = CODEBOOK_COLUMNS[name]
        return self.table.where(F.col("codebook") == name).select(
            F.col("code").alias(key), F.col("description").alias(label)
        )


def read_codebooks(spark: SparkSession, root: str) -> Codebooks:
    return Codebooks(read_table(spark, root, "codebooks"))


def read_codebook_file(spark: SparkSession, path: str, codebook: str) -> DataFrame:
    """One pipe-delimited code list with a ``code|description`` header and
    double-quoted labels, as rows of the combined codebooks table."""
    df = (
        spark.read.option("sep", "|")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .schema("code string, description string")
        .csv(path)
    )
    return df.select(F.lit(codebook).alias("codebook"), "code", "description")


@dataclass
class RawTables:
    """Lazy handles on the raw tables under one folder, optionally limited to
    some election cycles (a filter on ``year`` that prunes partitions)."""

    spark: SparkSession
    root: str
    cycles: tuple[int, ...] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        if self.cycles is not None:
            df = df.where(F.col("year").isin(list(self.cycles)))
        return df

    @property
    def codebooks(self) -> Codebooks:
        return read_codebooks(self.spark, self.root)
