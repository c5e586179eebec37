"""The daily rebuild: expose the staging views and fully rebuild the marts.

Staging models are registered as temporary views (lazy, read through by the
marts). Each mart is written once as a Parquet table under
``<warehouse>/marts/<name>``; the categories mart is computed from the written
expenditures-by-committee mart rather than from the raw tables again.

Marts that hold sums are added up from the sums of each cycle, which are kept
under ``<warehouse>/mart_cycles/<name>``. When some cycles are reloaded, only
their sums and their rows of the expenditure marts are computed anew
(``update_marts``); the transactions of other cycles aren't read.

Marts that cards filter by candidate are written clustered by the candidate
name (range-partitioned, then sorted within each file), so the Parquet
statistics of each row group let a candidate filter skip most of the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts
from ..sources.tables import Codebooks
from .models import MARTS, STAGING_MODELS, Models
from .store import mart_path, replace_cycle, write_cycles, write_table

# Marts read with a candidate filter, and the column they are clustered by.
CLUSTER_BY = {
    "fct_committee_contributions": "cand_recipient",
    "agg_oper_exp_by_cand": "cand_name",
}


# Marts with one row per expenditure, stored by cycle.
BY_CYCLE = ("agg_oper_exp_by_comm", "agg_oper_exp_by_cand")


def _cycle_sums(models: Models, name: str, by_comm: DataFrame) -> DataFrame:
    """The sums of a mart per cycle: year, the mart's groups, and its amount last."""
    by = ("year",)
    if name == "agg_indiv_contr_by_cand":
        return marts.agg_indiv_contr_by_cand(
            models.stg_candidates, models.raw.cand_comm_linkage, models.stg_individual_contributions, by=by
        )
    if name == "agg_indiv_contr_by_state":
        return marts.agg_indiv_contr_by_state(models.stg_individual_contributions, by=by)
    return marts.agg_oper_exp_categories(by_comm, by=by)


SUMMED = ("agg_indiv_contr_by_cand", "agg_indiv_contr_by_state", "agg_oper_exp_categories")


def _sums_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/mart_cycles/{name}"


def _added_up(sums: DataFrame) -> DataFrame:
    *groups, amount = [c for c in sums.columns if c != "year"]
    return sums.groupBy(*groups).agg(F.sum(amount).cast(sums.schema[amount].dataType).alias(amount))


def _clustered(df: DataFrame, name: str) -> DataFrame:
    if name not in CLUSTER_BY:
        return df
    # The record id splits the rows of a candidate who has very many.
    order = [*(["year"] if name in BY_CYCLE else []), CLUSTER_BY[name], "sub_id"]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def build_marts(
    spark: SparkSession,
    raw_root: str,
    warehouse: str,
    cycles: list[int] | None = None,
    codebooks: Codebooks | None = None,
) -> DataFrame:
    """Rebuild every mart, over ``cycles`` or all cycles; returns one row per
    mart: (model, kind, rows). Code lists come from ``<raw_root>/codebooks.parquet``
    unless given (for example rebuilt from the help pages)."""
    models = Models(spark, raw_root, codebooks=codebooks, cycles=cycles)
    for name in STAGING_MODELS:
        getattr(models, name).createOrReplaceTempView(name)
    written: dict[str, DataFrame] = {}
    for name in MARTS:
        path = mart_path(warehouse, name)
        if name in SUMMED:
            sums = write_cycles(_cycle_sums(models, name, written.get("agg_oper_exp_by_comm")), _sums_path(warehouse, name))
            written[name] = write_table(_added_up(sums), path)
        elif name in BY_CYCLE:
            written[name] = write_cycles(_clustered(getattr(models, name), name), path)
        else:
            written[name] = write_table(_clustered(getattr(models, name), name), path)
        written[name].createOrReplaceTempView(name)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), F.lit("mart").alias("kind"), "rows")
        for name, df in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def update_marts(
    spark: SparkSession, raw_root: str, warehouse: str, cycles: list[int], codebooks: Codebooks | None = None
) -> None:
    """Bring the contribution and expenditure marts of ``build_marts`` up to date after
    ``cycles`` of their transactions were reloaded.

    Each reloaded cycle's rows and sums replace the stored ones, so running it
    again, also after a stop, changes nothing more. The result equals a full
    rebuild as long as the other cycles and the code lists are as they were.
    """
    for cycle in cycles:
        models = Models(spark, raw_root, codebooks=codebooks, cycles=[cycle])
        for name in BY_CYCLE:
            replace_cycle(_clustered(getattr(models, name), name), mart_path(warehouse, name), cycle)
        by_comm = spark.read.schema(models.agg_oper_exp_by_comm.schema).parquet(mart_path(warehouse, "agg_oper_exp_by_comm"))
        for name in SUMMED:
            sums = _cycle_sums(models, name, by_comm.where(F.col("year") == cycle))
            replace_cycle(sums, _sums_path(warehouse, name), cycle)
    for name in SUMMED:
        write_table(_added_up(spark.read.parquet(_sums_path(warehouse, name))), mart_path(warehouse, name))
