"""The whole daily run: landed archive lines to raw tables, marts and their checks."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ingest import archive_cycle
from ..operators.quality import mart_quality_report
from ..sources.tables import Codebooks, try_read_table
from .build import build_marts
from .ingest import ingest_dataset
from .models import Models
from .store import write_table

# The amount that each mart adds up.
MART_AMOUNTS = {
    "agg_indiv_contr_by_cand": "total_contributions",
    "agg_indiv_contr_by_state": "sum_indiv_contr",
    "agg_oper_exp_by_comm": "transaction_amt",
    "agg_oper_exp_by_cand": "transaction_amt",
    "agg_oper_exp_categories": "transaction_amt",
    "fct_committee_contributions": "transaction_amt",
}


def refresh_from_archives(
    lines: DataFrame, datasets: Iterable[str], modelled: Iterable[str], codebooks: Codebooks, warehouse: str
) -> DataFrame:
    """Ingest ``datasets`` from the landed ``lines``, rebuild all marts and check them.

    Raw tables and rejected lines are replaced for the cycles that landed. A
    table of ``modelled`` that nothing has landed for yet is created empty, so
    that the models can be built. The checks are written to
    ``<warehouse>/checks/marts``. Returns (mart, n_rows, total) per mart.
    """
    spark = lines.sparkSession
    # One row per cycle.
    cycles = [r[0] for r in lines.select(archive_cycle(F.col("archive"))).distinct().collect() if r[0]]
    if not cycles:
        raise ValueError("no archive has landed in a cycle folder")
    raw = f"{warehouse}/raw"
    for name in datasets:
        ingest_dataset(lines, name, warehouse)
    for name in modelled:
        if try_read_table(spark, raw, name) is None:
            ingest_dataset(lines.limit(0), name, warehouse, cycles=cycles)
    build_marts(spark, raw, warehouse, codebooks=codebooks)
    built = Models(spark, raw, codebooks=codebooks, built_marts=warehouse)
    checks = mart_quality_report(built.agg_indiv_contr_by_cand, built.agg_oper_exp_categories, built.raw.candidate_master)
    write_table(checks, f"{warehouse}/checks/marts")
    totals = [
        getattr(built, mart).agg(F.count("*").alias("n_rows"), F.coalesce(F.sum(amount), F.lit(0)).alias("total"))
        .select(F.lit(mart).alias("mart"), "n_rows", F.col("total").cast("decimal(24,2)").alias("total"))
        for mart, amount in MART_AMOUNTS.items()
    ]
    return reduce(DataFrame.unionByName, totals)
