"""Marts updated for reloaded cycles equal fully rebuilt ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlake.plans import build
from campaignlake.plans.ingest import raw_table_path
from campaignlake.plans.models import MARTS
from campaignlake.plans.store import mart_path, replace_cycle
from campaignlake.session import new_work_root
from campaignlake.sources.tables import read_table

RELOADED = ("individual_contributions", "operating_expenditures")
TABLES = ("candidate_master", "committee_master", "cand_comm_linkage", "committee_contributions", "committee_transactions", "codebooks")


def rows_of(spark, warehouse, name):
    table = spark.read.parquet(mart_path(warehouse, name))
    return sorted(map(str, (r.asDict() for r in table.select(*sorted(table.columns)).collect())))


@pytest.fixture(scope="module")
def warehouse(spark, sf0001):
    root = new_work_root(spark, "test-update")
    for name in TABLES:
        read_table(spark, sf0001, name).write.parquet(raw_table_path(root, name))
    for name in RELOADED:
        read_table(spark, sf0001, name).write.partitionBy("year").parquet(raw_table_path(root, name))
    build.build_marts(spark, f"{root}/raw", root)
    return root


def reload(spark, folder, warehouse, cycle, change):
    for name in RELOADED:
        rows = read_table(spark, folder, name).where(F.col("year") == cycle)
        replace_cycle(change(rows), raw_table_path(warehouse, name), cycle)


def test_update_equals_rebuild_and_reads_one_cycle(spark, sf0001, warehouse):
    # Some rows go, some change, and the amounts of one state are all unknown.
    def change(rows):
        amount = F.when(F.col("state") == "CA", None).otherwise(F.col("transaction_amt") + 1)
        return rows.where("sub_id % 3 > 0 and state != 'TX'").withColumn("transaction_amt", amount.cast("decimal(14,2)"))

    reload(spark, sf0001, warehouse, 2024, change)
    # Another cycle's rows in the raw tables change without a reload: an update that read them would show it.
    reload(spark, sf0001, warehouse, 2022, lambda rows: rows.limit(0))
    build.update_marts(spark, f"{warehouse}/raw", warehouse, [2024])
    reload(spark, sf0001, warehouse, 2022, lambda rows: rows)
    updated = {name: rows_of(spark, warehouse, name) for name in MARTS}
    build.update_marts(spark, f"{warehouse}/raw", warehouse, [2024])
    again = {name: rows_of(spark, warehouse, name) for name in MARTS}

    rebuilt = new_work_root(spark, "test-rebuild")
    build.build_marts(spark, f"{warehouse}/raw", rebuilt)
    expected = {name: rows_of(spark, rebuilt, name) for name in MARTS}
    assert updated == expected and again == expected


def test_cycle_without_rows_leaves_no_groups(spark, sf0001, warehouse):
    for cycle in (2020, 2022, 2024):
        reload(spark, sf0001, warehouse, cycle, lambda rows: rows.limit(0))
    build.update_marts(spark, f"{warehouse}/raw", warehouse, [2020, 2022, 2024])
    for name in build.SUMMED + build.BY_CYCLE:
        assert rows_of(spark, warehouse, name) == []
