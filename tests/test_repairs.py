"""Hand-computed cases: absent tables, refunds, memo rows, clean reloads and hot candidates.

All names, lines and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from campaignlake.operators import amendments, approx, flows, quality, reconcile
from campaignlake.plans import ingest
from campaignlake.schemas import DATASETS
from campaignlake.session import new_work_root

def lines(spark, texts, archive="bulk/2024/ccl24.zip"):
    rows = [(archive, "ccl.txt", i, t.encode(), dt.datetime(2024, 1, 1)) for i, t in texts]
    return spark.createDataFrame(rows, "archive string, member string, line_no long, line binary, landed_at timestamp_ntz")


def linkage(cand="H0AA00001"):
    return f"{cand}|2024|2024|C00000001|H|P|123"


def test_rejects_of_clean_repeated_and_misplaced_lines(spark):
    warehouse = new_work_root(spark, "test-rejects")
    only = [DATASETS["cand_comm_linkage"]]
    assert ingest.quarantine_rejects(lines(spark, [(1, linkage())]), warehouse, only).collect() == []
    bad = lines(spark, [(1, linkage("H0AA00001TOOLONG")), (1, linkage("H0AA00001TOOLONG")), (2, linkage())])
    assert [r.bad_columns for r in ingest.quarantine_rejects(bad, warehouse, only).collect()] == [["cand_id"]]
    # The corrected archive leaves no old rejects behind.
    assert ingest.quarantine_rejects(lines(spark, [(1, linkage())]), warehouse, only).collect() == []
    mixed = lines(spark, [(1, linkage())]).union(lines(spark, [(7, linkage())], archive="bulk/misc/ccl24.zip"))
    table = ingest.ingest_dataset(mixed, "cand_comm_linkage", warehouse)
    assert [(r.cand_id, r.year) for r in table.collect()] == [("H0AA00001", 2024)]
    found = ingest.quarantine_rejects(mixed, new_work_root(spark, "test-rejects"), only).collect()
    assert [(r.line_no, r.bad_columns, r.year) for r in found] == [(7, ["year"], None)]


def test_report_names_checks_that_did_not_run(spark):
    links = spark.createDataFrame(
        [("H1", "C1", Decimal(2024), "H", 2024)], "cand_id string, cmte_id string, cand_election_yr decimal(4,0), cmte_tp string, year int"
    )
    codes = spark.createDataFrame([("committee_types", "H", "House")], "codebook string, code string, description string")
    report = {(r.table, r.check, r.column): (r.failures, r.passed) for r in quality.source_quality_report({"cand_comm_linkage": links}, codes).collect()}
    assert report["cand_comm_linkage", "relationships", "cmte_tp"] == (0, True)
    assert report["cand_comm_linkage", "relationships", "cand_id"] == (None, False)
    assert report["candidate_master", "unique", "cand_id"] == (None, False)
    assert report["parties", "unique", "code"] == (None, False)
    declared = sum(2 + len(s.relationships) for s in quality.SOURCE_CHECKS) + 2 * len(quality.CODEBOOK_NAMES)
    assert len(report) == declared


def test_top_donors_when_most_names_have_refunds(spark):
    first = [(f"up{i}", 10_000) for i in range(10)]
    second = [(f"up{i}", -20_000) for i in range(10)] + [(f"small{i}", 1) for i in range(10)]
    make = lambda rows: spark.createDataFrame(rows, "name string, amount int").coalesce(1)
    rows = make(first).union(make(second)).select("name", F.col("amount").cast("decimal(14,2)").alias("transaction_amt"))
    found = {r.name for r in approx.approx_top_donors(rows).collect()}
    assert found == {f"small{i}" for i in range(10)}


TRANSACTION = (
    "cmte_id string, year int, tran_id string, file_num long, sub_id long, memo_cd string, transaction_tp string, "
    "transaction_amt decimal(14,2), name string, memo_text string"
)


def transactions(spark):
    rows = [
        ("C1", 2024, "a", 1, 1, None, "15", 100, "Ann Co", "x"),
        ("C1", 2024, "a", 2, 2, None, "15", 70, " ann  co", "x"),
        ("C1", 2024, "b", 1, 3, "X", "15", 1000, "Memo", "x"),
        ("C1", 2024, "c", 1, 4, None, "22Y", 20, "Bea", "x"),
        ("C1", 2024, None, 1, 5, None, "15", 5, None, "x"),
        ("C1", 2024, None, 1, 5, None, "15", 5, None, "x"),
        ("C2", 2024, "a", 1, 6, None, "15", -5, " ", "x"),
    ]
    return spark.createDataFrame([(*r[:7], Decimal(r[7]), *r[8:]) for r in rows], TRANSACTION)


def test_reconciliation_leaves_out_memo_rows_refunds_and_old_versions(spark):
    summary = spark.createDataFrame([("C1", "One", 2024, Decimal(80))], "cmte_id string, cmte_nm string, year int, indv_contrib decimal(14,2)")
    found = {r.cmte_id: r for r in reconcile.committee_indiv_receipts_reconciliation(summary, transactions(spark)).collect()}
    assert (found["C1"].itemized_indiv, found["C1"].itemized_rows, found["C1"].difference) == (75, 2, 5)
    assert found["C2"].difference == 5


def test_payee_concentration(spark):
    counted = amendments.counted_transactions(transactions(spark), "cmte_id", "year", "name", "transaction_amt")
    found = {r.cmte_id: tuple(r)[2:] for r in flows.payee_concentration(counted).collect()}
    assert found == {"C1": (95, "ANN CO", 70, 70 / 95), "C2": (-5, None, None, None)}


def test_counted_transactions_read_only_needed_columns(spark, tmp_path):
    transactions(spark).write.parquet(str(tmp_path / "t"))
    counted = amendments.counted_transactions(spark.read.parquet(str(tmp_path / "t")), "cmte_id", "transaction_amt")
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "memo_text" not in plan and "name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rows_of_one_candidate_are_spread_over_files(spark, tmp_path):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.concat(F.lit("N"), F.col("id"))).alias("cand_name"), F.col("id").alias("sub_id")
    )
    spread = rows.repartitionByRange(8, "cand_name", "sub_id").sortWithinPartitions("cand_name", "sub_id")
    spread.write.parquet(str(tmp_path / "mart"))
    sizes = [spark.read.parquet(f).count() for f in glob.glob(str(tmp_path / "mart" / "*.parquet"))]
    assert len(sizes) == 8 and max(sizes) < 10_000
