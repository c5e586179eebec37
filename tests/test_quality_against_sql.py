"""Data-quality checks, load totals and cycle selection against reference SQL."""

from __future__ import annotations

import pytest

from campaignlake.operators import quality_sql
from campaignlake.plans import jobs

from .helpers import assert_same, duck

QUERIES = [
    "check_unique",
    "check_not_null",
    "check_relationships",
    "check_accepted_values",
    "check_duplicate_candidates",
    "check_unknown_candidates",
    "check_negative_totals",
    "mart_quality_report",
    "cycle_totals_by_dataset",
    "late_filings_by_cycle",
    "union_cycles",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("name", QUERIES)
def test_against_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), getattr(quality_sql, name.upper()))


def test_source_report_counts_planted_faults(spark, odd):
    con = duck(odd)
    report = {(r["table"], r["check"], r["column"]): r for r in jobs.source_quality_report(spark, odd).collect()}
    dup_ids = con.execute(
        "SELECT count(*) FROM (SELECT sub_id, year FROM individual_contributions GROUP BY 1, 2 HAVING count(*) > 1)"
    ).fetchone()[0]
    bad_rpt = con.execute(
        "SELECT count(*) FROM individual_contributions i WHERE rpt_tp IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM codebooks c WHERE c.codebook = 'report_types' AND c.code = i.rpt_tp)"
    ).fetchone()[0]
    assert report[("individual_contributions", "unique", "sub_id")]["failures"] == dup_ids
    assert report[("individual_contributions", "relationships", "rpt_tp")]["failures"] == bad_rpt
    assert all(r["passed"] == (r["failures"] == 0) for r in report.values())
    assert len(report) == len(set(report))


def test_unknown_candidates_null_aware(spark):
    from campaignlake.operators.quality import check_unknown_candidates

    # Made-up mart and master rows.
    mart = spark.createDataFrame([("GHOST", 1), ("REAL", 2)], "cand_name string, total_contributions int")
    master = spark.createDataFrame([("REAL",), (None,)], "cand_name string")
    assert [r[0] for r in check_unknown_candidates(mart, master).collect()] == ["GHOST"]
    assert check_unknown_candidates(mart, master, null_aware=True).count() == 0


def test_latest_amendments_against_sql(spark, folder):
    from campaignlake.operators.amendments_sql import LATEST_AMENDMENT_CONTRIBUTIONS

    df = jobs.latest_amendment_contributions(spark, folder)
    assert_same(df, duck(folder), LATEST_AMENDMENT_CONTRIBUTIONS)


def test_latest_amendments_keeps_newest_version(spark):
    from campaignlake.operators.amendments import latest_amendments

    # Made-up versions of two transactions and two rows without an id.
    rows = [
        (2024, "C1", "T1", 10, 100, 5.0),
        (2024, "C1", "T1", 11, 101, 7.0),
        (2024, "C1", "T1", 11, 101, 7.0),
        (2024, "C1", "T2", 10, 102, 1.0),
        (2022, "C1", "T1", 9, 90, 3.0),
        (2024, "C2", None, 10, 200, 2.0),
        (2024, "C2", None, 10, 200, 2.0),
        (2024, "C2", None, 10, 201, 4.0),
    ]
    df = spark.createDataFrame(rows, "year int, cmte_id string, tran_id string, file_num bigint, sub_id bigint, amt double")
    got = sorted(tuple(r) for r in latest_amendments(df).collect())
    assert got == sorted([rows[1], rows[3], rows[4], rows[5], rows[7]])


@pytest.mark.parametrize(
    "name",
    [
        "committee_indiv_receipts_reconciliation",
        "candidate_indiv_receipts_reconciliation",
        "committee_disbursement_reconciliation",
    ],
)
def test_reconciliations_against_sql(spark, folder, name):
    from campaignlake.operators import reconcile_sql

    assert_same(getattr(jobs, name)(spark, folder), duck(folder), getattr(reconcile_sql, name.upper()))


@pytest.mark.parametrize(
    "name",
    [
        "donor_totals_by_cycle",
        "conduit_earmark_flows",
        "conduit_share_by_state",
        "refund_rates_by_committee",
        "employer_totals_by_cycle",
        "occupation_totals_by_cycle",
        "committee_to_committee_flows",
    ],
)
def test_flows_against_sql(spark, folder, name):
    from campaignlake.operators import flows_sql

    assert_same(getattr(jobs, name)(spark, folder), duck(folder), getattr(flows_sql, name.upper()))


def test_amendment_history_against_sql(spark, folder):
    from campaignlake.operators.amendments_sql import AMENDMENT_HISTORY

    assert_same(jobs.amendment_history(spark, folder), duck(folder), AMENDMENT_HISTORY)
