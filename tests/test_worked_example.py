"""A worked example with hand-computed results, one cycle and then two."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campaignlake.operators import dashboards, marts, staging
from campaignlake.sources.tables import Codebooks

# Made-up candidates: (cand_id, name, party code, office state, office, district) and their committee.
CANDIDATES = [
    ("H1", "ADAMS", "DEM", "CA", "H", "12", "C1"),
    ("S2", "BAKER", "REP", "TX", "S", None, "C2"),
    ("P3", "COLE", "IND", "US", "P", "00", "C2"),  # shares C2, so both are credited
    ("H4", "DIAZ", "DEM", "PR", "H", "00", "C3"),  # territory: not in the mart
    ("H5", "EVANS", "ZZZ", "NY", "H", "01", "C4"),  # unknown party: dropped by staging
]

# Made-up receipts: (cmte_id, report type, transaction type, state, amount).
RECEIPTS = [
    ("C1", "Q1", "15", "CA", "100.00"),
    ("C1", "Q1", "15", "US", "50.00"),  # counts for the candidate, not in the by-state mart
    ("C1", "Q1", "22Y", "CA", "-25.00"),
    ("C2", "YE", "15", "TX", "200.00"),
    ("C2", "XX", "15", "TX", "999.00"),  # unknown report type: dropped
    ("C3", "Q1", "15", "PR", "70.00"),
    ("C4", "Q1", "15", "NY", "30.00"),  # counts by state, not for a candidate
]

CODES = [
    ("parties", "DEM", "Democratic Party"),
    ("parties", "REP", "Republican Party"),
    ("parties", "IND", "Independent"),
    ("report_types", "Q1", "April quarterly"),
    ("report_types", "YE", "Year end"),
    ("transaction_types", "15", "Contribution"),
    ("transaction_types", "22Y", "Refund"),
]


def null_text():
    return F.lit(None).cast("string")


def frames(spark, cycles=(2024,), receipts_cycle=2024):
    cand_rows, link_rows = [], []
    for year in cycles:
        for cand_id, name, party, st, office, district, cmte in CANDIDATES:
            cand_rows.append((cand_id, name, party, st, office, district, None, None, None, None, year))
            link_rows.append((cand_id, cmte, year))
    candidates = spark.createDataFrame(
        cand_rows,
        "cand_id string, cand_name string, cand_pty_affiliation string, cand_office_st string, cand_office string, "
        "cand_office_district string, cand_election_yr decimal(4,0), cand_ici string, cand_status string, "
        "cand_city string, year int",
    ).withColumn("cand_st", null_text())
    links = spark.createDataFrame(link_rows, "cand_id string, cmte_id string, year int")
    receipts = spark.createDataFrame(
        [
            (i, cmte, rpt, tp, st, Decimal(amt), receipts_cycle)
            for i, (cmte, rpt, tp, st, amt) in enumerate(RECEIPTS)
        ],
        "sub_id bigint, cmte_id string, rpt_tp string, transaction_tp string, state string, "
        "transaction_amt decimal(14,2), year int",
    )
    for col in ("transaction_pgi", "entity_tp", "name", "city", "zip_code", "employer", "occupation", "amndt_ind"):
        receipts = receipts.withColumn(col, null_text())
    receipts = receipts.withColumn("transaction_dt", null_text().cast("date"))
    codebooks = Codebooks(spark.createDataFrame(CODES, "codebook string, code string, description string"))
    return candidates, links, receipts, codebooks


def by_cand(spark, cycles=(2024,), join_on_cycle=True):
    candidates, links, receipts, codebooks = frames(spark, cycles)
    return marts.agg_indiv_contr_by_cand(
        staging.stg_candidates(candidates, codebooks),
        links,
        staging.stg_individual_contributions(receipts, codebooks),
        join_on_cycle=join_on_cycle,
    )


def totals(df):
    return sorted(tuple(r) for r in df.collect())


EXPECTED = [
    ("ADAMS", "Democratic Party", "CA", "House", "CA12", Decimal("125.00")),
    ("BAKER", "Republican Party", "TX", "Senate", None, Decimal("200.00")),
    ("COLE", "Independent", "US", "President", "US00", Decimal("200.00")),
]


def test_candidate_totals(spark):
    assert totals(by_cand(spark)) == sorted(EXPECTED, key=lambda r: tuple("" if v is None else v for v in r))


def test_state_totals(spark):
    _, _, receipts, codebooks = frames(spark)
    got = {r[0]: r[1] for r in marts.agg_indiv_contr_by_state(staging.stg_individual_contributions(receipts, codebooks)).collect()}
    assert got == {"CA": Decimal("75.00"), "NY": Decimal("30.00"), "TX": Decimal("200.00")}


def test_cards_on_the_example(spark):
    mart = by_cand(spark)
    assert dashboards.avg_indiv_contr_tot_among_cand(mart).first()[0] == pytest.approx(175.0)
    assert dashboards.median_indiv_contr_tot_among_cand(mart).first()[0] == Decimal("200.00")
    order = [r["name"] for r in dashboards.top_ten_recipients_of_indiv_contr(mart).collect()]
    assert order == ["BAKER", "COLE", "ADAMS"]


def test_second_cycle_of_masters(spark):
    # Candidates and links repeated in a second cycle, receipts only in the first.
    aware = by_cand(spark, cycles=(2022, 2024))
    assert totals(aware) == totals(by_cand(spark))
    literal = {r[0]: r[5] for r in by_cand(spark, cycles=(2022, 2024), join_on_cycle=False).collect()}
    assert literal == {r[0]: r[5] * 4 for r in EXPECTED}
