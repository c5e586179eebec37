"""Donors, committee ranks, races and the daily run, against small worked cases."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from campaignlake.operators.donors import resolve_donors
from campaignlake.operators.influence import _passed_on, committee_money_rank
from campaignlake.operators.races import race_fundraising
from campaignlake.plans import jobs

CONTRIBUTION = "sub_id long, name string, zip_code string, employer string"


def test_donors_link_over_zip_and_employer(spark):
    rows = [
        (10, "DOE, ANN", "12345", "ACME"),
        (9, "Doe  Ann", "99999", "acme."),
        (8, "DOE ANN", "999990001", None),
        (7, "DOE ANN", "55555", "RETIRED"),
        (6, "DOE ANN", "66666", "Retired"),
        (5, "DOE ANN", None, None),
        (4, "DOE ANN", None, None),
        (3, "ROE BOB", "12345", "ACME"),
        (3, "ROE BOB", "12345", "ACME"),
        (2, None, "12345", "ACME"),
        (1, "...", "12345", "ACME"),
    ]
    found = [tuple(r) for r in resolve_donors(spark.createDataFrame(rows, CONTRIBUTION)).collect()]
    assert sorted(found) == [(3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 8), (10, 8)]


def test_donors_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.choice("AB"), rng.choice(["1", "2", "3", "4", "5", "6", None]), rng.choice(["U", "V", "W", "X", "NONE", None]))
        for i in range(1, 41)
    ]
    donor = {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                shared = (a[2] and a[2] == b[2]) or (a[3] not in (None, "NONE") and a[3] == b[3])
                if a[1] == b[1] and shared:
                    donor[a[0]] = donor[b[0]] = min(donor[a[0]], donor[b[0]])
    found = resolve_donors(spark.createDataFrame(rows, CONTRIBUTION)).collect()
    assert {r.sub_id: r.donor_id for r in found} == donor and len(found) == len(rows)


TRANSFER = "year int, cmte_id string, other_id string, transaction_tp string, transaction_amt decimal(14,2)"


def test_money_rank_satisfies_its_equation(spark):
    # (receiver, giver, amount); D only receives, A and B give in a circle.
    links = [("B", "A", 30), ("C", "A", 10), ("A", "B", 5), ("D", "C", 7)]
    rows = [(2020, to, giver, "18G", Decimal(amount)) for to, giver, amount in links]
    rows += [
        (2020, "A", "A", "18G", Decimal(9)),
        (2020, "A", None, "18G", Decimal(9)),
        (2020, "A", "C", "24K", Decimal(9)),
        (2020, "E", "A", "18K", Decimal(-9)),
        (2022, "B", "A", "18K", Decimal(1)),
    ]
    found = committee_money_rank(spark.createDataFrame(rows, TRANSFER)).collect()
    rank = {r.cmte_id: r.money_rank for r in found if r.year == 2020}
    assert set(rank) == set("ABCD") and sum(rank.values()) == pytest.approx(1)
    assert {(r.received, r.given) for r in found if r.cmte_id == "A" and r.year == 2020} == {(Decimal(5), Decimal(40))}
    given = {g: sum(amount for _, giver, amount in links if giver == g) for g in "ABC"}
    for c in "ABCD":
        handed = sum(rank[giver] * amount / given[giver] for to, giver, amount in links if to == c) + rank["D"] / 4
        assert rank[c] == pytest.approx(0.15 / 4 + 0.85 * handed, abs=1e-9)
    assert {r.cmte_id for r in found if r.year == 2022} == {"A", "B"}


def test_money_rank_without_transfers(spark):
    assert committee_money_rank(spark.createDataFrame([], TRANSFER)).collect() == []


def test_money_rank_steps_broadcast_nothing(spark, capsys):
    weights = spark.createDataFrame([(2020, "A", 1.0)], "year int, cmte_id string, weight double")
    parts = spark.createDataFrame([(2020, "A", "B", 0.25), (2020, "A", "C", 0.5)], "year int, cmte_id string, receiver string, part double")
    passed = _passed_on(weights, parts)
    passed.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, passed.collect())) == [(2020, "B", 0.25), (2020, "C", 0.5)]


def test_race_ranks_shares_and_distances(spark):
    schema = (
        "year int, cand_id string, cand_name string, cand_office_st string, cand_office_district string, "
        "ttl_receipts decimal(14,2), gen_election string"
    )
    rows = [
        (2020, "H1", "A", "CA", "01", Decimal(60), "W"),
        (2020, "H1", "A", "CA", "01", Decimal(60), "W"),
        (2020, "H2", "B", "CA", "01", Decimal(20), "L"),
        (2020, "H3", "C", "CA", "01", Decimal(20), None),
        (2020, "H4", "D", "CA", "01", None, None),
        (2020, "S1", "E", "CA", None, Decimal(0), None),
        (2020, "P1", "F", "US", None, Decimal(5), None),
    ]
    found = race_fundraising(spark.createDataFrame(rows, schema)).collect()
    got = {r.cand_id: (r.n_candidates, r.race_rank, r.race_share, r.behind_leader) for r in found}
    assert len(found) == 5 and got == {
        "H1": (4, 1, 0.6, 0),
        "H2": (4, 2, 0.2, 40),
        "H3": (4, 2, 0.2, 40),
        "H4": (4, 4, 0.0, 60),
        "S1": (1, 1, None, 0),
    }


def test_daily_run_gives_one_row_per_mart(spark, sf0001):
    found = {r.mart: r for r in jobs.refresh_from_archives(spark, sf0001).collect()}
    assert len(found) == 6
    assert found["agg_oper_exp_categories"].total == found["agg_oper_exp_by_comm"].total
    assert found["agg_indiv_contr_by_state"].n_rows > 0
