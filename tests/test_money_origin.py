"""Committees' money traced to states, against the solved equations of a small network."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from campaignlake.operators.money_origin import trace_committee_money

GIFT = "year int, cmte_id string, state string, transaction_tp string, transaction_amt decimal(14,2)"
TRANSFER = "year int, cmte_id string, other_id string, transaction_tp string, transaction_amt decimal(14,2)"

# A and B give in a circle, C is two transfers away from them; U reports no receipts;
# X and Y only pass money to and fro, and some of it reaches C.
GIFTS = [("A", "CA", 60), ("A", "TX", 20), ("B", "TX", 10), ("C", None, 5)]
LINKS = [("B", "A", 30), ("A", "B", 40), ("D", "B", 7), ("C", "D", 6), ("C", "U", 4), ("X", "Y", 9), ("Y", "X", 9), ("C", "X", 5)]


def _solved():
    names = sorted({c for c, _, _ in GIFTS} | {c for c, _, _ in LINKS})
    money = {c: sum(a for to, _, a in GIFTS + LINKS if to == c) for c in names}
    traced = [c for c in names if c not in "XY"]
    want = {}
    for state in ("CA", "TX", None):
        left, right = np.eye(len(traced)), np.zeros(len(traced))
        for i, c in enumerate(traced):
            right[i] = sum(a for to, s, a in GIFTS if to == c and s == state) / money[c]
            for to, giver, amount in LINKS:
                if to == c and giver in traced:
                    left[i, traced.index(giver)] -= amount / money[c]
                elif to == c and state is None:
                    right[i] += amount / money[c]
        want |= {(c, state): share for c, share in zip(traced, np.linalg.solve(left, right)) if share > 0}
    return want | {("X", None): 1.0, ("Y", None): 1.0}, money


def test_shares_solve_the_equations(spark):
    gifts = [(2020, c, s, "15", Decimal(a)) for c, s, a in GIFTS]
    gifts += [(2020, "A", "CA", "22Y", Decimal(99)), (2020, "E", "CA", None, Decimal(-3)), (2022, "A", "NY", None, Decimal(1))]
    links = [(2020, to, giver, "18G", Decimal(a)) for to, giver, a in LINKS] + [(2020, "A", "A", "18G", Decimal(50))]
    found = trace_committee_money(spark.createDataFrame(gifts, GIFT), spark.createDataFrame(links, TRANSFER)).collect()
    assert len({(r.year, r.cmte_id, r.state) for r in found}) == len(found)
    assert [(r.cmte_id, r.state, r.share, r.amount) for r in found if r.year == 2022] == [("A", "NY", 1.0, 1.0)]
    want, money = _solved()
    got = {(r.cmte_id, r.state): r for r in found if r.year == 2020}
    assert {key: r.share for key, r in got.items()} == pytest.approx(want, abs=1e-7)
    assert all(r.amount == pytest.approx(r.share * money[c]) for (c, _), r in got.items())


def test_no_money_gives_no_rows(spark):
    assert trace_committee_money(spark.createDataFrame([], GIFT), spark.createDataFrame([], TRANSFER)).collect() == []
