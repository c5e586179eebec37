"""Matched transfers against going through all fitting pairs from the closest on."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from campaignlake.operators.transfers import match_transfers

REPORT = "giver string, receiver string, id string, date date, amount decimal(14,2)"


def one_by_one(receipts, gifts):
    pairs = []
    for r in receipts:
        for g in gifts:
            if None in r or None in g or r[:2] != g[:2]:
                continue
            days, difference = abs((r[3] - g[3]).days), abs(r[4] - g[4])
            if days <= 30 and difference * 50 <= abs(r[4]):
                pairs.append((difference, days, r[2], g[2]))
    partner, used = {}, set()
    for _, _, r, g in sorted(pairs):
        if r not in partner and g not in used:
            partner[r] = g
            used.add(g)
    amounts = {g[2]: g[4] for g in gifts}
    rows = [(*r[:2], r[2], partner.get(r[2]), r[4], amounts.get(partner.get(r[2]))) for r in receipts]
    return sorted(rows + [(*g[:2], None, g[2], None, g[4]) for g in gifts if g[2] not in used], key=str)


def matched(spark, receipts, gifts):
    found = match_transfers(spark.createDataFrame(receipts, REPORT), spark.createDataFrame(gifts, REPORT))
    assert found.columns == ["giver", "receiver", "receipt_id", "gift_id", "receipt_amt", "gift_amt"]
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_equals_going_through_all_pairs(spark):
    draw = random.Random(11)

    def reports(side, n):
        rows = []
        for i in range(n):
            date = dt.date(2024, 1, 1) + dt.timedelta(days=draw.choice([0, 0, 3, 6, 30, 31, draw.randrange(90)]))
            amount = Decimal(draw.choice(["100.00", "100.00", "102.00", "98.00", "102.01", "0.00", "-50.00", "-51.00", f"{draw.randrange(95, 106)}.5"]))
            rows.append((draw.choice("AB"), draw.choice("CC D".split() + ["C"]), f"{side}{i:03}", date, amount))
        # The same transfer many times, and reports that can't be matched.
        rows += [("A", "C", f"{side}x{i:02}", dt.date(2024, 6, 1 + 2 * (side == "g") * (i % 2)), Decimal(7)) for i in range(12)]
        return rows + [(None, "C", side + "n1", date, amount), ("A", "C", side + "n2", None, amount), ("A", "C", side + "n3", date, None)]

    receipts, gifts = reports("r", 70), reports("g", 60)
    expected = one_by_one(receipts, gifts)
    assert sum(r[2] is not None and r[3] is not None for r in expected) > 40
    assert matched(spark, receipts, gifts) == expected


def test_one_side_only(spark):
    row = ("A", "B", "1", dt.date(2024, 1, 1), Decimal(5))
    assert matched(spark, [row], []) == [("A", "B", "1", None, Decimal(5), None)]
    assert matched(spark, [], [row]) == [("A", "B", None, "1", None, Decimal(5))]
    assert matched(spark, [], []) == []
