"""Waves of gifts by the employees of one employer."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from campaignlake.operators.giving_waves import employer_giving_waves

GIFT = (
    "year int, cmte_id string, employer string, name string, transaction_tp string, transaction_dt date, "
    "transaction_amt decimal(14,2)"
)


def test_waves_equal_a_plain_walk_over_the_gifts(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        employer = rng.choice(["ACME", "acme.", "Bolt & Co", "BOLT CO", "Retired", None])
        day = rng.choice([None] + [dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(300)) for _ in range(9)])
        amount = rng.choice([None, Decimal(rng.randrange(1, 99))])
        rows.append((2020, rng.choice("XY"), employer, rng.choice(["A", "a ", "B", "C", "D", "E", "F", None]), rng.choice(["15", "22Y", None]), day, amount))
    plain = {"ACME": "ACME", "acme.": "ACME", "Bolt & Co": "BOLT CO", "BOLT CO": "BOLT CO"}
    groups = {}
    for year, cmte, employer, name, kind, day, amount in rows:
        if employer in plain and name and day and kind != "22Y":
            groups.setdefault((year, cmte, plain[employer]), []).append((day, name.strip().upper(), amount or 0))
    want = set()
    for key, gifts in groups.items():
        gifts.sort(key=lambda g: g[0])
        waves = [[gifts[0]]]
        for gift in gifts[1:]:
            if (gift[0] - waves[-1][-1][0]).days > 7:
                waves.append([])
            waves[-1].append(gift)
        for wave in waves:
            donors = {name for _, name, _ in wave}
            if len(donors) >= 5:
                want.add((*key, wave[0][0], wave[-1][0], len(donors), len(wave), sum(a for _, _, a in wave)))
    found = [tuple(r) for r in employer_giving_waves(spark.createDataFrame(rows, GIFT)).collect()]
    assert want and set(found) == want and len(found) == len(want)
    assert employer_giving_waves(spark.createDataFrame([], GIFT)).collect() == []
