"""Categories given to expenditures that were filed without one."""

from __future__ import annotations

from decimal import Decimal

from campaignlake.operators.categories import categorize_expenditures

SCHEMA = (
    "sub_id long, cmte_id string, year int, name string, purpose string, transaction_amt decimal(14,2), "
    "category_desc string, category string"
)


def _categories(spark, rows):
    full = [(i, "C1", 2020, name, purpose, Decimal(5), category, None) for i, name, purpose, category in rows]
    found = categorize_expenditures(spark.createDataFrame(full, SCHEMA)).collect()
    assert len(found) == len({r[0] for r in rows})
    return {r.sub_id: r for r in found}


def test_missing_categories_follow_purpose_and_payee(spark):
    filed = [(i, "AIR CO", "Flight, hotel", "Travel") for i in range(10)]
    filed += [(i, "PRINT CO", "Yard signs", "Campaign materials") for i in range(10, 16)]
    filed += [(i, "BANK", "misc", "Other") for i in range(20, 60)]
    asked = [
        (100, None, "HOTEL", None),
        (101, "print  co", None, None),
        (102, "Someone", "signs; more signs", "  "),
        (103, None, None, None),
        (104, "BANK", "misc", None),
        (104, "BANK", "misc", None),
    ]
    found = _categories(spark, filed + asked)
    assert [found[i].category_desc for i in (100, 101, 102, 103)] == ["Travel", "Campaign materials", "Campaign materials", "Travel"]
    assert found[104].category_desc != "Other" and found[20].category_desc == "Other"
    assert all(found[i].inferred and 0 < found[i].confidence <= 1 for i in range(100, 105))
    assert not any(found[r[0]].inferred or found[r[0]].confidence for r in filed)


def test_held_out_rows_get_their_category(spark):
    kinds = {"Travel": "flight taxi hotel", "Polling": "survey poll panel", "Advertising": "radio banner spot"}
    rows = [
        (i, f"PAYEE {i % 7}", f"{words.split()[i % 3]} {words.split()[i % 2]} no {i}", kind if i % 4 else None)
        for kind, words, first in ((k, w, n * 100) for n, (k, w) in enumerate(kinds.items()))
        for i in range(first, first + 60)
    ]
    found = _categories(spark, rows)
    assert all(found[i].category_desc == list(kinds)[i // 100] for i, *_ in rows)


def test_nothing_to_learn_from(spark):
    found = _categories(spark, [(1, "A", "B", None), (2, "A", "B", "Other")])
    assert [(found[i].category_desc, found[i].inferred) for i in (1, 2)] == [(None, False), ("Other", False)]
    assert _categories(spark, []) == {}
