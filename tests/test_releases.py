"""Changes between the stored table and a new release."""

from __future__ import annotations

from decimal import Decimal

from campaignlake.operators.releases import release_changes

RECORD = "name string, employer string, transaction_amt decimal(14,2), sub_id long, year int"


def test_added_withdrawn_and_changed_records(spark):
    stored = [
        ("A", None, Decimal(5), 1, 2020), ("A", None, Decimal(5), 1, 2020), ("B", "X", Decimal(5), 2, 2020),
        ("C", None, None, 3, 2020), ("D", "X", Decimal(7), 4, 2020), ("E", "X", Decimal(7), 6, 2020), ("F", "X", None, None, 2020),
    ]
    release = [
        ("A", None, Decimal(5), 1, 2020), ("b", None, Decimal("5.50"), 2, 2020), ("b", None, Decimal("5.50"), 2, 2020),
        ("C", None, Decimal(0), 3, 2020), ("G", "X", None, 5, 2022), ("E", "X", Decimal(7), 6, 2022),
    ]
    found = release_changes(spark.createDataFrame(stored, RECORD), spark.createDataFrame(release, RECORD))
    assert sorted(map(tuple, found.collect())) == [
        (2, 2020, "changed", ["name", "employer", "transaction_amt"], Decimal("0.50")),
        (3, 2020, "changed", ["transaction_amt"], Decimal(0)),
        (4, 2020, "withdrawn", [], Decimal(-7)),
        (5, 2022, "added", [], Decimal(0)),
        (6, 2022, "changed", ["year"], Decimal(0)),
    ]
    assert release_changes(spark.createDataFrame([], RECORD), spark.createDataFrame([], RECORD)).collect() == []
