"""Loading archives of a dataset that only the dictionaries know."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from campaignlake.plans.dictionary_load import load_by_dictionary
from campaignlake.session import new_work_root


def test_new_dataset_needs_only_dictionary_rows(spark):
    dictionaries = spark.createDataFrame(
        [("gifts", "gift", 1, "GIVER", "VARCHAR2(5)"), ("gifts", "gift", 2, "AMT", "NUMBER(4,2)"), ("gifts", "gift", 3, "DAY", "DATE")],
        "dataset string, file_code string, position long, attribute string, data_type string",
    )
    texts = {
        "bulk/2020/gift20.zip": ["Ann|1.5|01312020", "Bob|x|01/31/2020", "Toolong|1|", "Cid|100|", "", "Ann|1.5|01312020"],
        "bulk/2022/gift22.zip": [" "],
        "bulk/2022/gifts22.zip": ["Dan|1|"],
    }
    rows = [(archive, "a.txt", i, bytearray(t.encode())) for archive, lines in texts.items() for i, t in enumerate(lines)]
    rows.append(("bulk/2020/gift20.zip", "by_date/a.txt", 0, bytearray(b"Eve|1|")))
    lines = spark.createDataFrame(rows, "archive string, member string, line_no long, line binary")
    warehouse = new_work_root(spark, "test-dictionary")
    for _ in range(2):
        found = load_by_dictionary(lines, dictionaries, warehouse, dt.date(2024, 6, 1), "2024-06-01").collect()
        assert sorted(map(tuple, found)) == [
            ("gifts", 2020, 1, "giver", "string", 3, 2, 3),
            ("gifts", 2020, 2, "amt", "decimal(4,2)", 3, 2, 2),
            ("gifts", 2020, 3, "day", "date", 3, 2, 3),
            ("gifts", 2022, 1, "giver", "string", 0, 0, 0),
            ("gifts", 2022, 2, "amt", "decimal(4,2)", 0, 0, 0),
            ("gifts", 2022, 3, "day", "date", 0, 0, 0),
        ]
        stored = spark.read.parquet(f"{warehouse}/raw/gifts.parquet").collect()
        day = dt.date(2020, 1, 31)
        assert sorted((r.giver, r.amt, r.day, r.year) for r in stored if r.amt) == [("Ann", Decimal("1.50"), day, 2020)] * 2
        assert len(stored) == 3
        rejects = spark.read.parquet(f"{warehouse}/quarantine").collect()
        assert sorted(r.bad_columns for r in rejects) == [["amt"], ["giver"]]
