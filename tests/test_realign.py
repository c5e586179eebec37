"""Repair of lines that a stray separator has shifted."""

from __future__ import annotations
from campaignlake.plans import ingest
from campaignlake.schemas import INDIVIDUAL_CONTRIBUTIONS
from campaignlake.session import new_work_root

SCHEMA = "archive string, member string, line_no long, year int, text string"
# Made-up lines; the first four teach which words each column holds.
WHOLE = [
    ("DOE, ANN MARIE", "LOS ANGELES", "ACME STEEL", "CIVIL ENGINEER"),
    ("ROE, BOB", "SAN DIEGO", "CITY HOSPITAL", "NURSE"),
    ("POE, ANN", "NEW YORK", "ACME BANK", "REAL ESTATE"),
    ("LEE, MARIE", "DALLAS", "STEEL WORKS", "CHIEF ENGINEER"),
]


def line(name, city, employer, occupation, date="01312024"):
    return f"C1|N|Q1|P2024|2024|15|IND|{name}|{city}|CA|90001|{employer}|{occupation}|{date}|250||SA1|77|||123"


def lines(spark, texts):
    return spark.createDataFrame([("bulk/2024/indiv24.zip", "itcont.txt", i, 2024, t) for i, t in enumerate(texts)], SCHEMA)


def test_load_keeps_originals_and_quarantines(spark):
    warehouse = new_work_root(spark, "test-realign")
    cut, wide = line("MOE, ANN", "SAN|DIEGO", "ACME BANK", "NURSE"), line("MOE, ANN", "X" * 31, "ACME BANK", "NURSE")
    texts = [line(*w) for w in WHOLE] + [cut, wide]
    rows = ingest.ingest_realigned(lines(spark, texts), INDIVIDUAL_CONTRIBUTIONS, warehouse).orderBy("line_no").collect()
    assert [(r.line_no, r.city, r.repaired) for r in rows][-2:] == [(3, "DALLAS", False), (4, "SAN DIEGO", True)]
    assert ingest.read_raw_table(spark, warehouse, INDIVIDUAL_CONTRIBUTIONS).count() == 5
    rejected = spark.read.parquet(ingest.quarantine_path(warehouse)).collect()
    assert [(r.line_no, r.bad_columns) for r in rejected] == [(5, ["city"])]
    kept = spark.read.parquet(f"{warehouse}/repairs").collect()
    assert [(r.line_no, r.original, r.dataset) for r in kept] == [(4, cut, "individual_contributions")]
