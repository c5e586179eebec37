"""Streaming sinks: replaying a micro-batch, and resuming a stopped stream."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from campaignlake.schemas import INDIVIDUAL_CONTRIBUTIONS
from campaignlake.session import new_work_root
from campaignlake.sources.tables import Codebooks
from campaignlake.streaming.jobs import (
    indiv_contr_by_state_stream,
    publish_ingest_batch,
    read_streamed_table,
    start_state_totals,
)

# Made-up archive lines: two accepted receipts, one too-wide state, one blank.
LINES = [
    b"C00000001|N|Q1|P2024|1|15|IND|DOE, JANE|CITY|CA|12345||||01312024|10.00||T1|1|||100",
    b"C00000001|A|Q1|P2024|1|15|IND|DOE, JANE|CITY|CA|12345||||02012024|12.50||T1|1|||101",
    b"C00000002|N|Q1|P2024|1|15|IND|ROE, RICH|CITY|CAL|12345||||02012024|5.00||T2|1|||102",
    b"",
]


def _lines(spark):
    return spark.createDataFrame(
        [("bulk/2024/indiv24.zip", "itcont.txt", i, bytearray(b)) for i, b in enumerate(LINES)],
        "archive string, member string, line_no bigint, line binary",
    )


def test_replayed_ingest_batch_writes_the_same_rows(spark):
    work = new_work_root(spark, "test-stream")
    table, quarantine = f"{work}/raw", f"{work}/quarantine"
    publish_ingest_batch(_lines(spark), 0, INDIVIDUAL_CONTRIBUTIONS, table, quarantine)
    first = sorted(tuple(r) for r in read_streamed_table(spark, table, INDIVIDUAL_CONTRIBUTIONS).collect())
    publish_ingest_batch(_lines(spark), 0, INDIVIDUAL_CONTRIBUTIONS, table, quarantine)
    again = sorted(tuple(r) for r in read_streamed_table(spark, table, INDIVIDUAL_CONTRIBUTIONS).collect())
    assert first == again and len(first) == 2
    rejects = spark.read.parquet(quarantine).select("line_no", "bad_columns").collect()
    assert [(r[0], list(r[1])) for r in rejects] == [(2, ["state"])]
    publish_ingest_batch(_lines(spark).where(F.col("line_no") == 0), 1, INDIVIDUAL_CONTRIBUTIONS, table, quarantine)
    assert read_streamed_table(spark, table, INDIVIDUAL_CONTRIBUTIONS).count() == 3


def test_state_totals_resume_without_double_counting(spark):
    work = new_work_root(spark, "test-stream-state")
    landing, output, checkpoint = f"{work}/landing", f"{work}/totals", f"{work}/_checkpoint"
    schema = "cmte_id string, amndt_ind string, rpt_tp string, transaction_tp string, state string, " \
             "name string, transaction_amt decimal(14,2), sub_id bigint, year int"
    # Made-up receipts and code lists.
    codebooks = Codebooks(spark.createDataFrame(
        [("report_types", "Q1", "April quarterly"), ("transaction_types", "15", "Contribution")],
        "codebook string, code string, description string",
    ))

    def land(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)

    def run():
        source = spark.readStream.schema(schema).parquet(landing)
        enriched = source.select(
            "*", *[F.lit(None).cast("string").alias(c) for c in
                   ("transaction_pgi", "entity_tp", "city", "zip_code", "employer", "occupation")],
            F.lit(None).cast("date").alias("transaction_dt"),
        )
        start_state_totals(indiv_contr_by_state_stream(enriched, codebooks), output, checkpoint).awaitTermination()
        return {r[0]: r[1] for r in spark.read.parquet(output).collect()}

    land([("C1", "N", "Q1", "15", "CA", "A", decimal.Decimal("10.00"), 1, 2024),
          ("C1", "N", "Q1", "15", "TX", "B", decimal.Decimal("1.00"), 2, 2024)])
    assert run() == {"CA": decimal.Decimal("10.00"), "TX": decimal.Decimal("1.00")}
    land([("C1", "N", "Q1", "15", "CA", "C", decimal.Decimal("5.00"), 3, 2022),
          ("C1", "N", "XX", "15", "CA", "D", decimal.Decimal("99.00"), 4, 2024)])
    assert run() == {"CA": decimal.Decimal("15.00"), "TX": decimal.Decimal("1.00")}
    assert run() == {"CA": decimal.Decimal("15.00"), "TX": decimal.Decimal("1.00")}
