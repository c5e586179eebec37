"""Reconciliation of reported summary totals with itemized receipts.

Filers report period totals (the candidate and committee summaries) and
itemize large receipts separately. Comparing the two per cycle shows how much
of a reported total is itemized and flags filings whose itemized receipts
exceed what was reported. Itemized amounts are counted once per transaction:
copies, superseded amendments and memo rows are left out
(``amendments.counted_transactions``). Refunds are left out of receipts, because
the summaries report them apart.

Plan: receipts are summed per (committee, cycle) before any join, so a filer
holding a large share of rows costs one row per task in the shuffle; the
linkage contributes distinct (candidate, committee, cycle) triples; summary
rows, whose repeats are copies, are reduced to one per key. The final full
outer join keeps keys present on only one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .amendments import counted_transactions
from .flows import REFUND_TO_INDIVIDUAL


def itemized_by_committee(individual_contributions: DataFrame) -> DataFrame:
    """Itemized individual receipts per (committee, cycle), one per transaction."""
    return (
        counted_transactions(individual_contributions, "cmte_id", "year", "transaction_tp", "transaction_amt")
        .where(~F.col("transaction_tp").eqNullSafe(REFUND_TO_INDIVIDUAL))
        .groupBy("cmte_id", "year")
        .agg(F.sum("transaction_amt").alias("itemized_indiv"), F.count(F.lit(1)).alias("itemized_rows"))
    )


def _difference(reported: str, itemized: str) -> F.Column:
    return (F.coalesce(F.col(reported), F.lit(0)) - F.coalesce(F.col(itemized), F.lit(0))).cast("decimal(25,2)")


def committee_indiv_receipts_reconciliation(pac_summary: DataFrame, individual_contributions: DataFrame) -> DataFrame:
    """Per committee and cycle: reported individual contributions next to the
    itemized ones, and the difference (reported minus itemized)."""
    reported = pac_summary.groupBy("cmte_id", "year").agg(
        F.max("cmte_nm").alias("cmte_nm"), F.max("indv_contrib").alias("reported_indiv")
    )
    itemized = itemized_by_committee(individual_contributions)
    return reported.join(itemized, ["cmte_id", "year"], "full").select(
        "cmte_id",
        "year",
        "cmte_nm",
        "reported_indiv",
        F.col("itemized_indiv").cast("decimal(24,2)").alias("itemized_indiv"),
        F.coalesce("itemized_rows", F.lit(0)).alias("itemized_rows"),
        _difference("reported_indiv", "itemized_indiv").alias("difference"),
    )


def candidate_indiv_receipts_reconciliation(
    candidate_summary: DataFrame, linkage: DataFrame, individual_contributions: DataFrame
) -> DataFrame:
    """Per candidate and cycle: reported individual contributions next to the
    itemized receipts of the candidate's linked committees (each committee
    counted once per candidate), and the difference."""
    reported = candidate_summary.groupBy("cand_id", "year").agg(
        F.max("cand_name").alias("cand_name"), F.max("ttl_indiv_contrib").alias("reported_indiv")
    )
    links = linkage.select("cand_id", "cmte_id", "year").distinct()
    itemized = (
        links.join(itemized_by_committee(individual_contributions), ["cmte_id", "year"])
        .groupBy("cand_id", "year")
        .agg(F.sum("itemized_indiv").alias("itemized_indiv"), F.sum("itemized_rows").alias("itemized_rows"))
    )
    return reported.join(itemized, ["cand_id", "year"], "full").select(
        "cand_id",
        "year",
        "cand_name",
        "reported_indiv",
        F.col("itemized_indiv").cast("decimal(24,2)").alias("itemized_indiv"),
        F.coalesce("itemized_rows", F.lit(0)).cast("bigint").alias("itemized_rows"),
        _difference("reported_indiv", "itemized_indiv").alias("difference"),
    )


def committee_disbursement_reconciliation(pac_summary: DataFrame, operating_expenditures: DataFrame) -> DataFrame:
    """Per committee and cycle: reported total disbursements next to the
    itemized operating expenditures (one per transaction, latest amendment),
    and the difference (reported minus itemized)."""
    reported = pac_summary.groupBy("cmte_id", "year").agg(
        F.max("cmte_nm").alias("cmte_nm"), F.max("ttl_disb").alias("reported_disb")
    )
    itemized = (
        counted_transactions(operating_expenditures, "cmte_id", "year", "transaction_amt")
        .groupBy("cmte_id", "year")
        .agg(F.sum("transaction_amt").alias("itemized_opex"), F.count(F.lit(1)).alias("itemized_rows"))
    )
    return reported.join(itemized, ["cmte_id", "year"], "full").select(
        "cmte_id",
        "year",
        "cmte_nm",
        "reported_disb",
        F.col("itemized_opex").cast("decimal(24,2)").alias("itemized_opex"),
        F.coalesce("itemized_rows", F.lit(0)).alias("itemized_rows"),
        _difference("reported_disb", "itemized_opex").alias("difference"),
    )
