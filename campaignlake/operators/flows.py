"""Money flows of individual contributions: donors over cycles, and the
conduits that pass earmarked contributions on to recipient committees.

Both are grouped sums over the largest table. Donor names and conduits are
heavily skewed (a conduit can carry a large share of all receipts), which
partial aggregation absorbs: each task sends one row per group to the
shuffle. Distinct recipient counts are computed in two steps (first per
donor, cycle and committee, then per donor and cycle) so no group is ever
gathered whole.

The jobs pass only rows whose amounts add up: the latest version of each
transaction, without memo rows, whose money another row reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import STATES_51


def donor_totals_by_cycle(contributions: DataFrame) -> DataFrame:
    """Per donor name (exactly as written) and cycle: total, number of
    contributions, recipient committees, and first and last dates.

    ``contributions`` are individual contributions, normally one row per
    transaction (``amendments.counted_transactions``)."""
    per_recipient = contributions.groupBy("name", "year", "cmte_id").agg(
        F.sum("transaction_amt").alias("amt"),
        F.count(F.lit(1)).alias("n"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )
    return per_recipient.groupBy("name", "year").agg(
        F.sum("amt").cast("decimal(24,2)").alias("total_amt"),
        F.sum("n").cast("bigint").alias("n_contributions"),
        F.count("cmte_id").alias("n_committees"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    )


def _committee_names(committee_master: DataFrame) -> DataFrame:
    """One name per (committee, cycle); repeated master rows are copies."""
    return committee_master.groupBy("cmte_id", "year").agg(F.max("cmte_nm").alias("cmte_nm"))


def conduit_earmark_flows(contributions: DataFrame, committee_master: DataFrame) -> DataFrame:
    """Per conduit (``other_id``), recipient committee and cycle: the earmarked
    total and count, with both committees' names when known.

    ``contributions`` are individual contributions with their ``other_id``
    (the conduit that forwarded the money), normally one row per
    transaction."""
    flows = (
        contributions.where(F.col("other_id").isNotNull())
        .groupBy("other_id", "cmte_id", "year")
        .agg(F.sum("transaction_amt").alias("total_amt"), F.count(F.lit(1)).alias("n_contributions"))
    )
    names = _committee_names(committee_master)
    conduit = names.select(F.col("cmte_id").alias("other_id"), "year", F.col("cmte_nm").alias("conduit_name"))
    recipient = names.select("cmte_id", "year", F.col("cmte_nm").alias("recipient_name"))
    return (
        flows.join(conduit, ["other_id", "year"], "left")
        .join(recipient, ["cmte_id", "year"], "left")
        .select(
            F.col("other_id").alias("conduit_id"),
            "conduit_name",
            F.col("cmte_id").alias("recipient_id"),
            "recipient_name",
            "year",
            F.col("total_amt").cast("decimal(24,2)").alias("total_amt"),
            "n_contributions",
        )
    )


def conduit_share_by_state(contributions: DataFrame) -> DataFrame:
    """Per contributor state (the 50 states and DC) and cycle: the total of
    individual contributions, the part forwarded by a conduit (``other_id``
    set), and that part's share of the total (NULL when the total is zero)."""
    via = F.col("other_id").isNotNull()
    totals = (
        contributions.where(F.col("state").isin(list(STATES_51)))
        .groupBy("state", "year")
        .agg(
            F.sum("transaction_amt").alias("total_amt"),
            F.coalesce(F.sum(F.when(via, F.col("transaction_amt"))), F.lit(0)).alias("conduit_amt"),
        )
    )
    share = F.when(F.col("total_amt") != 0, F.round(F.col("conduit_amt") / F.col("total_amt"), 6).cast("double"))
    return totals.select(
        "state",
        "year",
        F.col("total_amt").cast("decimal(24,2)").alias("total_amt"),
        F.col("conduit_amt").cast("decimal(24,2)").alias("conduit_amt"),
        share.alias("conduit_share"),
    )


# Transaction type of a contribution refunded to an individual.
REFUND_TO_INDIVIDUAL = "22Y"


def refund_rates_by_committee(contributions: DataFrame) -> DataFrame:
    """Per committee and cycle: individual receipts (every type but refunds),
    refunds to individuals (the absolute amounts of 22Y rows), and refunds as a
    share of receipts (NULL unless receipts are positive)."""
    refund = F.col("transaction_tp") == REFUND_TO_INDIVIDUAL
    amount = F.col("transaction_amt")
    per = contributions.groupBy("cmte_id", "year").agg(
        F.coalesce(F.sum(F.when(~refund | F.col("transaction_tp").isNull(), amount)), F.lit(0)).alias("receipts"),
        F.coalesce(F.sum(F.when(refund, F.abs(amount))), F.lit(0)).alias("refunds"),
        F.count_if(refund).alias("n_refunds"),
    )
    rate = F.when(F.col("receipts") > 0, F.round(F.col("refunds") / F.col("receipts"), 6).cast("double"))
    return per.select(
        "cmte_id",
        "year",
        F.col("receipts").cast("decimal(24,2)").alias("receipts"),
        F.col("refunds").cast("decimal(24,2)").alias("refunds"),
        "n_refunds",
        rate.alias("refund_rate"),
    )


def totals_by_donor_attribute(contributions: DataFrame, attribute: str) -> DataFrame:
    """Per value of a donor attribute (exactly as written; NULL is one group)
    and cycle: total, number of contributions and of distinct donor names.
    Donors are counted by first grouping per (attribute, cycle, name), so no
    group is gathered whole."""
    per_donor = contributions.groupBy(attribute, "year", "name").agg(
        F.sum("transaction_amt").alias("amt"), F.count(F.lit(1)).alias("n")
    )
    return per_donor.groupBy(attribute, "year").agg(
        F.sum("amt").cast("decimal(24,2)").alias("total_amt"),
        F.sum("n").cast("bigint").alias("n_contributions"),
        F.count("name").alias("n_donors"),
    )


def employer_totals_by_cycle(contributions: DataFrame) -> DataFrame:
    """Individual contributions per employer and cycle (see ``totals_by_donor_attribute``)."""
    return totals_by_donor_attribute(contributions, "employer")


def occupation_totals_by_cycle(contributions: DataFrame) -> DataFrame:
    """Individual contributions per occupation and cycle (see ``totals_by_donor_attribute``)."""
    return totals_by_donor_attribute(contributions, "occupation")


def committee_to_committee_flows(transactions: DataFrame, committee_master: DataFrame) -> DataFrame:
    """Per filing committee, counterparty committee (``other_id``), cycle and
    transaction type: the total and count of the transfers, with both
    committees' names when known."""
    pairs = (
        transactions.where(F.col("other_id").isNotNull())
        .groupBy("cmte_id", "other_id", "year", "transaction_tp")
        .agg(F.sum("transaction_amt").alias("total_amt"), F.count(F.lit(1)).alias("n_transactions"))
    )
    names = _committee_names(committee_master)
    filer = names.select("cmte_id", "year", F.col("cmte_nm").alias("filer_name"))
    other = names.select(F.col("cmte_id").alias("other_id"), "year", F.col("cmte_nm").alias("counterparty_name"))
    return (
        pairs.join(filer, ["cmte_id", "year"], "left")
        .join(other, ["other_id", "year"], "left")
        .select(
            F.col("cmte_id").alias("filer_id"),
            "filer_name",
            F.col("other_id").alias("counterparty_id"),
            "counterparty_name",
            "year",
            "transaction_tp",
            F.col("total_amt").cast("decimal(24,2)").alias("total_amt"),
            "n_transactions",
        )
    )


def payee_concentration(expenditures: DataFrame) -> DataFrame:
    """Per committee and cycle: total operating expenditures, the payee that got
    the most, and its share (NULL unless the total is positive).

    Payees are names in upper case with single spaces. Rows without a name
    count in the total only. A committee with very many payees is safe: the top
    one is an aggregate, not a sorted group."""
    payee = F.trim(F.regexp_replace(F.upper("name"), " +", " "))
    per_payee = expenditures.groupBy("cmte_id", "year", F.nullif(payee, F.lit("")).alias("payee")).agg(
        F.sum(F.coalesce("transaction_amt", F.lit(0))).alias("amt")
    )
    named = F.col("payee").isNotNull()
    per_committee = per_payee.groupBy("cmte_id", "year").agg(
        F.sum("amt").alias("total"),
        F.max(F.when(named, F.col("amt"))).alias("top_amount"),
        F.min(F.when(named, F.struct((-F.col("amt")).alias("order"), "payee"))).alias("top"),
    )
    share = F.when(F.col("total") > 0, F.col("top_amount").cast("double") / F.col("total").cast("double"))
    return per_committee.select(
        "cmte_id",
        "year",
        F.col("total").cast("decimal(24,2)").alias("total"),
        F.col("top.payee").alias("top_payee"),
        F.col("top_amount").cast("decimal(24,2)").alias("top_amount"),
        share.alias("share"),
    )
