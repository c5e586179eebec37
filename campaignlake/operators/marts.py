"""Marts: the tables the dashboards read, rebuilt in full from staging.

Plan notes for large inputs:

* ``agg_indiv_contr_by_cand`` sums contributions per (committee, cycle) before
  joining. Spark's partial aggregation combines rows inside each task before
  the shuffle, so a filer holding a third of all rows sends one row per task,
  and the joins then see one row per committee instead of one per receipt.
  Summing the committee totals over every (candidate row, link row) match
  gives the same decimal total as summing the receipts themselves.
* The masters and the linkage grow with the data, so they carry no broadcast
  hint: adaptive execution broadcasts them at run time when they are small and
  otherwise uses a sort-merge join, splitting skewed partitions.
* Filters on state and office sit below the joins and reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import OFFICE_LABELS, STATES_51, STATES_52
from ..functions.columns import decode_keep

MART_GROUP_KEYS = ["cand_name", "party", "cand_office_st", "cand_office", "cand_office_district"]


def agg_indiv_contr_by_cand(
    stg_cand: DataFrame,
    linkage: DataFrame,
    stg_indiv: DataFrame,
    join_on_cycle: bool = True,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Individual contributions credited to each candidate through linked
    committees, by name, party, office state, office and district.

    Every match counts: a committee's receipts are credited once per link row
    and per repeated candidate row. With ``join_on_cycle=False`` the joins
    ignore the cycle, which credits a candidate present in k cycles and linked
    in m cycle rows k times m times. ``by`` splits the totals further, for example by ``year``.
    """
    cycle = ["year"] if join_on_cycle else []
    candidates = stg_cand.where(
        F.col("cand_office").isin(list(OFFICE_LABELS)) & F.col("cand_office_st").isin(list(STATES_52))
    ).select(
        "cand_id",
        *cycle,
        "cand_name",
        "party",
        "cand_office_st",
        decode_keep("cand_office", OFFICE_LABELS).alias("cand_office"),
        "cand_office_district",
    )
    links = linkage.select("cand_id", "cmte_id", *cycle)
    committee_totals = stg_indiv.groupBy("cmte_id", *cycle).agg(
        F.sum("transaction_amt").alias("committee_total")
    )
    matched = candidates.join(links, ["cand_id", *cycle]).join(committee_totals, ["cmte_id", *cycle])
    return matched.groupBy(*by, *MART_GROUP_KEYS).agg(
        F.sum("committee_total").cast("decimal(24,2)").alias("total_contributions")
    )


def agg_indiv_contr_by_state(stg_indiv: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Individual contributions by contributor state, for the 50 states and DC."""
    return (
        stg_indiv.where(F.col("state").isin(list(STATES_51)))
        .groupBy(*by, "state")
        .agg(F.sum("transaction_amt").alias("sum_indiv_contr"))
    )


def agg_oper_exp_by_comm(stg_oppexp: DataFrame, stg_cmte: DataFrame) -> DataFrame:
    """Operating expenditures with the spending committee's name; payee state
    among the states, DC and US. One row per (expenditure, committee row) match."""
    exp = stg_oppexp.where(F.col("state").isin(list(STATES_52)))
    cmte = stg_cmte.select("cmte_id", "year", F.col("cmte_nm").alias("cmte_name"))
    return exp.join(cmte, ["cmte_id", "year"]).select(
        "sub_id",
        "cmte_id",
        "cmte_name",
        "name",
        "city",
        "state",
        "purpose",
        "category_desc",
        "transaction_amt",
        "transaction_dt",
        "year",
    )


def agg_oper_exp_by_cand(stg_oppexp: DataFrame, stg_cmte: DataFrame, stg_cand: DataFrame) -> DataFrame:
    """Operating expenditures attributed to the candidate named on the spending
    committee's own record (not the linkage table)."""
    exp = stg_oppexp.where(F.col("state").isin(list(STATES_52)))
    cmte = stg_cmte.where(F.col("cand_id").isNotNull()).select(
        "cmte_id", "year", F.col("cmte_nm").alias("cmte_name"), F.col("cand_id").alias("cmte_cand_id")
    )
    cand = stg_cand.select(F.col("cand_id").alias("cmte_cand_id"), "year", "cand_name")
    return (
        exp.join(cmte, ["cmte_id", "year"])
        .join(cand, ["cmte_cand_id", "year"])
        .select(
            "sub_id",
            "cmte_id",
            "cmte_name",
            "cand_name",
            F.col("name").alias("entity_name"),
            "city",
            "state",
            "purpose",
            "category_desc",
            "transaction_amt",
            "transaction_dt",
            "year",
        )
    )


def agg_oper_exp_categories(by_comm: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Total operating expenditure by category description; NULL counts as Other."""
    return by_comm.groupBy(*by, F.coalesce("category_desc", F.lit("Other")).alias("category")).agg(
        F.sum("transaction_amt").alias("transaction_amt")
    )


def fct_committee_contributions(stg_cc: DataFrame, stg_cand: DataFrame, stg_cmte: DataFrame) -> DataFrame:
    """Committee contributions and expenditures about known candidates by known
    committees, without terminations, with candidate and committee names."""
    tx = stg_cc.where(
        F.col("cand_id").isNotNull()
        & F.col("amndt_ind").isNotNull()
        & (F.col("amndt_ind") != "Termination")
        & F.col("state").isin(list(STATES_52))
    )
    cand = stg_cand.select("cand_id", "year", F.col("cand_name").alias("cand_recipient"))
    cmte = stg_cmte.select("cmte_id", "year", F.col("cmte_nm").alias("cmte_name"))
    return (
        tx.join(cand, ["cand_id", "year"])
        .join(cmte, ["cmte_id", "year"])
        .select(
            "sub_id",
            "cmte_id",
            "cmte_name",
            "amndt_ind",
            "report_type",
            F.col("transaction_tp").alias("transaction_tp_code"),
            "transaction_type",
            "cand_recipient",
            F.col("city").alias("cand_city"),
            F.col("state").alias("cand_state"),
            F.col("zip_code").alias("cand_zip_code"),
            "transaction_dt",
            "transaction_amt",
            "year",
        )
    )
