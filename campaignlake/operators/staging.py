"""Staging models: raw tables decoded with the code lookups.

Each model is a lazy DataFrame (a view). Code lookups are inner joins, so a row
whose code is NULL or unknown drops out, except the committee party, which is
a left join. Every model keeps ``year`` so that marts can join within a cycle.
Repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..codes import AMNDT_IND_LABELS, CAND_ICI_LABELS, CMTE_DSGN_LABELS, ORG_TP_LABELS
from ..functions.columns import decode, decode_keep
from ..sources.tables import Codebooks


def _join_lookup(df: DataFrame, lookup: DataFrame, code_col: str, how: str = "inner") -> DataFrame:
    key = lookup.columns[0]
    return df.join(lookup, df[code_col] == lookup[key], how).drop(key)


def stg_candidates(candidate_master: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Candidates with the party name decoded and the district built as
    office state + district (NULL if either is NULL)."""
    c = _join_lookup(candidate_master, codebooks.lookup("parties"), "cand_pty_affiliation")
    return c.select(
        "cand_id",
        "cand_name",
        "party",
        "cand_election_yr",
        "cand_office_st",
        "cand_office",
        "cand_city",
        "cand_st",
        F.concat("cand_office_st", "cand_office_district").alias("cand_office_district"),
        decode("cand_ici", CAND_ICI_LABELS).alias("cand_ici"),
        "cand_status",
        "year",
    )


def stg_committees(committee_master: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Committees with type (inner) and party (left) decoded, designation and
    organization type spelled out."""
    c = _join_lookup(committee_master, codebooks.lookup("committee_types"), "cmte_tp")
    c = _join_lookup(c, codebooks.lookup("parties"), "cmte_pty_affiliation", "left")
    return c.select(
        "cmte_id",
        "cmte_nm",
        "cmte_city",
        "cmte_zip",
        "connected_org_nm",
        "cand_id",
        "committee_type",
        "party",
        decode_keep("cmte_dsgn", CMTE_DSGN_LABELS).alias("cmte_dsgn"),
        decode_keep("org_tp", ORG_TP_LABELS).alias("org_tp"),
        "year",
    )


def _with_report_and_transaction_types(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    t = _join_lookup(raw, codebooks.lookup("report_types"), "rpt_tp")
    return _join_lookup(t, codebooks.lookup("transaction_types"), "transaction_tp")


def stg_individual_contributions(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Receipts from persons, with report and transaction types decoded, ZIP cut
    to five characters, and an unknown amendment flag turned into NULL."""
    t = _with_report_and_transaction_types(raw, codebooks)
    return t.select(
        "sub_id",
        "cmte_id",
        "report_type",
        "transaction_pgi",
        "transaction_type",
        "entity_tp",
        "name",
        "city",
        "state",
        F.substring("zip_code", 1, 5).alias("zip_code"),
        "employer",
        "occupation",
        "transaction_dt",
        "transaction_amt",
        decode("amndt_ind", AMNDT_IND_LABELS).alias("amndt_ind"),
        "year",
    )


def stg_committee_contributions(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Committee money about candidates, decoded, keeping the raw transaction code."""
    t = _with_report_and_transaction_types(raw, codebooks)
    return t.select(
        "sub_id",
        "cmte_id",
        "transaction_pgi",
        "entity_tp",
        "cand_id",
        "name",
        "city",
        "state",
        "zip_code",
        "employer",
        "occupation",
        "report_type",
        "transaction_tp",
        "transaction_type",
        "transaction_dt",
        "transaction_amt",
        "other_id",
        decode_keep("amndt_ind", AMNDT_IND_LABELS).alias("amndt_ind"),
        "year",
    )


def stg_committee_transactions(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Transfers between committees, decoded, with the memo text kept."""
    t = _with_report_and_transaction_types(raw, codebooks)
    return t.select(
        "sub_id",
        "report_type",
        "transaction_type",
        "cmte_id",
        "transaction_pgi",
        "entity_tp",
        "name",
        "city",
        "state",
        "zip_code",
        "employer",
        "occupation",
        "transaction_dt",
        "transaction_amt",
        "other_id",
        "memo_text",
        decode_keep("amndt_ind", AMNDT_IND_LABELS).alias("amndt_ind"),
        "year",
    )


def stg_operating_expenditures(raw: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Disbursements with the report type decoded, category and purpose kept."""
    t = _join_lookup(raw, codebooks.lookup("report_types"), "rpt_tp")
    return t.select(
        "sub_id",
        "cmte_id",
        "rpt_yr",
        "report_type",
        "name",
        "city",
        "state",
        "zip_code",
        "transaction_amt",
        "transaction_dt",
        "category_desc",
        "purpose",
        "memo_text",
        decode_keep("amndt_ind", AMNDT_IND_LABELS).alias("amndt_ind"),
        "year",
    )
