"""Declared layouts of the bulk datasets.

Each dataset is a headerless, pipe-delimited file whose fields are named by
position. A declared type is ``string(n)`` (text of at most n characters),
``decimal(p,s)`` or ``date``. Stored raw tables add the election cycle as
``year int``, partitioned by it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "decimal" or "date"
    width: int | None = None  # characters, for strings
    precision: int | None = None
    scale: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "decimal":
            return T.DecimalType(self.precision, self.scale)
        if self.kind == "date":
            return T.DateType()
        return T.StringType()


def _parse_field(spec: str) -> Field:
    name, decl = spec.split(" ", 1)
    m = re.fullmatch(r"string\((\d+)\)", decl)
    if m:
        return Field(name, "string", width=int(m.group(1)))
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", decl)
    if m:
        return Field(name, "decimal", precision=int(m.group(1)), scale=int(m.group(2)))
    if decl == "date":
        return Field(name, "date")
    raise ValueError(f"unknown declared type {decl!r}")


@dataclass(frozen=True)
class Dataset:
    name: str
    file_code: str  # archive name prefix: <file_code><yy>.zip
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        """Raw table schema: the file columns in order, then ``year``."""
        return T.StructType(
            [T.StructField(f.name, f.spark_type, True) for f in self.fields]
            + [T.StructField("year", T.IntegerType(), True)]
        )


def _dataset(name: str, code: str, specs: str) -> Dataset:
    fields = tuple(_parse_field(s.strip()) for s in specs.strip().split(",\n"))
    return Dataset(name, code, fields)


# Column dictionaries of the six ingested datasets, in file order, with the
# declared widths and precisions that loading enforces.
CANDIDATE_MASTER = _dataset("candidate_master", "cn", """
cand_id string(9),
cand_name string(200),
cand_pty_affiliation string(3),
cand_election_yr decimal(4,0),
cand_office_st string(2),
cand_office string(1),
cand_office_district string(2),
cand_ici string(1),
cand_status string(1),
cand_pcc string(9),
cand_st1 string(34),
cand_st2 string(34),
cand_city string(30),
cand_st string(2),
cand_zip string(9)
""")

COMMITTEE_MASTER = _dataset("committee_master", "cm", """
cmte_id string(9),
cmte_nm string(200),
tres_nm string(90),
cmte_st1 string(34),
cmte_st2 string(34),
cmte_city string(30),
cmte_st string(2),
cmte_zip string(9),
cmte_dsgn string(1),
cmte_tp string(1),
cmte_pty_affiliation string(3),
cmte_filing_freq string(1),
org_tp string(1),
connected_org_nm string(200),
cand_id string(9)
""")

CAND_COMM_LINKAGE = _dataset("cand_comm_linkage", "ccl", """
cand_id string(9),
cand_election_yr decimal(4,0),
fec_election_yr decimal(4,0),
cmte_id string(9),
cmte_tp string(1),
cmte_dsgn string(1),
linkage_id decimal(12,0)
""")

INDIVIDUAL_CONTRIBUTIONS = _dataset("individual_contributions", "indiv", """
cmte_id string(9),
amndt_ind string(1),
rpt_tp string(3),
transaction_pgi string(5),
image_num string(18),
transaction_tp string(3),
entity_tp string(3),
name string(200),
city string(30),
state string(2),
zip_code string(9),
employer string(38),
occupation string(38),
transaction_dt date,
transaction_amt decimal(14,2),
other_id string(9),
tran_id string(32),
file_num decimal(22,0),
memo_cd string(1),
memo_text string(100),
sub_id decimal(19,0)
""")

COMMITTEE_CONTRIBUTIONS = _dataset("committee_contributions", "pas2", """
cmte_id string(9),
amndt_ind string(1),
rpt_tp string(3),
transaction_pgi string(5),
image_num string(18),
transaction_tp string(3),
entity_tp string(3),
name string(200),
city string(30),
state string(2),
zip_code string(9),
employer string(38),
occupation string(38),
transaction_dt date,
transaction_amt decimal(14,2),
other_id string(9),
cand_id string(9),
tran_id string(32),
file_num decimal(22,0),
memo_cd string(1),
memo_text string(100),
sub_id decimal(19,0)
""")

# Transfers between committees share the individual-contribution layout.
COMMITTEE_TRANSACTIONS = Dataset(
    "committee_transactions", "oth", INDIVIDUAL_CONTRIBUTIONS.fields
)

OPERATING_EXPENDITURES = _dataset("operating_expenditures", "oppexp", """
cmte_id string(9),
amndt_ind string(1),
rpt_yr decimal(4,0),
rpt_tp string(3),
image_num string(18),
line_num string(420),
form_tp_cd string(8),
sched_tp_cd string(8),
name string(200),
city string(30),
state string(2),
zip_code string(9),
transaction_dt date,
transaction_amt decimal(14,2),
transaction_pgi string(5),
purpose string(100),
category string(3),
category_desc string(40),
memo_cd string(1),
memo_text string(100),
entity_tp string(3),
sub_id decimal(19,0),
file_num decimal(7,0),
tran_id string(32),
back_ref_tran_id string(32)
""")

CANDIDATE_SUMMARY = _dataset("candidate_summary", "weball", """
cand_id string(9),
cand_name string(200),
cand_ici string(1),
pty_cd string(1),
cand_pty_affiliation string(3),
ttl_receipts decimal(14,2),
trans_from_auth decimal(14,2),
ttl_disb decimal(14,2),
trans_to_auth decimal(14,2),
coh_bop decimal(14,2),
coh_cop decimal(14,2),
cand_contrib decimal(14,2),
cand_loans decimal(14,2),
other_loans decimal(14,2),
cand_loan_repay decimal(14,2),
other_loan_repay decimal(14,2),
debts_owed_by decimal(14,2),
ttl_indiv_contrib decimal(14,2),
cand_office_st string(2),
cand_office_district string(2),
spec_election string(1),
prim_election string(1),
run_election string(1),
gen_election string(1),
gen_election_precent decimal(7,4),
other_pol_cmte_contrib decimal(14,2),
pol_pty_contrib decimal(14,2),
cvg_end_dt date,
indiv_refunds decimal(14,2),
cmte_refunds decimal(14,2)
""")

# House and Senate campaigns share the layout of the candidate summary.
CONGRESSIONAL_CAMPAIGNS = Dataset("congressional_campaigns", "webl", CANDIDATE_SUMMARY.fields)

PAC_SUMMARY = _dataset("pac_summary", "webk", """
cmte_id string(9),
cmte_nm string(200),
cmte_tp string(1),
cmte_dsgn string(1),
cmte_filing_freq string(1),
ttl_receipts decimal(14,2),
trans_from_aff decimal(14,2),
indv_contrib decimal(14,2),
other_pol_cmte_contrib decimal(14,2),
cand_contrib decimal(14,2),
cand_loans decimal(14,2),
ttl_loans_received decimal(14,2),
ttl_disb decimal(14,2),
tranf_to_aff decimal(14,2),
indv_refunds decimal(14,2),
other_pol_cmte_refunds decimal(14,2),
cand_loan_repay decimal(14,2),
loan_repay decimal(14,2),
coh_bop decimal(14,2),
coh_cop decimal(14,2),
debts_owed_by decimal(14,2),
nonfed_trans_received decimal(14,2),
contrib_to_other_cmte decimal(14,2),
ind_exp decimal(14,2),
pty_coord_exp decimal(14,2),
nonfed_share_exp decimal(14,2),
cvg_end_dt date
""")

DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (
        CANDIDATE_MASTER,
        COMMITTEE_MASTER,
        CAND_COMM_LINKAGE,
        INDIVIDUAL_CONTRIBUTIONS,
        COMMITTEE_CONTRIBUTIONS,
        COMMITTEE_TRANSACTIONS,
        OPERATING_EXPENDITURES,
        CANDIDATE_SUMMARY,
        CONGRESSIONAL_CAMPAIGNS,
        PAC_SUMMARY,
    )
}

# The four transaction tables: each row carries sub_id, transaction_dt and
# transaction_amt.
TRANSACTION_TABLES = (
    "individual_contributions",
    "committee_contributions",
    "committee_transactions",
    "operating_expenditures",
)
