"""Reference SQL for the staging models and marts, over the raw tables.

Plain SQL that a second engine (DuckDB in the tests) runs over the raw tables
registered as views under their own names, to check the DataFrame versions.
Each constant computes the model it is named after; ``with_models`` prefixes a
query with every model as a common table expression.
"""

from __future__ import annotations

from ..codes import STATES_51, STATES_52


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


S51 = _in_list(STATES_51)
S52 = _in_list(STATES_52)

STG_CANDIDATES = """
SELECT c.cand_id, c.cand_name, p.description AS party, c.cand_election_yr, c.cand_office_st,
       c.cand_office, c.cand_city, c.cand_st,
       c.cand_office_st || c.cand_office_district AS cand_office_district,
       CASE c.cand_ici WHEN 'I' THEN 'Incumbent' WHEN 'C' THEN 'Challenger' WHEN 'O' THEN 'Open' END AS cand_ici,
       c.cand_status, c.year
FROM candidate_master c
JOIN codebooks p ON p.codebook = 'parties' AND c.cand_pty_affiliation = p.code
"""

STG_COMMITTEES = """
SELECT m.cmte_id, m.cmte_nm, m.cmte_city, m.cmte_zip, m.connected_org_nm, m.cand_id,
       t.description AS committee_type, p.description AS party,
       CASE m.cmte_dsgn WHEN 'A' THEN 'Authorized by Candidate' WHEN 'B' THEN 'Lobbyist/Registrant PAC'
            WHEN 'D' THEN 'Leadership PAC' WHEN 'J' THEN 'Joint Fundrasier'
            WHEN 'P' THEN 'Principal Campaign Committee of Candidate' WHEN 'U' THEN 'Unauthorized'
            ELSE m.cmte_dsgn END AS cmte_dsgn,
       CASE m.org_tp WHEN 'C' THEN 'Corporation' WHEN 'L' THEN 'Membership Organization'
            WHEN 'T' THEN 'Trade Association' WHEN 'V' THEN 'Cooperative'
            WHEN 'W' THEN 'Corporation Without Capital Stock' ELSE m.org_tp END AS org_tp,
       m.year
FROM committee_master m
JOIN codebooks t ON t.codebook = 'committee_types' AND m.cmte_tp = t.code
LEFT JOIN codebooks p ON p.codebook = 'parties' AND m.cmte_pty_affiliation = p.code
"""

_AMNDT_KEEP = """CASE x.amndt_ind WHEN 'N' THEN 'New' WHEN 'A' THEN 'Amendment' WHEN 'T' THEN 'Termination'
            ELSE x.amndt_ind END"""

_TX_CODES = """
JOIN codebooks r ON r.codebook = 'report_types' AND x.rpt_tp = r.code
JOIN codebooks t ON t.codebook = 'transaction_types' AND x.transaction_tp = t.code
"""

STG_INDIVIDUAL_CONTRIBUTIONS = f"""
SELECT x.sub_id, x.cmte_id, r.description AS report_type, x.transaction_pgi,
       t.description AS transaction_type, x.entity_tp, x.name, x.city, x.state,
       left(x.zip_code, 5) AS zip_code, x.employer, x.occupation, x.transaction_dt, x.transaction_amt,
       CASE x.amndt_ind WHEN 'N' THEN 'New' WHEN 'A' THEN 'Amendment' WHEN 'T' THEN 'Termination' END AS amndt_ind,
       x.year
FROM individual_contributions x {_TX_CODES}
"""

STG_COMMITTEE_CONTRIBUTIONS = f"""
SELECT x.sub_id, x.cmte_id, x.transaction_pgi, x.entity_tp, x.cand_id, x.name, x.city, x.state,
       x.zip_code, x.employer, x.occupation, r.description AS report_type, x.transaction_tp,
       t.description AS transaction_type, x.transaction_dt, x.transaction_amt, x.other_id,
       {_AMNDT_KEEP} AS amndt_ind, x.year
FROM committee_contributions x {_TX_CODES}
"""

STG_COMMITTEE_TRANSACTIONS = f"""
SELECT x.sub_id, r.description AS report_type, t.description AS transaction_type, x.cmte_id,
       x.transaction_pgi, x.entity_tp, x.name, x.city, x.state, x.zip_code, x.employer, x.occupation,
       x.transaction_dt, x.transaction_amt, x.other_id, x.memo_text, {_AMNDT_KEEP} AS amndt_ind, x.year
FROM committee_transactions x {_TX_CODES}
"""

STG_OPERATING_EXPENDITURES = f"""
SELECT x.sub_id, x.cmte_id, x.rpt_yr, r.description AS report_type, x.name, x.city, x.state,
       x.zip_code, x.transaction_amt, x.transaction_dt, x.category_desc, x.purpose, x.memo_text,
       {_AMNDT_KEEP} AS amndt_ind, x.year
FROM operating_expenditures x
JOIN codebooks r ON r.codebook = 'report_types' AND x.rpt_tp = r.code
"""


def _indiv_by_cand(cycle: bool) -> str:
    """Receipts per committee, credited to the candidates linked to it; ``cycle``: within each cycle only."""
    year = ", year" if cycle else ""
    return f"""
WITH received AS (
  SELECT cmte_id{year}, SUM(transaction_amt) AS amount FROM stg_individual_contributions GROUP BY ALL
),
credited AS (
  SELECT cand_id{year}, SUM(amount) AS amount FROM cand_comm_linkage JOIN received USING (cmte_id{year}) GROUP BY ALL
),
offices (cand_office, office_name) AS (VALUES ('H', 'House'), ('S', 'Senate'), ('P', 'President'))
SELECT cand_name, party, cand_office_st, office_name AS cand_office, cand_office_district,
       CAST(SUM(amount) AS DECIMAL(24,2)) AS total_contributions
FROM credited JOIN stg_candidates USING (cand_id{year}) JOIN offices USING (cand_office)
WHERE cand_office_st IN ({S52})
GROUP BY ALL
"""


AGG_INDIV_CONTR_BY_CAND = _indiv_by_cand(cycle=True)
AGG_INDIV_CONTR_BY_CAND_LITERAL = _indiv_by_cand(cycle=False)

AGG_INDIV_CONTR_BY_STATE = f"""
SELECT state, SUM(transaction_amt) AS sum_indiv_contr
FROM stg_individual_contributions WHERE state IN ({S51}) GROUP BY state
"""

AGG_OPER_EXP_BY_COMM = f"""
SELECT e.sub_id, e.cmte_id, c.cmte_nm AS cmte_name, e.name, e.city, e.state, e.purpose,
       e.category_desc, e.transaction_amt, e.transaction_dt, e.year
FROM stg_operating_expenditures e
JOIN stg_committees c ON e.cmte_id = c.cmte_id AND e.year = c.year
WHERE e.state IN ({S52})
"""

AGG_OPER_EXP_BY_CAND = f"""
WITH spenders AS (
  SELECT cmte_id, year, cmte_nm AS cmte_name, cand_name
  FROM stg_committees JOIN stg_candidates USING (cand_id, year)
)
SELECT sub_id, cmte_id, cmte_name, cand_name, name AS entity_name, city, state, purpose, category_desc,
       transaction_amt, transaction_dt, year
FROM spenders JOIN stg_operating_expenditures USING (cmte_id, year)
WHERE state IN ({S52})
"""

AGG_OPER_EXP_CATEGORIES = """
SELECT COALESCE(category_desc, 'Other') AS category, SUM(transaction_amt) AS transaction_amt
FROM agg_oper_exp_by_comm GROUP BY 1
"""

FCT_COMMITTEE_CONTRIBUTIONS = f"""
SELECT x.sub_id, x.cmte_id, m.cmte_nm AS cmte_name, x.amndt_ind, x.report_type,
       x.transaction_tp AS transaction_tp_code, x.transaction_type, k.cand_name AS cand_recipient,
       x.city AS cand_city, x.state AS cand_state, x.zip_code AS cand_zip_code,
       x.transaction_dt, x.transaction_amt, x.year
FROM stg_committee_contributions x
JOIN stg_candidates k ON x.cand_id = k.cand_id AND x.year = k.year
JOIN stg_committees m ON x.cmte_id = m.cmte_id AND x.year = m.year
WHERE x.cand_id IS NOT NULL AND x.amndt_ind != 'Termination' AND x.state IN ({S52})
"""

MODEL_SQL = {
    "stg_candidates": STG_CANDIDATES,
    "stg_committees": STG_COMMITTEES,
    "stg_individual_contributions": STG_INDIVIDUAL_CONTRIBUTIONS,
    "stg_committee_contributions": STG_COMMITTEE_CONTRIBUTIONS,
    "stg_committee_transactions": STG_COMMITTEE_TRANSACTIONS,
    "stg_operating_expenditures": STG_OPERATING_EXPENDITURES,
    "agg_indiv_contr_by_cand": AGG_INDIV_CONTR_BY_CAND,
    "agg_indiv_contr_by_cand_literal": AGG_INDIV_CONTR_BY_CAND_LITERAL,
    "agg_indiv_contr_by_state": AGG_INDIV_CONTR_BY_STATE,
    "agg_oper_exp_by_comm": AGG_OPER_EXP_BY_COMM,
    "agg_oper_exp_by_cand": AGG_OPER_EXP_BY_CAND,
    "agg_oper_exp_categories": AGG_OPER_EXP_CATEGORIES,
    "fct_committee_contributions": FCT_COMMITTEE_CONTRIBUTIONS,
}


def with_models(body: str) -> str:
    """``body`` preceded by every model as a common table expression."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in MODEL_SQL.items())
    return f"WITH {ctes}\n{body}"


def model_query(name: str) -> str:
    return with_models(f"SELECT * FROM {name}")
