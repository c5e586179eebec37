"""Reference SQL for the receipt reconciliations (see reconcile)."""

from __future__ import annotations

from .amendments_sql import COUNTED_CONTRIBUTIONS

_ITEMIZED = f"""
itemized_by_committee AS (
  SELECT cmte_id, year, SUM(transaction_amt) AS itemized_indiv, count(*) AS itemized_rows
  FROM ({COUNTED_CONTRIBUTIONS}) WHERE transaction_tp IS DISTINCT FROM '22Y' GROUP BY cmte_id, year
)"""

COMMITTEE_INDIV_RECEIPTS_RECONCILIATION = f"""
WITH {_ITEMIZED},
reported AS (
  SELECT cmte_id, year, max(cmte_nm) AS cmte_nm, max(indv_contrib) AS reported_indiv
  FROM pac_summary GROUP BY cmte_id, year
)
SELECT COALESCE(r.cmte_id, i.cmte_id) AS cmte_id, COALESCE(r.year, i.year) AS year, r.cmte_nm,
       r.reported_indiv, CAST(i.itemized_indiv AS DECIMAL(24,2)) AS itemized_indiv,
       COALESCE(i.itemized_rows, 0) AS itemized_rows,
       CAST(COALESCE(r.reported_indiv, 0) - COALESCE(i.itemized_indiv, 0) AS DECIMAL(25,2)) AS difference
FROM reported r FULL OUTER JOIN itemized_by_committee i ON r.cmte_id = i.cmte_id AND r.year = i.year
"""

CANDIDATE_INDIV_RECEIPTS_RECONCILIATION = f"""
WITH {_ITEMIZED},
reported AS (
  SELECT cand_id, year, max(cand_name) AS cand_name, max(ttl_indiv_contrib) AS reported_indiv
  FROM candidate_summary GROUP BY cand_id, year
),
links AS (SELECT DISTINCT cand_id, cmte_id, year FROM cand_comm_linkage),
itemized AS (
  SELECT l.cand_id, l.year, SUM(i.itemized_indiv) AS itemized_indiv, SUM(i.itemized_rows) AS itemized_rows
  FROM links l JOIN itemized_by_committee i ON l.cmte_id = i.cmte_id AND l.year = i.year
  GROUP BY l.cand_id, l.year
)
SELECT COALESCE(r.cand_id, i.cand_id) AS cand_id, COALESCE(r.year, i.year) AS year, r.cand_name,
       r.reported_indiv, CAST(i.itemized_indiv AS DECIMAL(24,2)) AS itemized_indiv,
       CAST(COALESCE(i.itemized_rows, 0) AS BIGINT) AS itemized_rows,
       CAST(COALESCE(r.reported_indiv, 0) - COALESCE(i.itemized_indiv, 0) AS DECIMAL(25,2)) AS difference
FROM reported r FULL OUTER JOIN itemized i ON r.cand_id = i.cand_id AND r.year = i.year
"""

_LATEST_EXPENDITURES = COUNTED_CONTRIBUTIONS.replace("individual_contributions", "operating_expenditures")

COMMITTEE_DISBURSEMENT_RECONCILIATION = f"""
WITH itemized AS (
  SELECT cmte_id, year, SUM(transaction_amt) AS itemized_opex, count(*) AS itemized_rows
  FROM ({_LATEST_EXPENDITURES}) GROUP BY cmte_id, year
),
reported AS (
  SELECT cmte_id, year, max(cmte_nm) AS cmte_nm, max(ttl_disb) AS reported_disb
  FROM pac_summary GROUP BY cmte_id, year
)
SELECT COALESCE(r.cmte_id, i.cmte_id) AS cmte_id, COALESCE(r.year, i.year) AS year, r.cmte_nm,
       r.reported_disb, CAST(i.itemized_opex AS DECIMAL(24,2)) AS itemized_opex,
       COALESCE(i.itemized_rows, 0) AS itemized_rows,
       CAST(COALESCE(r.reported_disb, 0) - COALESCE(i.itemized_opex, 0) AS DECIMAL(25,2)) AS difference
FROM reported r FULL OUTER JOIN itemized i ON r.cmte_id = i.cmte_id AND r.year = i.year
"""
