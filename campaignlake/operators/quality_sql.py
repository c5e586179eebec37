"""Reference SQL for the data-quality checks and load totals (see models_sql)."""

from __future__ import annotations

from .models_sql import with_models

CHECK_UNIQUE = """
SELECT cand_id, year, count(*) AS n_rows FROM candidate_master
WHERE cand_id IS NOT NULL GROUP BY cand_id, year HAVING count(*) > 1
"""

CHECK_NOT_NULL = with_models("""
SELECT *, list_filter([CASE WHEN cand_name IS NULL THEN 'cand_name' END,
                       CASE WHEN party IS NULL THEN 'party' END,
                       CASE WHEN total_contributions IS NULL THEN 'total_contributions' END],
                      lambda x: x IS NOT NULL) AS null_columns
FROM agg_indiv_contr_by_cand
WHERE cand_name IS NULL OR party IS NULL OR total_contributions IS NULL
""")

CHECK_RELATIONSHIPS = """
SELECT i.rpt_tp, i.year, count(*) AS n_rows FROM individual_contributions i
WHERE i.rpt_tp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM codebooks c WHERE c.codebook = 'report_types' AND c.code = i.rpt_tp)
GROUP BY i.rpt_tp, i.year
"""

CHECK_ACCEPTED_VALUES = with_models("""
SELECT cand_office, count(*) AS n_rows FROM agg_indiv_contr_by_cand
WHERE cand_office IS NOT NULL AND cand_office NOT IN ('House', 'Senate', 'President')
GROUP BY cand_office
""")

CHECK_DUPLICATE_CANDIDATES = with_models("""
SELECT cand_name, count(*) AS n_rows FROM agg_indiv_contr_by_cand
GROUP BY cand_name HAVING count(*) > 1
""")

CHECK_UNKNOWN_CANDIDATES = with_models("""
SELECT * FROM agg_indiv_contr_by_cand a
WHERE a.cand_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM candidate_master m WHERE m.cand_name = a.cand_name)
""")

CHECK_NEGATIVE_TOTALS = with_models("SELECT * FROM agg_indiv_contr_by_cand WHERE total_contributions < 0")

MART_QUALITY_REPORT = with_models("""
SELECT "table", "check", "column", failures, failures = 0 AS passed FROM (
  SELECT 'agg_oper_exp_categories' AS "table", 'not_null' AS "check", 'category' AS "column",
         count(*) FILTER (WHERE category IS NULL) AS failures FROM agg_oper_exp_categories
  UNION ALL SELECT 'agg_oper_exp_categories', 'not_null', 'transaction_amt',
         count(*) FILTER (WHERE transaction_amt IS NULL) FROM agg_oper_exp_categories
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'not_null', 'cand_name',
         count(*) FILTER (WHERE cand_name IS NULL) FROM agg_indiv_contr_by_cand
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'not_null', 'party',
         count(*) FILTER (WHERE party IS NULL) FROM agg_indiv_contr_by_cand
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'not_null', 'total_contributions',
         count(*) FILTER (WHERE total_contributions IS NULL) FROM agg_indiv_contr_by_cand
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'unique', 'cand_name', count(*) FROM (
         SELECT cand_name FROM agg_indiv_contr_by_cand WHERE cand_name IS NOT NULL
         GROUP BY cand_name HAVING count(*) > 1)
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'accepted_values', 'cand_office', count(DISTINCT cand_office)
         FROM agg_indiv_contr_by_cand WHERE cand_office NOT IN ('House', 'Senate', 'President')
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'duplicates', 'cand_name', count(*) FROM (
         SELECT cand_name FROM agg_indiv_contr_by_cand GROUP BY cand_name HAVING count(*) > 1)
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'valid_cand', 'cand_name', count(*)
         FROM agg_indiv_contr_by_cand a WHERE a.cand_name IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM candidate_master m WHERE m.cand_name = a.cand_name)
  UNION ALL SELECT 'agg_indiv_contr_by_cand', 'valid_contr', 'total_contributions',
         count(*) FILTER (WHERE total_contributions < 0) FROM agg_indiv_contr_by_cand
) AS checks
""")


def _totals(table: str) -> str:
    return f"""
SELECT '{table}' AS dataset, year, count(*) AS n_rows, count(DISTINCT sub_id) AS n_sub_ids,
       CAST(SUM(transaction_amt) AS DECIMAL(24,2)) AS total_amt,
       count(*) FILTER (WHERE transaction_amt IS NULL) AS null_amt,
       min(transaction_dt) AS min_dt, max(transaction_dt) AS max_dt
FROM {table} GROUP BY year"""


CYCLE_TOTALS_BY_DATASET = "\nUNION ALL".join(
    _totals(t)
    for t in ("individual_contributions", "committee_contributions", "committee_transactions", "operating_expenditures")
)

UNION_CYCLES = "SELECT * FROM individual_contributions WHERE year IN (2022, 2024)"


def _late(table: str) -> str:
    return f"""
SELECT '{table}' AS dataset, year, count(*) AS n_rows,
       count(*) FILTER (WHERE year(transaction_dt) + year(transaction_dt) % 2 < year) AS n_late,
       CAST(COALESCE(SUM(transaction_amt) FILTER (WHERE year(transaction_dt) + year(transaction_dt) % 2 < year), 0)
            AS DECIMAL(24,2)) AS late_amt,
       min(transaction_dt) FILTER (WHERE year(transaction_dt) + year(transaction_dt) % 2 < year) AS first_late_dt
FROM {table} GROUP BY year"""


LATE_FILINGS_BY_CYCLE = "\nUNION ALL".join(
    _late(t)
    for t in ("individual_contributions", "committee_contributions", "committee_transactions", "operating_expenditures")
)
