"""Reference SQL for the dashboard cards, over the raw tables (see models_sql)."""

from __future__ import annotations

from .models_sql import S51, with_models

AVG_INDIV_CONTR_TOT_AMONG_CAND = with_models(
    "SELECT CAST(AVG(total_contributions) AS DOUBLE) AS avg_total FROM agg_indiv_contr_by_cand"
)

MEDIAN_INDIV_CONTR_TOT_AMONG_CAND = with_models(
    "SELECT CAST(quantile_disc(total_contributions, 0.5) AS DECIMAL(24,2)) AS median_total "
    "FROM agg_indiv_contr_by_cand"
)

INDIV_CONTR_BY_CAND_TABLE = with_models("""
SELECT cand_name, cand_office, cand_office_st, party, SUM(total_contributions) AS total
FROM agg_indiv_contr_by_cand
GROUP BY cand_name, cand_office, cand_office_st, party
ORDER BY total DESC NULLS LAST, cand_name ASC NULLS LAST, cand_office ASC NULLS LAST,
         cand_office_st ASC NULLS LAST, party ASC NULLS LAST
LIMIT 100
""")

INDIV_CONTR_BY_OFFICE = with_models(
    "SELECT cand_office, SUM(total_contributions) AS total FROM agg_indiv_contr_by_cand GROUP BY cand_office"
)

INDIV_CONTR_BY_PARTY = with_models(
    "SELECT party, SUM(total_contributions) AS total FROM agg_indiv_contr_by_cand GROUP BY party"
)

INDIV_CONTR_BY_STATE = with_models(f"""
SELECT state, SUM(sum_indiv_contr) AS total FROM agg_indiv_contr_by_state
WHERE state IN ({S51}) GROUP BY state
""")

TOP_TEN_DONORS = with_models("""
SELECT name, SUM(transaction_amt) AS total_amt FROM stg_individual_contributions
GROUP BY name ORDER BY total_amt DESC NULLS LAST, name ASC NULLS LAST LIMIT 10
""")

TOP_TEN_RECIPIENTS_OF_INDIV_CONTR = with_models("""
SELECT SUM(total_contributions) AS total, left(cand_name, 20) AS name
FROM agg_indiv_contr_by_cand GROUP BY left(cand_name, 20)
ORDER BY total DESC NULLS LAST, name ASC NULLS LAST LIMIT 10
""")

OPER_EXP_BY_CATEGORY = with_models("""
SELECT category, SUM(transaction_amt) AS total FROM agg_oper_exp_categories
WHERE category != 'Other' GROUP BY category
""")

OPER_EXP_BY_ENTITY_TABLE = with_models("""
SELECT entity_name, purpose, SUM(transaction_amt) AS total FROM agg_oper_exp_by_cand
GROUP BY entity_name, purpose
ORDER BY total DESC NULLS LAST, entity_name ASC NULLS LAST, purpose ASC NULLS LAST
""")

OPER_EXP_BY_STATE = with_models(f"""
SELECT state, SUM(transaction_amt) AS total FROM agg_oper_exp_by_cand
WHERE state IN ({S51}) GROUP BY state
""")

TOP_TEN_OPER_EXP_BY_CAND = with_models("""
SELECT SUM(transaction_amt) AS total, cand_name FROM agg_oper_exp_by_cand
GROUP BY cand_name ORDER BY total DESC NULLS LAST, cand_name ASC NULLS LAST LIMIT 10
""")

TOP_TEN_OPER_EXP_BY_CMTE = with_models("""
SELECT SUM(transaction_amt) AS total, cmte_name FROM agg_oper_exp_by_comm
GROUP BY cmte_name ORDER BY total DESC NULLS LAST, cmte_name ASC NULLS LAST LIMIT 10
""")

OPER_EXP_BY_CAND_TABLE = with_models("""
SELECT cand_name, SUM(transaction_amt) AS total FROM agg_oper_exp_by_cand
GROUP BY cand_name ORDER BY total DESC NULLS LAST, cand_name ASC NULLS LAST LIMIT 100
""")

CANDIDATE_NAME = with_models("SELECT DISTINCT cand_recipient FROM fct_committee_contributions")

TOP_CONTRIBUTORS = with_models("""
SELECT SUM(transaction_amt) AS total, cmte_name FROM fct_committee_contributions
WHERE transaction_tp_code NOT IN ('24A', '24N')
GROUP BY cmte_name ORDER BY total DESC NULLS LAST, cmte_name ASC NULLS LAST LIMIT 10
""")

QUARTERLY_CONTRIBUTIONS = with_models("""
SELECT CAST(date_trunc('quarter', transaction_dt) AS DATE) AS quarter, SUM(transaction_amt) AS total
FROM fct_committee_contributions WHERE transaction_tp_code NOT IN ('24A', '24N') GROUP BY 1
""")

TOTAL_COMM_CONTR_TO_CAND = with_models("""
SELECT cand_recipient, SUM(transaction_amt) AS total FROM fct_committee_contributions
WHERE transaction_tp_code IN ('24E', '24F') GROUP BY cand_recipient
""")

TOTAL_COMM_CONTR_AGAINST_CAND = with_models("""
SELECT cand_recipient, SUM(transaction_amt) AS total FROM fct_committee_contributions
WHERE transaction_tp_code IN ('24A', '24N') GROUP BY cand_recipient
""")

CANDIDATE_SUPPORT_OPPOSE = with_models("""
SELECT cand_recipient,
       CASE WHEN count(*) FILTER (WHERE transaction_tp_code IN ('24E', '24F')) = 0 THEN 0
            ELSE SUM(transaction_amt) FILTER (WHERE transaction_tp_code IN ('24E', '24F')) END
         ::DECIMAL(24,2) AS support,
       CASE WHEN count(*) FILTER (WHERE transaction_tp_code IN ('24A', '24N')) = 0 THEN 0
            ELSE SUM(transaction_amt) FILTER (WHERE transaction_tp_code IN ('24A', '24N')) END
         ::DECIMAL(24,2) AS oppose
FROM fct_committee_contributions
WHERE transaction_tp_code IN ('24E', '24F', '24A', '24N')
GROUP BY cand_recipient
""")
