"""Reference SQL for the money-flow queries (see flows)."""

from __future__ import annotations

from .amendments_sql import COUNTED_CONTRIBUTIONS
from .models_sql import S51

DONOR_TOTALS_BY_CYCLE = f"""
SELECT name, year, CAST(SUM(transaction_amt) AS DECIMAL(24,2)) AS total_amt,
       count(*) AS n_contributions, count(DISTINCT cmte_id) AS n_committees,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM ({COUNTED_CONTRIBUTIONS}) GROUP BY name, year
"""

CONDUIT_EARMARK_FLOWS = f"""
WITH names AS (SELECT cmte_id, year, max(cmte_nm) AS cmte_nm FROM committee_master GROUP BY cmte_id, year),
flows AS (
  SELECT other_id, cmte_id, year, SUM(transaction_amt) AS total_amt, count(*) AS n_contributions
  FROM ({COUNTED_CONTRIBUTIONS}) WHERE other_id IS NOT NULL GROUP BY other_id, cmte_id, year
)
SELECT f.other_id AS conduit_id, c.cmte_nm AS conduit_name, f.cmte_id AS recipient_id,
       r.cmte_nm AS recipient_name, f.year, CAST(f.total_amt AS DECIMAL(24,2)) AS total_amt, f.n_contributions
FROM flows f
LEFT JOIN names c ON c.cmte_id = f.other_id AND c.year = f.year
LEFT JOIN names r ON r.cmte_id = f.cmte_id AND r.year = f.year
"""

CONDUIT_SHARE_BY_STATE = f"""
SELECT state, year, CAST(total_amt AS DECIMAL(24,2)) AS total_amt, CAST(conduit_amt AS DECIMAL(24,2)) AS conduit_amt,
       CASE WHEN total_amt != 0 THEN CAST(round(conduit_amt / total_amt, 6) AS DOUBLE) END AS conduit_share
FROM (
  SELECT state, year, SUM(transaction_amt) AS total_amt,
         COALESCE(SUM(transaction_amt) FILTER (WHERE other_id IS NOT NULL), 0) AS conduit_amt
  FROM ({COUNTED_CONTRIBUTIONS}) WHERE state IN ({S51}) GROUP BY state, year
)
"""

REFUND_RATES_BY_COMMITTEE = f"""
SELECT cmte_id, year, CAST(receipts AS DECIMAL(24,2)) AS receipts, CAST(refunds AS DECIMAL(24,2)) AS refunds,
       n_refunds, CASE WHEN receipts > 0 THEN CAST(round(refunds / receipts, 6) AS DOUBLE) END AS refund_rate
FROM (
  SELECT cmte_id, year,
         COALESCE(SUM(transaction_amt) FILTER (WHERE transaction_tp IS DISTINCT FROM '22Y'), 0) AS receipts,
         COALESCE(SUM(abs(transaction_amt)) FILTER (WHERE transaction_tp = '22Y'), 0) AS refunds,
         count(*) FILTER (WHERE transaction_tp = '22Y') AS n_refunds
  FROM ({COUNTED_CONTRIBUTIONS}) GROUP BY cmte_id, year
)
"""

def _totals_by(attribute: str) -> str:
    return f"""
SELECT {attribute}, year, CAST(SUM(transaction_amt) AS DECIMAL(24,2)) AS total_amt, count(*) AS n_contributions,
       count(DISTINCT name) AS n_donors
FROM ({COUNTED_CONTRIBUTIONS}) GROUP BY {attribute}, year
"""


EMPLOYER_TOTALS_BY_CYCLE = _totals_by("employer")
OCCUPATION_TOTALS_BY_CYCLE = _totals_by("occupation")

_LATEST_TRANSFERS = COUNTED_CONTRIBUTIONS.replace("individual_contributions", "committee_transactions")

COMMITTEE_TO_COMMITTEE_FLOWS = f"""
WITH names AS (SELECT cmte_id, year, max(cmte_nm) AS cmte_nm FROM committee_master GROUP BY cmte_id, year),
pairs AS (
  SELECT cmte_id, other_id, year, transaction_tp, SUM(transaction_amt) AS total_amt, count(*) AS n_transactions
  FROM ({_LATEST_TRANSFERS}) WHERE other_id IS NOT NULL GROUP BY cmte_id, other_id, year, transaction_tp
)
SELECT p.cmte_id AS filer_id, f.cmte_nm AS filer_name, p.other_id AS counterparty_id, o.cmte_nm AS counterparty_name,
       p.year, p.transaction_tp, CAST(p.total_amt AS DECIMAL(24,2)) AS total_amt, p.n_transactions
FROM pairs p
LEFT JOIN names f ON f.cmte_id = p.cmte_id AND f.year = p.year
LEFT JOIN names o ON o.cmte_id = p.other_id AND o.year = p.year
"""

PAYEE_CONCENTRATION = f"""
WITH counted AS (
  SELECT cmte_id, year, COALESCE(transaction_amt, 0) AS amt, trim(regexp_replace(upper(name), ' +', ' ', 'g'), ' ') AS payee
  FROM ({COUNTED_CONTRIBUTIONS.replace("individual_contributions", "operating_expenditures")})
),
payees AS (
  SELECT cmte_id, year, payee, SUM(amt) AS amt FROM counted WHERE payee != '' GROUP BY ALL
),
top AS (
  SELECT * FROM payees QUALIFY row_number() OVER (PARTITION BY cmte_id, year ORDER BY amt DESC, payee) = 1
),
totals AS (SELECT cmte_id, year, SUM(amt) AS total FROM counted GROUP BY ALL)
SELECT s.cmte_id, s.year, CAST(s.total AS DECIMAL(24,2)) AS total, t.payee AS top_payee,
       CAST(t.amt AS DECIMAL(24,2)) AS top_amount,
       CASE WHEN s.total > 0 THEN CAST(t.amt AS DOUBLE) / CAST(s.total AS DOUBLE) END AS share
FROM totals s LEFT JOIN top t ON t.cmte_id = s.cmte_id AND t.year = s.year
"""
