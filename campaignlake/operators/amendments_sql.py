"""Reference SQL for the latest version of each transaction (see amendments)."""

from __future__ import annotations

LATEST_AMENDMENT_CONTRIBUTIONS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, cmte_id, tran_id ORDER BY file_num DESC, sub_id DESC) AS rn
  FROM individual_contributions WHERE tran_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sub_id) AS rn
  FROM individual_contributions WHERE tran_id IS NULL
) WHERE rn = 1
"""

COUNTED_CONTRIBUTIONS = f"SELECT * FROM ({LATEST_AMENDMENT_CONTRIBUTIONS}) WHERE memo_cd IS DISTINCT FROM 'X'"

AMENDMENT_HISTORY = """
WITH versions AS (
  SELECT year, cmte_id, tran_id, sub_id, max(file_num) AS file_num, max(amndt_ind) AS amndt_ind,
         max(transaction_dt) AS transaction_dt, max(transaction_amt) AS transaction_amt
  FROM individual_contributions WHERE tran_id IS NOT NULL GROUP BY year, cmte_id, tran_id, sub_id
),
amended AS (SELECT year, cmte_id, tran_id FROM versions GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT v.year, v.cmte_id, v.tran_id,
       row_number() OVER w AS version, v.sub_id, v.file_num, v.amndt_ind, v.transaction_dt, v.transaction_amt,
       v.transaction_amt - lag(v.transaction_amt) OVER w AS amount_change
FROM versions v SEMI JOIN amended a ON v.year = a.year AND v.cmte_id = a.cmte_id AND v.tran_id = a.tran_id
WINDOW w AS (PARTITION BY v.year, v.cmte_id, v.tran_id ORDER BY v.file_num, v.sub_id)
"""
