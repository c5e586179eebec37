"""Reference SQL for archive discovery over the archive-lines table, with
as-of date 2024-06-01 (current cycle 2024) and run date 2024-06-01."""

from __future__ import annotations

DISCOVER_ARCHIVES = """
SELECT archive, dataset, cycle,
       CASE WHEN cycle < 2024 THEN dataset || '_' || cycle
            ELSE '2024-06-01_' || dataset || '_' || cycle END AS staged_name,
       landed_at, members
FROM (
  SELECT archive, cycle, landed_at, members,
         CASE WHEN name LIKE 'oppexp%' THEN 'operating_expenditures'
              WHEN name LIKE 'indiv%' THEN 'individual_contributions'
              WHEN name LIKE 'pas2%' THEN 'committee_contributions'
              WHEN name LIKE 'ccl%' THEN 'cand_comm_linkage'
              WHEN name LIKE 'oth%' THEN 'committee_transactions'
              WHEN name LIKE 'cn%' THEN 'candidate_master'
              WHEN name LIKE 'cm%' THEN 'committee_master' END AS dataset
  FROM (
    SELECT archive, split_part(archive, '/', -1) AS name,
           TRY_CAST(split_part(archive, '/', -2) AS INTEGER) AS cycle,
           max(landed_at) AS landed_at,
           count(DISTINCT member) FILTER (WHERE member NOT LIKE '%/%') AS members
    FROM bulk_lines GROUP BY archive
  )
)
"""
