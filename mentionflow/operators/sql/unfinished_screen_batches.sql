-- Planned batches that the ledger does not record as finished for job 'screen' (equal lo and hi).
WITH top AS (SELECT max(row_id) AS m FROM cohort),
starts AS (
    SELECT 1 + k.range * 10000 AS lo
    FROM top, range(0, CAST(floor((top.m - 1) / 10000) AS BIGINT) + 1) AS k
    WHERE top.m >= 1
)
SELECT s.lo, s.lo + 10000 AS hi
FROM starts s
WHERE NOT EXISTS (SELECT 1 FROM run_log l WHERE l.job = 'screen' AND l.lo = s.lo AND l.hi = s.lo + 10000)
