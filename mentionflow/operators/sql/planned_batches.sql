-- Half-open row-id ranges of 10,000 from 1 up to the largest row_id, with their distinct row ids.
WITH top AS (SELECT max(row_id) AS m FROM cohort),
starts AS (
    SELECT 1 + k.range * 10000 AS lo
    FROM top, range(0, CAST(floor((top.m - 1) / 10000) AS BIGINT) + 1) AS k
    WHERE top.m >= 1
),
ids AS (SELECT DISTINCT row_id FROM cohort WHERE row_id >= 1)
SELECT s.lo, s.lo + 10000 AS hi, count(ids.row_id) AS n_rows
FROM starts s LEFT JOIN ids ON ids.row_id >= s.lo AND ids.row_id < s.lo + 10000
GROUP BY s.lo
