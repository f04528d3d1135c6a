-- Per UTC year of care over distinct notes rows: rows, entries over 30 days late, missing entry times, largest lag in days.
WITH r AS (SELECT DISTINCT * FROM notes)
SELECT CAST(year(reference_ts AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(entry_ts) - epoch_us(reference_ts) > 2592000000000) AS n_late,
       count(*) FILTER (WHERE entry_ts IS NULL) AS n_null_entry,
       CAST(max(floor((epoch_us(entry_ts) - epoch_us(reference_ts)) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM r
GROUP BY 1
