-- One current row per note id (latest entry_ts with null oldest, then greatest text, then the other
-- columns in table order, nulls lowest) and the number of distinct rows of the note.
WITH d AS (SELECT DISTINCT * FROM notes),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS versions,
           row_number() OVER (PARTITION BY doc_id ORDER BY entry_ts DESC NULLS LAST, text DESC NULLS LAST,
               patient_id DESC NULLS LAST, template_id DESC NULLS LAST, station DESC NULLS LAST,
               reference_ts DESC NULLS LAST) AS rn
    FROM d
)
SELECT doc_id, patient_id, template_id, station, reference_ts, entry_ts, text, versions
FROM ranked WHERE rn = 1
