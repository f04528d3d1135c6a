-- Note ids with two or more distinct non-null texts, and the range of their entry times.
SELECT doc_id, count(DISTINCT text) AS n_texts,
       min(entry_ts) AS first_entry_ts, max(entry_ts) AS last_entry_ts
FROM notes
GROUP BY doc_id
HAVING count(DISTINCT text) >= 2
