-- Distinct logits rows that cannot be scored, with the first reason that applies.
WITH rows AS (SELECT DISTINCT instance_id, model_name, logits FROM logits),
models AS (SELECT model_name, count(DISTINCT label_index) AS n_labels FROM model_labels GROUP BY model_name),
judged AS (
    SELECT r.instance_id, r.model_name,
           CASE
               WHEN m.model_name IS NULL THEN 'unknown_model'
               WHEN r.logits IS NULL THEN 'null_logits'
               WHEN len(r.logits) <> m.n_labels THEN 'wrong_length'
               WHEN list_count(r.logits) <> len(r.logits) THEN 'null_element'
               WHEN len(list_filter(r.logits, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
           END AS reason,
           CAST(len(r.logits) AS INTEGER) AS n_values
    FROM rows r LEFT JOIN models m ON r.model_name = m.model_name
)
SELECT instance_id, model_name, reason, n_values FROM judged WHERE reason IS NOT NULL
