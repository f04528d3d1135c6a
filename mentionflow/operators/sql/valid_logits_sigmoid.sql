-- Logistic probabilities 1 / (1 + exp(-x)) of every distinct valid logits row.
WITH models AS (SELECT model_name, count(DISTINCT label_index) AS n FROM model_labels GROUP BY model_name),
rows AS (SELECT DISTINCT instance_id, model_name, logits FROM logits),
valid AS (
    SELECT r.instance_id, r.model_name, list_transform(r.logits, lambda x: CAST(x AS DOUBLE)) AS x
    FROM rows r JOIN models m ON r.model_name = m.model_name
    WHERE r.logits IS NOT NULL AND len(r.logits) = m.n AND list_count(r.logits) = len(r.logits)
      AND len(list_filter(r.logits, lambda v: isnan(v) OR isinf(v))) = 0
)
SELECT instance_id, model_name, list_transform(x, lambda v: 1.0 / (1.0 + exp(-v))) AS scores
FROM valid
