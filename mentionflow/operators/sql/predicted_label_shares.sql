-- Per model and label: predictions with that label under the default activation and their share
-- of the model's predictions (null when the model has none).
WITH models AS (
    SELECT model_name, count(DISTINCT label_index) AS n, max(problem_type) AS p,
           list(label ORDER BY label_index) AS labels
    FROM (SELECT DISTINCT model_name, label_index, label, problem_type FROM model_labels) GROUP BY model_name
),
rows AS (SELECT DISTINCT instance_id, model_name, logits FROM logits),
valid AS (
    SELECT r.model_name, m.labels, list_transform(r.logits, lambda x: CAST(x AS DOUBLE)) AS x,
           CASE WHEN m.p = 'multi_label_classification' OR m.n = 1 THEN 'sigmoid' ELSE 'softmax' END AS act
    FROM rows r JOIN models m ON r.model_name = m.model_name
    WHERE r.logits IS NOT NULL AND len(r.logits) = m.n AND list_count(r.logits) = len(r.logits)
      AND len(list_filter(r.logits, lambda v: isnan(v) OR isinf(v))) = 0
),
scored AS (
    SELECT model_name, labels,
           CASE WHEN act = 'sigmoid' THEN list_transform(x, lambda v: 1.0 / (1.0 + exp(-v)))
                ELSE list_transform(x, lambda v: exp(v - list_max(x)) / list_sum(list_transform(x, lambda w: exp(w - list_max(x)))))
           END AS s
    FROM valid
),
preds AS (SELECT model_name, labels[list_position(s, list_max(s))] AS label FROM scored),
counts AS (SELECT model_name, label, count(*) AS n FROM preds GROUP BY model_name, label),
labels AS (SELECT DISTINCT model_name, label FROM model_labels),
joined AS (
    SELECT l.model_name, l.label, coalesce(c.n, 0) AS n_rows
    FROM labels l LEFT JOIN counts c ON c.model_name = l.model_name AND c.label = l.label
)
SELECT model_name, label, n_rows,
       CASE WHEN sum(n_rows) OVER (PARTITION BY model_name) > 0
            THEN n_rows / sum(n_rows) OVER (PARTITION BY model_name) END AS share
FROM joined
