-- Gold label against predicted label counts per model and feature set.  Predictions come from
-- distinct non-null stored scores (triples with two different score rows are left out); the first
-- class wins ties.  Gold labels are resolved as in resolved_gold_labels.sql.
WITH raw AS (SELECT DISTINCT * FROM examples),
valid AS (
    SELECT *, lower(trim(label, ' ' || chr(9) || chr(13) || chr(10))) AS lab FROM raw
    WHERE lower(trim(label, ' ' || chr(9) || chr(13) || chr(10)))
          IN ('active-user', 'usage-unknown', 'non-user', 'irrelevant', 'former-user')
),
per_label AS (SELECT instance_id, lab, count(*) AS n FROM valid GROUP BY instance_id, lab),
best_row AS (
    SELECT instance_id, lab, annotated_ts, annotator,
           row_number() OVER (PARTITION BY instance_id, lab ORDER BY annotated_ts DESC, annotator DESC) AS rn
    FROM valid
),
gold AS (
    SELECT instance_id, lab FROM (
        SELECT p.instance_id, p.lab,
               row_number() OVER (PARTITION BY p.instance_id ORDER BY p.n DESC, b.annotated_ts DESC, b.annotator DESC, p.lab DESC) AS rk
        FROM per_label p JOIN best_row b ON b.instance_id = p.instance_id AND b.lab = p.lab AND b.rn = 1
    ) WHERE rk = 1
),
runs AS (SELECT DISTINCT model, feature_set, instance_id, scores FROM model_runs WHERE scores IS NOT NULL),
single AS (
    SELECT model, feature_set, instance_id, any_value(scores) AS scores
    FROM runs GROUP BY model, feature_set, instance_id HAVING count(*) = 1
),
pred AS (
    SELECT model, feature_set, instance_id,
           ['active-user', 'usage-unknown', 'non-user', 'irrelevant', 'former-user'][list_position(scores, list_max(scores))] AS prediction
    FROM single
)
SELECT p.model, p.feature_set, g.lab AS label, p.prediction, count(*) AS n
FROM pred p JOIN gold g ON g.instance_id = p.instance_id
GROUP BY p.model, p.feature_set, g.lab, p.prediction
