-- Mean of the stored class scores of models 'bert_svm' and 'w2v_dnn' (weight 0.5) per feature set and
-- instance present in both, from distinct non-null rows without ambiguous triples; first class wins ties.
WITH runs AS (SELECT DISTINCT model, feature_set, instance_id, scores FROM model_runs WHERE scores IS NOT NULL),
single AS (
    SELECT model, feature_set, instance_id, any_value(scores) AS scores
    FROM runs GROUP BY model, feature_set, instance_id HAVING count(*) = 1
),
mixed AS (
    SELECT a.feature_set, a.instance_id,
           list_transform(list_zip(a.scores, b.scores), lambda z: 0.5 * z[1] + 0.5 * z[2]) AS scores
    FROM single a JOIN single b ON a.feature_set = b.feature_set AND a.instance_id = b.instance_id
    WHERE a.model = 'bert_svm' AND b.model = 'w2v_dnn'
)
SELECT feature_set, instance_id, scores,
       ['active-user', 'usage-unknown', 'non-user', 'irrelevant', 'former-user'][list_position(scores, list_max(scores))] AS prediction
FROM mixed
