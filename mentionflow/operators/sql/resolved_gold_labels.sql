-- One clean label per annotated instance: majority of the cleaned labels of its distinct rows; ties go
-- to the label of the latest annotation, then greatest annotator, then greatest label.  The term,
-- template title and embedding come from the latest annotation (then greatest annotator and label).
WITH raw AS (SELECT DISTINCT * FROM examples),
valid AS (
    SELECT *, lower(trim(label, ' ' || chr(9) || chr(13) || chr(10))) AS lab FROM raw
    WHERE lower(trim(label, ' ' || chr(9) || chr(13) || chr(10)))
          IN ('active-user', 'usage-unknown', 'non-user', 'irrelevant', 'former-user')
),
per_label AS (
    SELECT instance_id, lab, count(*) AS n, max(annotated_ts) AS ts FROM valid GROUP BY instance_id, lab
),
best_row AS (
    SELECT v.instance_id, v.lab, v.annotated_ts, v.annotator,
           row_number() OVER (PARTITION BY v.instance_id, v.lab ORDER BY v.annotated_ts DESC, v.annotator DESC) AS rn
    FROM valid v
),
ranked AS (
    SELECT p.instance_id, p.lab, p.n,
           row_number() OVER (PARTITION BY p.instance_id ORDER BY p.n DESC, b.annotated_ts DESC, b.annotator DESC, p.lab DESC) AS rk
    FROM per_label p JOIN best_row b ON b.instance_id = p.instance_id AND b.lab = p.lab AND b.rn = 1
),
summary AS (
    SELECT instance_id, sum(n) AS n_votes, count(*) = 1 AS agreed FROM per_label GROUP BY instance_id
),
rep AS (
    SELECT instance_id, term, template_title, embedding,
           row_number() OVER (PARTITION BY instance_id ORDER BY annotated_ts DESC, annotator DESC, lab DESC,
                              term DESC NULLS LAST, template_title DESC NULLS LAST, context DESC NULLS LAST,
                              embedding DESC NULLS LAST) AS rn
    FROM valid
)
SELECT r.instance_id, r.lab AS label, s.n_votes, s.agreed, p.term, p.template_title, p.embedding
FROM ranked r JOIN summary s USING (instance_id) JOIN rep p ON p.instance_id = r.instance_id AND p.rn = 1
WHERE r.rk = 1
