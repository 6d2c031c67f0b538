"""Independent DuckDB SQL reference queries for ``scoring``, run against views named after the input tables."""

_ENTITY_CTES = """
WITH test_docs AS (SELECT * FROM dataset_docs WHERE split = 'test'),
gold AS (
    SELECT DISTINCT doc_id, s.start AS span_start, s."end" AS span_end, s.labels[1] AS label
    FROM (SELECT doc_id, unnest(spans) AS s FROM test_docs)
    WHERE s.start IS NOT NULL AND s."end" IS NOT NULL AND s.labels[1] IS NOT NULL
),
predicted AS (
    SELECT DISTINCT experiment, step, doc_id, span_start, span_end, label
    FROM predicted_spans
    WHERE doc_id IN (SELECT doc_id FROM test_docs)
      AND span_start IS NOT NULL AND span_end IS NOT NULL AND label IS NOT NULL
),
checkpoints AS (SELECT list(DISTINCT {'experiment': experiment, 'step': step}) AS listed FROM predicted),
expected AS (SELECT unnest((SELECT listed FROM checkpoints), recursive := true), * FROM gold),
outcomes AS (
    (SELECT *, 'tp' AS outcome FROM (FROM expected INTERSECT FROM predicted))
    UNION ALL (SELECT *, 'fp' FROM (FROM predicted EXCEPT FROM expected))
    UNION ALL (SELECT *, 'fn' FROM (FROM expected EXCEPT FROM predicted))
)"""

_SCORE_AGGS = """
    count(*) FILTER (outcome = 'tp') AS tp,
    count(*) FILTER (outcome = 'fp') AS fp,
    count(*) FILTER (outcome = 'fn') AS fn,
    tp / greatest(tp + fp, 1) AS ents_p,
    tp / greatest(tp + fn, 1) AS ents_r,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS ents_f"""

ENTITY_OUTCOMES = f"{_ENTITY_CTES} SELECT * FROM outcomes"

CHECKPOINT_SCORES = f"{_ENTITY_CTES} SELECT experiment, step, {_SCORE_AGGS} FROM outcomes GROUP BY experiment, step"

SCORES_BY_LABEL = f"""{_ENTITY_CTES}
SELECT experiment, step, label, {_SCORE_AGGS} FROM outcomes GROUP BY experiment, step, label
"""

SCORES_BY_SOURCE = f"""{_ENTITY_CTES},
documents_and_outcomes AS (
    SELECT unnest((SELECT listed FROM checkpoints), recursive := true), source, 'document' AS outcome FROM test_docs
    UNION ALL
    SELECT experiment, step, source, outcome FROM outcomes JOIN test_docs USING (doc_id)
)
SELECT experiment, step, source, count(*) FILTER (outcome = 'document') AS documents, {_SCORE_AGGS}
FROM documents_and_outcomes
GROUP BY experiment, step, source
"""

ERROR_KINDS = f"""{_ENTITY_CTES},
contacts AS (
    SELECT p.*, g AS entity,
           CASE WHEN p.span_start = g.span_start AND p.span_end = g.span_end THEN if(p.label = g.label, 1, 2)
                WHEN greatest(p.span_start, g.span_start) < least(p.span_end, g.span_end) AND g.label IS NOT NULL
                    THEN if(p.label = g.label, 3, 4)
                ELSE 5 END AS kind
    FROM predicted p LEFT JOIN gold g ON p.doc_id = g.doc_id
),
kinds AS (
    SELECT experiment, step, min(kind) AS kind FROM contacts
    GROUP BY experiment, step, doc_id, span_start, span_end, label
),
misses AS (
    SELECT experiment, step, (SELECT count(*) FROM gold) - count(DISTINCT entity) FILTER (kind < 5) AS missed
    FROM contacts GROUP BY experiment, step
)
SELECT experiment, step,
       count(*) FILTER (kind = 1) AS correct,
       count(*) FILTER (kind = 2) AS wrong_label,
       count(*) FILTER (kind = 3) AS wrong_boundary,
       count(*) FILTER (kind = 4) AS wrong_both,
       count(*) FILTER (kind = 5) AS spurious,
       missed
FROM kinds JOIN misses USING (experiment, step)
GROUP BY experiment, step, missed
"""

LABEL_CONFUSION = f"""{_ENTITY_CTES}
SELECT experiment, step, e.label AS gold_label, p.label AS predicted_label, count(*) AS pairs
FROM expected e FULL JOIN predicted p USING (experiment, step, doc_id, span_start, span_end)
GROUP BY ALL
"""

CHECKPOINT_CHANGES = f"""{_ENTITY_CTES},
steps AS (
    SELECT experiment, step, lag(step) OVER (PARTITION BY experiment ORDER BY step) AS previous_step
    FROM (SELECT DISTINCT experiment, step FROM predicted)
),
earlier AS (SELECT * EXCLUDE (step, outcome), step AS previous_step, outcome AS was FROM outcomes)
SELECT experiment, step, label, previous_step,
       count(*) FILTER (outcome = 'tp' AND was = 'tp') AS found_by_both,
       count(*) FILTER (outcome = 'tp' AND was = 'fn') AS gained,
       count(*) FILTER (outcome = 'fn' AND was = 'tp') AS lost,
       count(*) FILTER (outcome = 'fn' AND was = 'fn') AS found_by_neither
FROM outcomes
JOIN steps USING (experiment, step)
JOIN earlier USING (experiment, previous_step, doc_id, span_start, span_end, label)
WHERE outcome != 'fp'
GROUP BY ALL
"""

BEST_CHECKPOINTS = f"""
WITH scores AS ({CHECKPOINT_SCORES}),
progress AS (
    SELECT experiment, step,
           max(ents_f) OVER (PARTITION BY experiment ORDER BY step) AS best_f,
           max(step) OVER (PARTITION BY experiment) AS last_step
    FROM scores
),
visited AS (SELECT *, min(step) OVER (PARTITION BY experiment, best_f) AS best_step FROM progress),
stops AS (
    SELECT experiment, best_step, best_f, step AS stopped_step
    FROM visited
    WHERE step::BIGINT - best_step >= 200 OR step >= 20000 OR step = last_step
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY step) = 1
)
SELECT *, row_number() OVER (ORDER BY best_f DESC, experiment) = 1 AS is_winner FROM stops
"""

ANNOTATOR_AGREEMENT = """
WITH current_tasks AS (
    FROM annotation_tasks WHERE task_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
),
passes AS (
    SELECT task_id, p.completed_by AS name, p.result FROM (SELECT task_id, unnest(annotations) AS p FROM current_tasks)
),
shared AS (
    SELECT DISTINCT task_id, a.name AS annotator_a, b.name AS annotator_b
    FROM passes a JOIN passes b USING (task_id) WHERE a.name < b.name
),
marks AS (
    SELECT annotator_a, annotator_b, task_id, r.value.start AS s, r.value."end" AS e, r.value.labels[1] AS label,
           bool_or(name = annotator_a) AS by_a, bool_or(name = annotator_b) AS by_b
    FROM (SELECT task_id, name, unnest(result) AS r FROM passes) JOIN shared USING (task_id)
    WHERE name IN (annotator_a, annotator_b) AND s IS NOT NULL AND e IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT annotator_a, annotator_b, unnest([label, NULL]) AS label, by_a, by_b FROM marks
    UNION ALL SELECT annotator_a, annotator_b, NULL, false, false FROM shared
),
pairs AS (SELECT annotator_a, annotator_b, count(*) AS shared_tasks FROM shared GROUP BY ALL)
SELECT annotator_a, annotator_b, label, shared_tasks,
       count(*) FILTER (by_a AND by_b) AS marked_by_both,
       count(*) FILTER (by_a AND NOT by_b) AS only_a,
       count(*) FILTER (by_b AND NOT by_a) AS only_b,
       2 * marked_by_both / greatest(2 * marked_by_both + only_a + only_b, 1) AS agreement
FROM counted JOIN pairs USING (annotator_a, annotator_b)
GROUP BY annotator_a, annotator_b, label, shared_tasks
"""
