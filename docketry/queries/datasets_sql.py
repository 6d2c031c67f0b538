"""Independent DuckDB SQL reference queries for ``datasets``, run against views named after the input tables."""

from docketry.labels import CORE_LABELS, KNOWN_LABELS

TASK_SPANS = """
SELECT row_id, r.value.labels[1] AS label
FROM (SELECT row_id, unnest(a.result) AS r FROM (SELECT row_id, unnest(annotations) AS a FROM annotation_tasks))
WHERE r.value IS NOT NULL
"""

COUNTED_TASKS = f"""
SELECT t.*, coalesce(n, 0)::INTEGER AS span_count
FROM annotation_tasks t LEFT JOIN (SELECT row_id, count(*) AS n FROM ({TASK_SPANS}) GROUP BY row_id) USING (row_id)
"""

_LABELS_PER_DOCUMENT = """
SELECT doc_id, split, source, s.labels[1] AS label, count(*) AS n
FROM (SELECT doc_id, split, source, unnest(spans) AS s FROM dataset_docs)
GROUP BY ALL
"""

_SPAN_COUNTS = """count(*) AS documents, max(span_count) AS max_labels_per_row,
    avg(span_count) AS avg_labels_per_row, median(span_count) AS med_labels_per_row"""

LABEL_TOTALS = "sum(n)::BIGINT AS spans, count(*) AS rows_with_label, max(n)::INTEGER AS max_instances_per_row"

SPAN_COUNT_SUMMARY = f"""
SELECT 'source' AS scope, data.source AS source, {_SPAN_COUNTS} FROM ({COUNTED_TASKS}) GROUP BY data.source
UNION ALL
SELECT 'all', NULL, {_SPAN_COUNTS} FROM ({COUNTED_TASKS})
"""

LABEL_STATISTICS = f"""
SELECT label, {LABEL_TOTALS}, coalesce(label IN {KNOWN_LABELS}, false) AS is_known
FROM ({_LABELS_PER_DOCUMENT}) GROUP BY label
"""

LABEL_STATISTICS_BY_SPLIT_AND_SOURCE = f"""
SELECT split, source, label, {LABEL_TOTALS}
FROM ({_LABELS_PER_DOCUMENT}) WHERE split IN ('train', 'test') GROUP BY split, source, label
"""

SPLIT_SOURCE_COUNTS = """
SELECT source, train AS train_documents, test AS test_documents,
       train / (train + test) AS train_share,
       train / nullif(sum(train) OVER (), 0) AS share_of_train,
       test / nullif(sum(test) OVER (), 0) AS share_of_test
FROM (
    SELECT source, count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'test') AS test
    FROM dataset_docs WHERE split IN ('train', 'test') GROUP BY source
)
"""

SPLIT_LABEL_COUNTS = f"""
SELECT label,
       sum(if(split = 'train', n, 0))::BIGINT AS train_spans,
       sum(if(split = 'test', n, 0))::BIGINT AS test_spans,
       sum(n)::BIGINT AS total_spans,
       count(*) FILTER (split = 'train') AS train_documents,
       count(*) FILTER (split = 'test') AS test_documents
FROM ({_LABELS_PER_DOCUMENT}) WHERE split IN ('train', 'test') GROUP BY label
"""

_SPAN_POSITIONS = "unnest(if(len(spans) > 0, range(1, len(spans) + 1), [0])) AS place"
_SPAN_AT_POSITION = 'spans[place].start AS span_start, spans[place]."end" AS span_end, spans[place].labels[1] AS label'

SPLIT_SPANS = f"""
SELECT doc_id, (place - 1)::INTEGER AS span_index, split, source, text, {_SPAN_AT_POSITION}
FROM (SELECT *, {_SPAN_POSITIONS} FROM dataset_docs WHERE split IN ('train', 'test'))
"""

CORE_SPANS = f"""
SELECT doc_id, (place - 1)::INTEGER AS span_index, {_SPAN_AT_POSITION}
FROM (
    SELECT *, {_SPAN_POSITIONS}
    FROM (SELECT doc_id, list_filter(spans, lambda s: s.labels[1] IN {CORE_LABELS}) AS spans FROM dataset_docs)
)
"""

_PRESENCE_FLAGS = ", ".join(
    f"count(*) FILTER (label = '{label}') > 0 AS {label.lower()}_present"
    for label in KNOWN_LABELS
)

LABEL_PRESENCE = f"""
SELECT doc_id, {_PRESENCE_FLAGS} FROM dataset_docs LEFT JOIN ({_LABELS_PER_DOCUMENT}) USING (doc_id) GROUP BY doc_id
"""

HOLDOUT_DOCUMENTS = "SELECT doc_id, source, split FROM dataset_docs WHERE split IS DISTINCT FROM 'train'"
