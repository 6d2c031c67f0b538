"""Independent DuckDB SQL reference queries for ``exports``, run against views named after the input tables."""

TASK_EXPORT_SPANS = """
WITH tasks AS (
    SELECT data.source AS source, data.data AS text, list_filter(
        flatten(list_transform(annotations, lambda a: list_transform(a.result, lambda r: r.value))),
        lambda value: value IS NOT NULL) AS spans
    FROM annotation_tasks
)
SELECT source, text, (place - 1)::INTEGER AS span_index, spans[place].start AS span_start,
    spans[place]."end" AS span_end, spans[place].labels[1] AS label
FROM (SELECT *, unnest(if(len(spans) > 0, range(1, len(spans) + 1), [0])) AS place FROM tasks)
"""
