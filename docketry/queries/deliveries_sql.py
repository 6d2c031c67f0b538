"""Independent DuckDB SQL reference queries for ``deliveries``, run against views named after the input tables."""

from docketry.queries.datasets_sql import COUNTED_TASKS

LATEST_TASKS = f"""
SELECT task_id, row_id, file_name, data.source AS source, data.data AS text, span_count
FROM ({COUNTED_TASKS})
WHERE task_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
"""
