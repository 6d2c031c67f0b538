"""Independent DuckDB SQL reference queries for ``streams``, run against views named after the input tables."""

from docketry.queries.datasets_sql import LABEL_TOTALS, TASK_SPANS

TASK_LABEL_STATISTICS = f"""
SELECT label, {LABEL_TOTALS}
FROM (SELECT row_id, label, count(*) AS n FROM ({TASK_SPANS}) GROUP BY ALL)
GROUP BY label
"""
