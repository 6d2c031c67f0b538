"""Pairwise inter-annotator agreement on shared tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.spans import labels_from_span_keys, distinct_span_keys
from docketry.operators.documents import task_spans_sql
from docketry.operators.revisions import get_latest_per_key

_ANNOTATOR_PAIR_COLUMNS = ("annotator_a", "annotator_b")
_MARK_COMPARISON_EXPRS = {
    "marked_by_both": "array_intersect(a.marks, b.marks)",
    "only_a": "array_except(a.marks, b.marks)",
    "only_b": "array_except(b.marks, a.marks)",
}


def _annotator_marks_sql(annotations: str) -> str:
    """Return SQL for a task's annotators, sorted by ``name``.

    Each annotator's ``marks`` holds the distinct, complete spans from all of their annotations.
    """
    span_keys_expr = distinct_span_keys(
        task_spans_sql(f"filter({annotations}, pass -> pass.completed_by = name)")
    )
    names_expr = f"sort_array(array_distinct(filter({annotations}.completed_by, name -> name IS NOT NULL)))"
    return f"transform({names_expr}, name -> named_struct('name', name, 'marks', {span_keys_expr}))"


def compute_annotator_agreement(tasks: DataFrame) -> DataFrame:
    """Compute span agreement on shared tasks per annotator pair and label. Rows with a null label hold the totals.

    Only the latest export of each task is used. ``agreement`` is the F1 score of one annotator's spans against the
    other's, or 0 if neither has any. Spans are compared within each task's row, so only the counts per pair and label
    are shuffled.
    """
    exports_df = tasks.where("task_id IS NOT NULL").selectExpr(
        "task_id", "updated_at", "row_id", "annotations"
    )
    latest_df = get_latest_per_key(exports_df, "task_id", ["updated_at", "row_id"])
    annotators_df = latest_df.selectExpr(
        f"{_annotator_marks_sql('annotations')} AS annotators"
    )
    exploded_df = annotators_df.selectExpr(
        "annotators", "posexplode_outer(annotators) AS (place, a)"
    )
    pairs_df = exploded_df.selectExpr(
        "a", "explode(slice(annotators, place + 2, size(annotators))) AS b"
    )

    map_entries = ", ".join(
        f"'{side}', {labels_from_span_keys(expr)}"
        for side, expr in _MARK_COMPARISON_EXPRS.items()
    )
    by_side_df = pairs_df.selectExpr(
        "a.name", "b.name", f"explode(map('shared', array(NULL), {map_entries}))"
    )
    labels_df = by_side_df.toDF(*_ANNOTATOR_PAIR_COLUMNS, "side", "labels").selectExpr(
        *_ANNOTATOR_PAIR_COLUMNS, "side", "explode(labels) AS label"
    )
    counts_df = (
        labels_df.selectExpr(
            *_ANNOTATOR_PAIR_COLUMNS,
            "side",
            "explode(array_distinct(array(label, NULL))) AS label",
        )
        .groupBy(*_ANNOTATOR_PAIR_COLUMNS, "label")
        .agg(
            *(
                F.expr(f"count_if(side = '{side}') AS {side}")
                for side in ("shared", *_MARK_COMPARISON_EXPRS)
            )
        )
    )
    return counts_df.selectExpr(
        *_ANNOTATOR_PAIR_COLUMNS,
        "label",
        f"sum(shared) OVER (PARTITION BY {', '.join(_ANNOTATOR_PAIR_COLUMNS)}) AS shared_tasks",
        *_MARK_COMPARISON_EXPRS,
        "coalesce(try_divide(2 * marked_by_both, 2 * marked_by_both + only_a + only_b), 0D) AS agreement",
    )
