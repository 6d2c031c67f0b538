"""Convert annotation exports to a common document schema.

Each annotation format has a function that maps export rows to documents with ``doc_id``, ``origin``, ``row_id``,
``file_name``, ``source``, ``text``, ``spans`` (never null) and ``parse_error``. To support a new format, add another
such function. All transformations are row-level and support streaming.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import spans as span_functions
from docketry.functions.span_cells import parse_cell
from docketry.functions.sql import identifier, literal
from docketry.labels import OFFSET_LABEL

CSV = "csv"
JSON = "json"
OFFSET = "offset"


def _documents(
    rows: DataFrame,
    origin: str,
    source_expr: str,
    text_expr: str,
    spans_expr: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Project export rows onto the document schema. A null ``spans_expr`` result is flagged as a parse error.

    ``doc_id`` is derived from a document's provenance rather than its content, so duplicates get distinct IDs and the
    ID is stable across row reordering and task retries.
    """
    return rows.selectExpr(
        "row_id",
        "file_name",
        f"{source_expr} AS source",
        f"{text_expr} AS text",
        *map(identifier, extra_columns),
        f"{spans_expr} AS _parsed",
    ).selectExpr(
        f"concat_ws(':', '{origin}', file_name, string(row_id)) AS doc_id",
        f"'{origin}' AS origin",
        "* EXCEPT (_parsed)",
        "coalesce(_parsed, array()) AS spans",
        "_parsed IS NULL AS parse_error",
    )


def task_spans_sql(annotations: str) -> str:
    """Return SQL for the spans in all annotators' results, in order, keeping only the first label of each.

    Relations have no ``value`` and are skipped.
    """
    results_expr = (
        f"flatten(filter({annotations}.result, result -> result IS NOT NULL))"
    )
    span_expr = "named_struct('start', value.start, 'end', value.end, 'labels', slice(value.labels, 1, 1))"
    return f"coalesce(transform(filter({results_expr}.value, value -> value IS NOT NULL), value -> {span_expr}), array())"


def from_span_rows(rows: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build documents from span CSV records. A malformed ``label`` cell yields no spans and sets ``parse_error``."""
    return _documents(rows, CSV, "source", "text", parse_cell("label"), extra_columns)


def from_tasks(tasks: DataFrame) -> DataFrame:
    """Build documents from annotation tasks, combining the spans of all annotators."""
    return _documents(
        tasks, JSON, "data.source", "data.data", task_spans_sql("annotations")
    )


def from_offset_rows(rows: DataFrame, label: str = OFFSET_LABEL) -> DataFrame:
    """Build one single-span document per offset record. Records with the same text are not merged."""
    spans_expr = f"array(named_struct('start', begin_offset, 'end', end_offset, 'labels', array({literal(label)})))"
    return _documents(rows, OFFSET, "string(NULL)", "text", spans_expr)


def union_documents(exports: Sequence[DataFrame]) -> DataFrame:
    """Union the documents of one or more exports of any format by column name, without deduplicating."""
    if not exports:
        raise ValueError("At least one export is needed.")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), exports
    )


def _rename_by_origin_sql(
    column: str,
    rename_fn: Callable[..., str],
    renames_by_origin: Mapping[str, Mapping[str, str]],
) -> str:
    cases = [
        f"WHEN {literal(origin)} THEN {rename_fn(column, renames)}"
        for origin, renames in renames_by_origin.items()
        if renames
    ]
    return f"CASE origin {' '.join(cases)} ELSE {column} END" if cases else column


def rename_spans_sql(renames_by_origin: Mapping[str, Mapping[str, str]]) -> str:
    """Return SQL that renames the labels in ``spans`` in one pass, using the mapping for the document's ``origin``."""
    return _rename_by_origin_sql(
        "spans", span_functions.rename_labels, renames_by_origin
    )


def with_span_labels(documents: DataFrame) -> DataFrame:
    """Add ``_labels``, the label of each span. A flat array is much cheaper to search, count and store than spans."""
    return documents.selectExpr("*", f"{span_functions.get_labels('spans')} AS _labels")


def rename_span_labels_sql(renames_by_origin: Mapping[str, Mapping[str, str]]) -> str:
    """Return SQL like ``rename_spans_sql``, but for the ``_labels`` column added by ``with_span_labels``."""
    return _rename_by_origin_sql(
        "_labels", span_functions.rename_each, renames_by_origin
    )


def rename_labels(
    documents: DataFrame, renames_by_origin: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Rename labels in one pass, with a separate mapping for each ``origin``."""
    return documents.withColumn("spans", F.expr(rename_spans_sql(renames_by_origin)))


def filter_spans_by_label(documents: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Keep the spans that have one of ``labels``. Documents left with no spans are retained."""
    return documents.withColumn(
        "spans", F.expr(span_functions.filter_by_labels("spans", labels))
    )


def get_presence_columns(labels: Iterable[str]) -> dict[str, str]:
    """Map each label to the name of its flag column.

    Column names are case-insensitive, so labels that differ only by case are disambiguated with a numeric suffix.
    """
    columns, name_counts = {}, Counter()
    for label in dict.fromkeys(labels):
        name = f"{label.lower()}_present"
        name_counts[name] += 1
        columns[label] = (
            name if name_counts[name] == 1 else f"{name}_{name_counts[name]}"
        )
    return columns


def with_label_presence(documents: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Add a ``<label>_present`` flag for each label."""
    flag_exprs = [
        f"{span_functions.has_label(span_functions.get_labels('spans'), [label])} AS {identifier(column)}"
        for label, column in get_presence_columns(labels).items()
    ]
    return documents.selectExpr("*", *flag_exprs)


def explode_spans(
    documents: DataFrame, keep_columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return one row per span with ``keep_columns``, ``span_index``, ``span_start``, ``span_end`` and ``label``.

    With ``keep_empty``, a document without spans produces one row with index -1.
    """
    keep_exprs = list(map(identifier, keep_columns))
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    # Explode an expression, not the bare column, so that Spark does not recompute the spans in an inferred size filter.
    return documents.selectExpr(
        *keep_exprs, f"{explode_fn}(transform(spans, span -> span)) AS (place, span)"
    ).selectExpr(
        *keep_exprs,
        "coalesce(place, -1) AS span_index",
        "span.start AS span_start",
        "span.end AS span_end",
        f"{span_functions.get_label('span')} AS label",
    )
