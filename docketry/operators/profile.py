"""Statistics on documents and their spans.

Spans are counted within each document first, so only partial aggregates per label or source are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.spans import label_counts, get_labels, span_count
from docketry.functions.sql import string_array
from docketry.schemas import VALID_SPLIT_CONDITION, SPLITS

_SPAN_COUNT_AGGS = (
    "coalesce(sum(documents), 0) AS documents",
    "max(span_count) AS max_labels_per_row",
    "try_divide(sum(span_count * documents), sum(documents)) AS avg_labels_per_row",
    "percentile(span_count, 0.5, documents) AS med_labels_per_row",
)
_LABEL_TOTAL_AGGS = (
    "sum(instances) AS spans",
    "count(*) AS rows_with_label",
    "max(instances) AS max_instances_per_row",
)
_SPLIT_SPAN_AGGS = tuple(
    f"sum(if(split = '{split}', instances, 0)) AS {split}_spans" for split in SPLITS
)
_SPLIT_SIZE_AGGS = tuple(
    f"count_if(split = '{split}') AS {split}_documents" for split in SPLITS
)


def rollup_by_source(df: DataFrame, *aggregates: str) -> DataFrame:
    """Aggregate per source and add a grand total row, even for empty input.

    ``scope`` distinguishes the grand total from the row for a null source.
    """
    per_source = df.groupBy(F.expr("'source' AS scope"), "source").agg(
        *map(F.expr, aggregates)
    )
    return per_source.union(df.selectExpr("'all'", "string(NULL)", *aggregates))


def _build_span_count_histogram(documents: DataFrame, *by: str) -> DataFrame:
    span_counts = documents.selectExpr(*by, f"{span_count('spans')} AS span_count")
    return span_counts.groupBy(*by, "span_count").agg(F.expr("count(*) AS documents"))


def summarize_span_counts(documents: DataFrame) -> DataFrame:
    """Return one row with the document count and the maximum, mean and exact median spans per document."""
    return _build_span_count_histogram(documents).selectExpr(*_SPAN_COUNT_AGGS)


def summarize_span_counts_by_source(documents: DataFrame) -> DataFrame:
    """Return the ``summarize_span_counts`` statistics per source and overall."""
    return rollup_by_source(
        _build_span_count_histogram(documents, "source"), *_SPAN_COUNT_AGGS
    )


def _aggregate_by_label(
    documents: DataFrame, by: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    exploded = documents.selectExpr("*", f"inline({label_counts(get_labels('spans'))})")
    return exploded.groupBy(*by, "label").agg(*map(F.expr, aggregates))


def label_statistics(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the span count, document count and maximum spans per document for each label, including null.

    Supports streaming DataFrames.
    """
    return _aggregate_by_label(documents, by, _LABEL_TOTAL_AGGS)


def count_labels_by_split(documents: DataFrame) -> DataFrame:
    """Count the train and test spans and documents for each label, including null."""
    return _aggregate_by_label(
        documents.where(VALID_SPLIT_CONDITION),
        [],
        [*_SPLIT_SPAN_AGGS, "sum(instances) AS total_spans", *_SPLIT_SIZE_AGGS],
    )


def profile_datasets(documents: DataFrame) -> DataFrame:
    """Compute all manifest statistics for each ``dataset_name`` in a single pass.

    Expects documents that have a ``split`` and have been through ``with_span_labels``. Each output row holds the
    label totals, spans per split and documents per split for one ``key`` of a ``topic``: a ``label``, a ``source``
    (counting ``kept_spans``), a ``stratum``, or the number of ``spans`` in a document.
    """
    span_count_expr = span_count("_labels")
    document_topics = {
        "source": "source, kept_spans",
        "stratum": "to_json(stratum), 0",
        "spans": f"string({span_count_expr}), {span_count_expr}",
    }
    topic_structs = ", ".join(
        f"CAST(({fields}) AS struct<label: string, instances: int>)"
        for fields in document_topics.values()
    )
    # Spark skips codegen for operators that contain a lambda, so count labels in a separate step before the explode.
    with_counts = documents.selectExpr("*", f"{label_counts('_labels')} AS _counts")
    explode_expr = f"posexplode(array({topic_structs}) || coalesce(_counts, array())) AS (place, fact)"
    exploded = with_counts.selectExpr("dataset_name", "split", explode_expr).selectExpr(
        "dataset_name",
        "split",
        f"least(place, {len(document_topics)}) AS topic",
        "fact.label AS key",
        "fact.instances",
    )
    aggregates = map(F.expr, _LABEL_TOTAL_AGGS + _SPLIT_SPAN_AGGS + _SPLIT_SIZE_AGGS)
    totals = exploded.groupBy("dataset_name", "topic", "key").agg(*aggregates)
    return totals.withColumn(
        "topic", F.expr(f"{string_array([*document_topics, 'label'])}[topic]")
    )


def compute_split_sizes(
    documents: DataFrame, by: Sequence[str], *extra_aggregates: str
) -> DataFrame:
    """Return any extra aggregates per group, followed by its ``train_documents`` and ``test_documents`` counts."""
    return (
        documents.where(VALID_SPLIT_CONDITION)
        .groupBy(*by)
        .agg(*map(F.expr, [*extra_aggregates, *_SPLIT_SIZE_AGGS]))
    )


def count_sources_by_split(documents: DataFrame) -> DataFrame:
    """Return each source's train and test document counts, its train proportion, and its share of each split."""
    counts = compute_split_sizes(documents, ["source"])
    totals = counts.selectExpr(
        "struct(sum(train_documents) AS train, sum(test_documents) AS test)"
    ).scalar()
    return counts.withColumn("totals", totals).selectExpr(
        "* EXCEPT (totals)",
        "train_documents / (train_documents + test_documents) AS train_share",
        *(
            f"try_divide({split}_documents, totals.{split}) AS share_of_{split}"
            for split in SPLITS
        ),
    )
