"""Queries for creating, splitting and profiling datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.sql import string_array
from docketry.labels import CORE_LABELS, KNOWN_LABELS
from docketry.operators import documents, profile, splitting
from docketry.plans import datasets
from docketry.plans.file_intake import create_dataset_from_folder
from docketry.plans.manifest import read_manifest_statistics
from docketry.plans.settings import BY_LABEL, DatasetSettings
from docketry.plans.workspace import Dataset, Workspace
from docketry.queries.exports import load_exported_documents, unpack_drop_folder
from docketry.schemas import VALID_SPLIT_CONDITION, TRAIN
from docketry.session import run_concurrently
from docketry.sources.archive import ARCHIVED_NAME, with_archived_names
from docketry.sources.listing import list_files
from docketry.sources.tables import read_spread, read_table

_CORE_FLAG_COLUMNS = tuple(documents.get_presence_columns(CORE_LABELS).values())


def _create_dataset_from_exports(
    spark: SparkSession, data_dir: str, settings: DatasetSettings
) -> Dataset:
    dataset = Workspace.scratch(spark).dataset("core_terms")
    datasets.create_dataset(dataset, load_exported_documents(spark, data_dir), settings)
    return dataset


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV and JSON exports, remap legacy labels and keep only core labels; return one row per span."""
    merged_df = datasets.build_dataset(
        load_exported_documents(spark, data_dir)
    ).documents()
    with_length_df = merged_df.selectExpr("*", "length(text) AS text_length")
    spans_df = documents.explode_spans(
        with_length_df,
        ["origin", "row_id", "source", "text_length", "spans_before"],
        True,
    )
    return spans_df.selectExpr(
        "origin", "row_id", "span_index", "* EXCEPT (origin, row_id, span_index)"
    )


def create_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exports as a dataset with a 90/10 split stratified by court, and read it back."""
    stored_df = _create_dataset_from_exports(
        spark, data_dir, DatasetSettings()
    ).documents()
    return stored_df.selectExpr(
        "origin", "row_id", "source", "text", "size(spans) AS span_count", "split"
    )


def create_dataset_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exports as a dataset with a 90/10 split stratified by label combination, and read it back."""
    stored_df = _create_dataset_from_exports(
        spark, data_dir, DatasetSettings(stratify_column=BY_LABEL)
    ).documents()
    return stored_df.selectExpr("origin", "row_id", *_CORE_FLAG_COLUMNS, "split")


def create_dataset_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a dataset directly from the drop folder, and count documents and spans per court."""
    dataset = Workspace.scratch(spark).dataset("core_terms")
    create_dataset_from_folder(dataset, unpack_drop_folder(spark, data_dir))
    origin_counts = [
        f"count_if(origin = '{origin}') AS {origin}_documents"
        for origin in (documents.CSV, documents.JSON)
    ]
    return profile.compute_split_sizes(
        dataset.documents(),
        ["source"],
        *origin_counts,
        "sum(size(spans)) AS kept_spans",
    )


def create_dataset_from_chosen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one dataset from the drop folder's odd-numbered files and one from the rest; return counts per file."""
    workspace = Workspace.scratch(spark)
    folder = unpack_drop_folder(spark, data_dir)
    is_odd = rf"{ARCHIVED_NAME} RLIKE '[13579][^0-9]*+\\z'"

    def create_and_summarize(name: str, file_filter: str) -> DataFrame:
        dataset = workspace.dataset(name)
        files_df = create_dataset_from_folder(
            dataset, folder, file_names=list_files(folder).where(file_filter)
        )
        agg_exprs = F.expr("count(*) AS documents"), F.expr(
            "sum(size(spans)) AS kept_spans"
        )
        counts_df = files_df.join(
            dataset.documents().groupBy("file_name").agg(*agg_exprs),
            "file_name",
            "left",
        ).fillna(0)
        size_exprs = [
            f"{dataset.manifest()[key]}L AS {key}"
            for key in ("train_size", "test_size")
        ]
        columns = ["file_name", "listed_under", "kind", "documents", "kept_spans"]
        return with_archived_names(counts_df).selectExpr(
            f"'{name}' AS dataset_name", *columns, *size_exprs
        )

    odd_df, rest_df = run_concurrently(
        spark,
        lambda: create_and_summarize("odd", is_odd),
        lambda: create_and_summarize("rest", f"NOT {is_odd}"),
    )
    return odd_df.union(rest_df)


def create_dataset_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a dataset that keeps each record's id and annotator, with a 90/10 split stratified by annotator."""
    dataset = Workspace.scratch(spark).dataset("by_annotator")
    settings = DatasetSettings(
        stratify_column="annotator", extra_columns=("id", "annotator")
    )
    create_dataset_from_folder(dataset, unpack_drop_folder(spark, data_dir), settings)
    return with_archived_names(dataset.documents()).selectExpr(
        "file_name",
        "source",
        "text",
        *settings.extra_columns,
        "size(spans) AS span_count",
        "split",
    )


def create_configured_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a dataset for every valid request in ``dataset_settings``, and report the outcome of each request."""
    requests_df = read_table(spark, data_dir, "dataset_settings")
    return datasets.create_requested_datasets(
        Workspace.scratch(spark), load_exported_documents(spark, data_dir), requests_df
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the default dataset and read the statistics back from its manifest."""
    return read_manifest_statistics(
        _create_dataset_from_exports(
            spark, data_dir, DatasetSettings()
        ).versions.latest()
    )


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the default dataset, returning the file count and split sizes per export format."""
    documents_df = documents.union_documents(
        load_exported_documents(spark, data_dir, read_table)
    )
    split_df = splitting.stratified_split(documents_df, ["source"])
    return profile.compute_split_sizes(
        split_df, ["origin"], "count(DISTINCT file_name) AS files"
    )


def split_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the existing dataset as span CSV files, and read the spans back."""
    dataset = Workspace.scratch(spark).dataset("existing")
    dataset.store_csv(read_spread(spark, data_dir, "dataset_docs"))
    spans_df = documents.explode_spans(
        dataset.csv_documents(), ["doc_id", "split", "source", "text"], keep_empty=True
    )
    return spans_df.selectExpr("doc_id", "span_index", "* EXCEPT (doc_id, span_index)")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an exact 90/10 split to a generic document table, stratified by source and language."""
    documents_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "source", "lang"
    )
    return splitting.stratified_split(documents_df, ["source", "lang"])


def multilabel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split the existing dataset, stratified by core label combination, keeping the previous split as a column."""
    documents_df = read_table(spark, data_dir, "dataset_docs").withColumnRenamed(
        "split", "previous_split"
    )
    flagged_df = documents.with_label_presence(documents_df, CORE_LABELS).selectExpr(
        "doc_id", *_CORE_FLAG_COLUMNS, "previous_split"
    )
    return splitting.stratified_split(flagged_df, _CORE_FLAG_COLUMNS)


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the CSV export so that existing rows keep their assignment as new rows are added."""
    span_rows_df = read_table(spark, data_dir, "span_rows").selectExpr(
        "row_id", "source"
    )
    return splitting.stable_split(span_rows_df, id_columns=["row_id"])


def holdout_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents not used for training: the test split and any unassigned documents."""
    documents_df = read_table(spark, data_dir, "dataset_docs").selectExpr(
        "doc_id", "source", "split"
    )
    return documents_df.where(f"split IS DISTINCT FROM '{TRAIN}'")


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the existing dataset's spans to the core labels; documents left without spans keep one row."""
    filtered_df = documents.filter_spans_by_label(
        read_table(spark, data_dir, "dataset_docs"), CORE_LABELS
    )
    return documents.explode_spans(filtered_df, ["doc_id"], keep_empty=True)


def label_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the ten known labels appear in each document of the existing dataset."""
    documents_df = read_table(spark, data_dir, "dataset_docs").selectExpr(
        "doc_id", "spans"
    )
    return documents.with_label_presence(documents_df, KNOWN_LABELS).drop("spans")


def span_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum, mean and exact median number of spans per task for each court."""
    return profile.summarize_span_counts_by_source(
        documents.from_tasks(read_table(spark, data_dir, "annotation_tasks"))
    )


def label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each label in the existing dataset, flagging whether it is a known label."""
    statistics_df = profile.label_statistics(
        read_table(spark, data_dir, "dataset_docs")
    )
    return statistics_df.selectExpr(
        "*", f"array_contains({string_array(KNOWN_LABELS)}, label) IS TRUE AS is_known"
    )


def split_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each court's document counts and shares in the train and test splits."""
    return profile.count_sources_by_split(read_table(spark, data_dir, "dataset_docs"))


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label's spans and documents in train and test, to check that the split is balanced."""
    return profile.count_labels_by_split(read_table(spark, data_dir, "dataset_docs"))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label statistics per split and court, to find courts whose labels appear in only one split."""
    assigned_df = read_table(spark, data_dir, "dataset_docs").where(
        VALID_SPLIT_CONDITION
    )
    return profile.label_statistics(assigned_df, by=["split", "source"])
