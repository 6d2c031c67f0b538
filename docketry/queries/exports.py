"""Queries for reading and normalising annotation exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.span_cells import parse_cell_objects
from docketry.functions.spans import covered_text, get_label, span_count
from docketry.operators import documents
from docketry.plans.file_intake import documents_of, take_in
from docketry.plans.settings import preview_renames
from docketry.sources import csv_exports, drop_folder, task_exports
from docketry.sources.archive import check_archive, unpack_files, with_archived_names
from docketry.sources.export_formats import OFFSET_CSV, SPAN_CSV, TASK_JSON, TASK_LINES
from docketry.sources.folder import Folder
from docketry.sources.listing import list_files
from docketry.sources.tables import read_spread, read_table


def load_exported_documents(
    spark: SparkSession,
    data_dir: str,
    read: Callable[[SparkSession, str, str], DataFrame] = read_spread,
) -> list[DataFrame]:
    """Load the span CSV and task export tables as one document DataFrame each."""
    return [
        documents.from_span_rows(read(spark, data_dir, "span_rows")),
        documents.from_tasks(read(spark, data_dir, "annotation_tasks")),
    ]


def unpack_drop_folder(spark: SparkSession, data_dir: str) -> Folder:
    """Unpack the files archived in the ``export_files`` table into a drop folder in shared storage."""
    folder = Folder.scratch(spark, "exports")
    unpack_files(read_spread(spark, data_dir, "export_files"), folder)
    return folder


def _read_records_by_kind(
    spark: SparkSession, data_dir: str, kind: str, ending: str
) -> DataFrame:
    files_df = with_archived_names(
        list_files(unpack_drop_folder(spark, data_dir))
    ).where(f"endswith(file_name, '{ending}')")
    return drop_folder.records(
        take_in(files_df, Folder.scratch(spark, "intake"), [kind]), kind
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's format and record count, or the reason it is invalid."""
    return check_archive(read_spread(spark, data_dir, "export_files"))


def read_span_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all span CSV files in the drop folder, regardless of column layout."""
    span_rows_df = csv_exports.span_rows(
        _read_records_by_kind(spark, data_dir, SPAN_CSV, ".csv")
    )
    return span_rows_df.selectExpr(
        "*", f"{parse_cell_objects('label')} AS objects"
    ).selectExpr(
        "file_name",
        "source",
        "text",
        "label AS label_cell",
        f"{span_count('objects')} AS span_count",
        "objects IS NULL AS parse_error",
    )


def read_task_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all annotators' spans for every task in the drop folder's JSON files."""
    tasks_df = task_exports.task_rows(
        _read_records_by_kind(spark, data_dir, TASK_JSON, ".json")
    )
    return documents.explode_spans(
        documents.from_tasks(tasks_df), ["file_name", "source", "text"], keep_empty=True
    )


def task_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annotation tasks as JSON Lines, which Spark can read in parallel, and read the spans back."""
    export_folder = Folder.scratch(spark, "task-lines")
    scratch = Folder.scratch(spark, "intake")
    task_exports.write_task_lines(
        read_spread(spark, data_dir, "annotation_tasks"), export_folder / "tasks.jsonl"
    )
    documents_df = documents_of(
        drop_folder.scan_files(
            list_files(export_folder), [TASK_LINES], scratch=scratch
        ),
        TASK_LINES,
    )
    return documents.explode_spans(documents_df, ["source", "text"], keep_empty=True)


def read_offset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drop folder's offset CSV files as single-span documents."""
    offset_rows_df = csv_exports.offset_rows(
        _read_records_by_kind(spark, data_dir, OFFSET_CSV, ".csv")
    )
    return documents.explode_spans(
        documents.from_offset_rows(offset_rows_df), ["file_name", "text"]
    ).drop("span_index")


def parse_span_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span count and parse error flag for each raw span cell."""
    parsed_df = documents.from_span_rows(read_spread(spark, data_dir, "span_rows"))
    return parsed_df.selectExpr("row_id", "size(spans) AS span_count", "parse_error")


def normalize_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per span in the CSV exports, with its offsets, label and covered text."""
    parsed_df = documents.from_span_rows(read_spread(spark, data_dir, "span_rows"))
    return parsed_df.selectExpr(
        "row_id",
        f"""inline(transform(spans, (span, place) -> named_struct(
            'span_index', place, 'span_start', span.start, 'span_end', span.end,
            'label', {get_label("span")}, 'covered_text', {covered_text("text", "span")})))""",
    )


def remap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the label mapping of each requested dataset, with span counts per label."""
    documents_df = documents.union_documents(load_exported_documents(spark, data_dir))
    return preview_renames(
        read_table(spark, data_dir, "dataset_settings"), documents_df
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the documents from all three annotation formats, each with a unique key."""
    offset_documents_df = documents.from_offset_rows(
        read_table(spark, data_dir, "offset_rows")
    )
    return documents.union_documents(
        [*load_exported_documents(spark, data_dir), offset_documents_df]
    ).selectExpr(
        "origin",
        "row_id",
        "doc_id AS doc_key",
        "file_name",
        "source",
        "text",
        "size(spans) AS span_count",
    )
