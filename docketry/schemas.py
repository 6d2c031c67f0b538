"""Explicit schemas. The library never infers a schema from data."""

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)
VALID_SPLIT_CONDITION = f"split IN ('{TRAIN}', '{TEST}')"

SPANS_TYPE = "array<struct<start: int, end: int, labels: array<string>>>"

_RENAMES_TYPE = "array<struct<old_label: string, new_label: string>>"

# Input table schemas. Unused nested fields are omitted because Spark cannot prune them through lambdas.
TABLE_SCHEMAS = {
    "sentence_texts": (
        "row_id bigint, sentence_id string, source string, text string, "
        "filed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "span_rows": "row_id bigint, file_name string, source string, text string, label string",
    "annotation_tasks": (
        "row_id bigint, file_name string, task_id bigint, updated_at timestamp_ntz, "
        "data struct<source: string, data: string>, "
        "annotations array<struct<completed_by: string, "
        "result: array<struct<value: struct<start: int, end: int, labels: array<string>>>>>>"
    ),
    "offset_rows": "row_id bigint, file_name string, text string, begin_offset int, end_offset int",
    "export_files": "file_name string, content string",
    "dataset_docs": f"doc_id bigint, split string, source string, text string, spans {SPANS_TYPE}",
    "predicted_spans": "doc_id bigint, experiment string, step int, span_start int, span_end int, label string",
    "predicted_tags": "doc_id bigint, experiment string, tags array<string>",
    "tagger_model": "file_name string, content binary",
    "word_vectors": "word string, vector array<float>",
    "dataset_settings": (
        "dataset_name string, train_proportion double, stratify_column string, label_list array<string>, "
        f"csv_map_labels {_RENAMES_TYPE}, json_map_labels {_RENAMES_TYPE}"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
}
