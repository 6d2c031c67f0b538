"""Expected output rows of the annotation jobs. Each job function takes a mapping of table names to lists of dicts."""

import re
from collections import Counter
from statistics import fmean, median
from typing import NamedTuple

from tests.brute_force import annotations as notes
from tests.brute_force.annotations import CORE_LABELS
from tests.brute_force.feed_results import group_by_key

DEFAULT_RENAMES = {"csv": {"INCARCERATION": "CONFINEMENT_DURATION"}, "json": {}}


class Document(NamedTuple):
    origin: str
    row_id: int
    file_name: str
    source: str
    text: str
    spans: list


def iter_exported_documents(tables):
    for row in tables["span_rows"]:
        spans = notes.parse_cell_spans(row["label"]) or []
        yield Document(
            "csv", row["row_id"], row["file_name"], row["source"], row["text"], spans
        )
    for row in tables["annotation_tasks"]:
        source, text = ((row["data"] or {}).get(field) for field in ("source", "data"))
        yield Document(
            "json",
            row["row_id"],
            row["file_name"],
            source,
            text,
            notes.extract_task_spans(row),
        )


def rename_span_labels(document, renames=DEFAULT_RENAMES):
    return [
        (start, end, renames[document.origin].get(label, label))
        for start, end, label in document.spans
    ]


def kept(document, renames=DEFAULT_RENAMES, labels=CORE_LABELS):
    return [
        span
        for span in rename_span_labels(document, renames)
        if span[2] is not None and span[2] in labels
    ]


def parse_requested_renames(config):
    entries_by_origin = {
        origin: filter(None, config[f"{origin}_map_labels"] or [])
        for origin in ("csv", "json")
    }
    return {
        origin: {
            entry["old_label"]: entry["new_label"]
            for entry in entries
            if None not in entry.values()
        }
        for origin, entries in entries_by_origin.items()
    }


def train_size(strata, proportion=0.9):
    return sum(round(proportion * size) for size in Counter(strata).values())


def posexplode_outer(items, num_fields):
    """Prefix each item with its index, or return one row of nulls with index -1 if there are no items."""
    return [(index, *item) for index, item in enumerate(items)] or [
        (-1, *[None] * num_fields)
    ]


def iter_records_of_kind(tables, target_kind):
    for file in tables["export_files"]:
        kind, records = notes.parse_export_file(file)
        if kind == target_kind:
            yield from ((file["file_name"], record) for record in records)


def iter_file_documents(tables):
    for name, record in iter_records_of_kind(tables, "span_csv"):
        spans = notes.parse_cell_spans(record.get("label")) or []
        yield Document("csv", 0, name, record.get("Source"), record.get("Text"), spans)
    for name, task in iter_records_of_kind(tables, "task_json"):
        data = task.get("data") or {}
        yield Document(
            "json",
            0,
            name,
            data.get("Source"),
            data.get("Data"),
            notes.extract_task_spans(task),
        )


def validate_export_files(tables):
    for file in tables["export_files"]:
        kind, records = notes.parse_export_file(file)
        yield file["file_name"], kind, None if records is None else len(records)


def read_span_csv(tables):
    for name, record in iter_records_of_kind(tables, "span_csv"):
        spans = notes.parse_cell_spans(record.get("label"))
        yield name, *map(record.get, ("Source", "Text", "label")), len(
            spans or []
        ), spans is None


def read_task_json(tables):
    tasks = (
        document
        for document in iter_file_documents(tables)
        if document.origin == "json"
    )
    return [
        (task.file_name, task.source, task.text, *span)
        for task in tasks
        for span in posexplode_outer(task.spans, 3)
    ]


def read_offset_csv(tables):
    def parse_offset(cell):
        return (
            notes.to_int32(float(cell))
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell or "")
            else None
        )

    for name, record in iter_records_of_kind(tables, "offset_csv"):
        offsets = (
            parse_offset(record.get(column))
            for column in ("Begin Offset", "End Offset")
        )
        yield name, record.get("Text"), *offsets, "INCARCERATION"


def parse_span_column(tables):
    parsed = (
        (row["row_id"], notes.parse_cell_spans(row["label"]))
        for row in tables["span_rows"]
    )
    return [(row_id, len(spans or []), spans is None) for row_id, spans in parsed]


def normalize_spans(tables):
    for row in tables["span_rows"]:
        for index, (start, end, label) in enumerate(
            notes.parse_cell_spans(row["label"]) or []
        ):
            span_text = (
                row["text"][start:end]
                if notes.is_valid_span(row["text"], start, end)
                else None
            )
            yield row["row_id"], index, start, end, label, span_text


def remap_labels(tables):
    label_counts = Counter(
        (doc.origin, label)
        for doc in iter_exported_documents(tables)
        for _, _, label in doc.spans
        if label is not None
    )
    for config in tables["dataset_settings"]:
        for (origin, label), count in label_counts.items():
            yield config["dataset_name"], origin, label, parse_requested_renames(
                config
            )[origin].get(label, label), count


def build_dataset(tables):
    for doc in iter_exported_documents(tables):
        length = None if doc.text is None else len(doc.text)
        for index, *span in posexplode_outer(kept(doc), 3):
            yield doc.origin, doc.row_id, index, doc.source, length, len(
                doc.spans
            ), *span


def create_dataset_from_files(tables):
    for source, documents in group_by_key(
        (document.source, document) for document in iter_file_documents(tables)
    ):
        origin_counts = Counter(document.origin for document in documents)
        num_train = round(0.9 * len(documents))
        num_spans = sum(len(kept(document)) for document in documents)
        yield source, origin_counts["csv"], origin_counts[
            "json"
        ], num_spans, num_train, len(documents) - num_train


def create_configured_datasets(tables):
    documents = list(iter_exported_documents(tables))
    for config in tables["dataset_settings"]:
        name, proportion, column = map(
            config.get, ("dataset_name", "train_proportion", "stratify_column")
        )
        if proportion is None or not 0 <= proportion <= 1:
            yield name, "bad_proportion", None, None, None, None
        elif column not in ("Source", "label"):
            yield name, "bad_stratify_column", None, None, None, None
        else:
            spans = [
                kept(doc, parse_requested_renames(config), config["label_list"] or [])
                for doc in documents
            ]
            label_sets = [
                frozenset(label for _, _, label in doc_spans) for doc_spans in spans
            ]
            strata = (
                label_sets if column == "label" else [doc.source for doc in documents]
            )
            num_train = train_size(strata, proportion)
            yield name, "created", len(set(strata)), sum(
                map(len, spans)
            ), num_train, len(documents) - num_train


def dataset_manifest(tables):
    documents = list(iter_exported_documents(tables))
    span_counts = [len(doc.spans) for doc in documents]
    num_train = train_size(doc.source for doc in documents)
    file_counts = Counter(
        origin for origin, _ in {(doc.origin, doc.file_name) for doc in documents}
    )
    summary = {
        "train_proportion": 0.9,
        "num_csvs": file_counts["csv"],
        "num_jsons": file_counts["json"],
        "train_size": num_train,
        "test_size": len(documents) - num_train,
        "max_labels_per_row": max(span_counts),
        "avg_labels_per_row": fmean(span_counts),
        "med_labels_per_row": median(span_counts),
    }
    yield from ((name, None, value) for name, value in summary.items())
    doc_label_counts = (
        item
        for doc in documents
        for item in Counter(label for _, _, label in rename_span_labels(doc)).items()
    )
    for label, counts in group_by_key(doc_label_counts):
        yield "rows_with_label", label, len(counts)
        yield "max_instances_per_row", label, max(counts)


def corpus(tables):
    """Yield each corpus document with its tokens and entities."""
    for row in tables["dataset_docs"]:
        if (
            row["split"] in ("train", "test")
            and row["text"] is not None
            and row["spans"]
        ):
            yield row, notes.tokens(row["text"]), notes.resolve_overlapping_spans(
                row["text"], notes.extract_document_spans(row)
            )


def prepare_corpus(tables):
    for row, tokens, entities in corpus(tables):
        for index, *entity in posexplode_outer((entity[:5] for entity in entities), 5):
            yield row["doc_id"], index, row["split"], len(tokens), *entity


def prepare_offset_corpus(tables):
    for row in tables["offset_rows"]:
        if (text := row["text"]) is not None:
            entities = notes.aligned(
                text, [(row["begin_offset"], row["end_offset"], "INCARCERATION")]
            )
            entity_fields = next(
                ((*e[:4], text[e.start : e.end], e.label) for e in entities), [None] * 6
            )
            yield row["row_id"], len(notes.tokens(text)), *entity_fields


def corpus_roundtrip(tables):
    for split, documents in group_by_key(
        (row["split"], rest) for row, *rest in corpus(tables)
    ):
        token_counts, entity_counts = (
            [len(items) for items in column] for column in zip(*documents, strict=True)
        )
        num_entity_tokens = sum(
            entity.token_end - entity.token_start
            for _, entities in documents
            for entity in entities
        )
        yield split, len(documents), entity_counts.count(0), sum(token_counts), sum(
            entity_counts
        ), num_entity_tokens, max(token_counts)


def trainable_documents(tables):
    for row in tables["dataset_docs"]:
        text, spans = row["text"], notes.extract_document_spans(row)
        if not spans or text is None:
            yield row["doc_id"], (
                "null_text" if spans else "no_spans"
            ), None, None, None, None
            continue
        complete = [span for span in spans if None not in span]
        num_valid = sum(
            notes.is_valid_span(text, start, end) for start, end, _ in complete
        )
        num_aligned = len(notes.aligned(text, spans))
        yield row["doc_id"], "kept", len(spans) - len(complete), len(
            complete
        ) - num_valid, num_valid - num_aligned, num_aligned


def tokenize(tables):
    rows = tables["sentence_texts"]
    return [
        (row["row_id"], index, *token)
        for row in rows
        for index, token in enumerate(notes.tokens(row["text"]))
    ]


def align_spans(tables):
    for row in tables["dataset_docs"]:
        spans = notes.extract_document_spans(row)
        for entity in notes.aligned(row["text"], spans):
            offsets_changed = entity[:2] != spans[entity.span_index][:2]
            yield row["doc_id"], entity.span_index, entity.label, *entity[
                :4
            ], offsets_changed


def resolve_overlaps(tables):
    for task in (
        document
        for document in iter_exported_documents(tables)
        if document.origin == "json"
    ):
        resolved_entities = notes.resolve_overlapping_spans(task.text, task.spans)
        for entity in notes.aligned(task.text, task.spans):
            yield task.row_id, entity.span_index, entity.label, *entity[
                2:4
            ], entity in resolved_entities


def entity_tags(tables):
    for row, tokens, entities in corpus(tables):
        tags = {
            index: f"I-{entity.label}"
            for entity in entities
            for index in range(*entity[2:4])
        }
        tags |= {entity.token_start: f"B-{entity.label}" for entity in entities}
        yield from (
            (row["doc_id"], index, token.text, tags.get(index, "O"))
            for index, token in enumerate(tokens)
        )


def decode_entity_tags(tables):
    text_by_doc_id = {row["doc_id"]: row["text"] for row in tables["dataset_docs"]}
    entities = set()
    for row in tables["predicted_tags"]:
        text = text_by_doc_id.get(row["doc_id"])
        if row["tags"] is not None and len(row["tags"]) == len(notes.tokens(text)):
            for start, end, label in notes.decoded(notes.tokens(text), row["tags"]):
                entities.add(
                    (
                        row["experiment"],
                        row["doc_id"],
                        start,
                        end,
                        label,
                        text[start:end],
                    )
                )
    return entities


def token_features(tables):
    for row in tables["dataset_docs"]:
        attrs_by_index = dict(
            enumerate(
                notes.attributes(token.text) for token in notes.tokens(row["text"])
            )
        )
        for index, attrs in attrs_by_index.items():
            norms = [
                attrs_by_index.get(index + offset, {}).get("norm")
                for offset in (-2, -1, 1, 2)
            ]
            shapes = [
                attrs_by_index.get(index + offset, {}).get("shape")
                for offset in (-1, 1)
            ]
            yield row["doc_id"], index, *attrs.values(), *norms, *shapes
