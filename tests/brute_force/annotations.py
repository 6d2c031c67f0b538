"""Reference span and export file parsing, tokenization and alignment. A span is a (start, end, label) tuple."""

import csv
import io
import json
import re
from itertools import groupby
from typing import NamedTuple

CORE_LABELS = ("CONFINEMENT", "CONFINEMENT_DURATION", "PROBATION", "PROBATION_DURATION")
PYTHON_TO_JSON_LITERALS = {
    "None": "null",
    "nan": "null",
    "NaN": "null",
    "<NA>": "null",
    "True": "true",
    "False": "false",
}
LITERAL_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|<NA>|[A-Za-z]+""", re.DOTALL
)
ESCAPES = {r"\'": "'", r"\x": r"\u00", '"': r"\""}


class Token(NamedTuple):
    start: int
    end: int
    text: str


class Entity(NamedTuple):
    start: int
    end: int
    token_start: int
    token_end: int
    label: str
    span_index: int


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def parse_python_literal(text):
    def to_json_token(match):
        token = match.group()
        if token[0] in "'\"":
            return (
                '"'
                + re.sub(
                    r'\\.|"',
                    lambda escape: ESCAPES.get(escape.group(), escape.group()),
                    token[1:-1],
                )
                + '"'
            )
        return PYTHON_TO_JSON_LITERALS.get(token, token)

    return parse_strict_json(
        LITERAL_TOKEN_PATTERN.sub(to_json_token, text.strip()) or "null"
    )


def is_object_list(value):
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def to_int32(value):
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return (
        int(value)
        if is_number and -(2**31) <= value < 2**31 and value == int(value)
        else None
    )


def parse_span(fields):
    fields = fields or {}
    labels = fields.get("labels")
    label = (
        labels[0]
        if isinstance(labels, list) and labels and isinstance(labels[0], str)
        else None
    )
    return to_int32(fields.get("start")), to_int32(fields.get("end")), label


def parse_cell_spans(cell):
    """Parse the spans in a CSV cell, or return None if the cell is malformed."""
    try:
        value = parse_python_literal(cell or "")
        value = parse_python_literal(value) if isinstance(value, str) else value
    except ValueError:
        return None
    if value is None:
        return []
    return [parse_span(fields) for fields in value] if is_object_list(value) else None


def extract_task_spans(task):
    annotations = filter(None, task.get("annotations") or [])
    results = [
        entry for annotation in annotations for entry in annotation.get("result") or []
    ]
    return [
        parse_span(entry["value"])
        for entry in results
        if entry and entry.get("value") is not None
    ]


def extract_document_spans(document):
    return [parse_span(fields) for fields in document["spans"] or []]


def parse_export_file(file):
    """Return a file's kind and its records. The records are None if the file is ignored or invalid."""
    name, content = file["file_name"], file["content"]
    if not name.endswith((".csv", ".json")):
        return "ignored", None
    if not (content or "").strip():
        return "empty", None
    content = content.removeprefix("\ufeff")
    if name.endswith(".json"):
        try:
            tasks = parse_strict_json(content)
        except ValueError:
            tasks = None
        return ("task_json", tasks) if is_object_list(tasks) else ("malformed", None)
    header, *rows = [
        row for row in csv.reader(io.StringIO(content, newline="")) if row
    ] or [[]]
    records = [
        {column: value or None for column, value in zip(header, row, strict=False)}
        for row in rows
    ]
    if {"Source", "Text", "label"} <= set(header):
        return "span_csv", records
    if {"Text", "Begin Offset", "End Offset"} <= set(header):
        return "offset_csv", records
    return "missing_columns", None


def tokens(text):
    def get_group_key(item):
        index, character = item
        return (
            "letter"
            if character.isalpha()
            else "digit" if character in "0123456789" else index
        )

    runs = (list(items) for _, items in groupby(enumerate(text or ""), get_group_key))
    bounds = (
        (items[0][0], items[-1][0] + 1)
        for items in runs
        if items[0][1] not in " \t\r\n"
    )
    return [Token(start, end, text[start:end]) for start, end in bounds]


def is_valid_span(text, start, end):
    return None not in (text, start, end) and 0 <= start < end <= len(text)


def aligned(text, spans):
    doc_tokens, entities = tokens(text), []
    for index, (start, end, label) in enumerate(spans):
        if label is not None and is_valid_span(text, start, end):
            if overlapping := [
                i
                for i, token in enumerate(doc_tokens)
                if token.start < end and token.end > start
            ]:
                first, last = overlapping[0], overlapping[-1]
                entities.append(
                    Entity(
                        doc_tokens[first].start,
                        doc_tokens[last].end,
                        first,
                        last + 1,
                        label,
                        index,
                    )
                )
    return entities


def resolve_overlapping_spans(text, spans):
    selected, used_indices = [], set()
    for entity in sorted(
        aligned(text, spans),
        key=lambda e: (e.token_start - e.token_end, e.start, e.span_index),
    ):
        if used_indices.isdisjoint(
            token_range := range(entity.token_start, entity.token_end)
        ):
            selected.append(entity)
            used_indices.update(token_range)
    return sorted(selected)


def shape(token):
    def to_shape_char(character):
        if character.isalpha():
            return "X" if character.isupper() else "x"
        return "d" if character in "0123456789" else character

    return "".join("".join(run)[:4] for _, run in groupby(map(to_shape_char, token)))


def attributes(token):
    return {
        "norm": token.lower(),
        "prefix": token[0],
        "suffix": token[-3:],
        "shape": shape(token),
    }


def decoded(doc_tokens, tags):
    """Decode one BIO tag per token into spans."""
    spans, current_label = [], None
    for token, tag in zip(doc_tokens, tags, strict=True):
        label = tag[2:] if tag and tag[:2] in ("B-", "I-") and tag[2:] else None
        if label and tag[0] == "I" and label == current_label:
            spans[-1] = (spans[-1][0], token.end, label)
        elif label:
            spans.append((token.start, token.end, label))
        current_label = label
    return spans
