"""Helpers for annotated spans: ``struct<start, end, labels>`` with offsets in code points.

Annotations are dirty, so any array, element or field may be null. A span's label is the first element of ``labels``.
"""

from collections.abc import Iterable, Mapping

from docketry.functions.sql import let, string_array, string_map


def get_label(span: str) -> str:
    """Return a span's label, or null if it has none."""
    return f"get({span}.labels, 0)"


def get_labels(spans: str) -> str:
    """Return the label of each span as ``array<string>``."""
    return f"transform({spans}, span -> {get_label('span')})"


def span_count(spans: str) -> str:
    """Return the number of spans, or 0 for a null array."""
    return f"coalesce(array_size({spans}), 0)"


def is_within_text(span: str, text_length: str) -> str:
    """Check whether a span is non-empty and within the text bounds; null if an offset is null."""
    return f"(0 <= {span}.start AND {span}.start < {span}.end AND {span}.end <= {text_length})"


def slice_text(text: str, start: str, end: str) -> str:
    """Return the substring between two valid offsets."""
    return f"substring({text}, {start} + 1, {end} - {start})"


def covered_text(text: str, span: str) -> str:
    """Return the text covered by a span, or null if the span is empty or out of bounds."""
    span_text = slice_text(text, f"{span}.start", f"{span}.end")
    return f"if({is_within_text(span, f'length({text})')}, {span_text}, NULL)"


def rename_label(label: str, renames: str) -> str:
    """Rename a label with a single lookup in a ``map<string, string>``. Unmapped labels are unchanged."""
    return f"coalesce({renames}[{label}], {label})"


def rename_each(labels: str, renames: Mapping[str, str]) -> str:
    """Apply ``rename_label`` to each element of a label array."""
    return f"transform({labels}, label -> {rename_label('label', string_map(renames))})"


def rename_labels(spans: str, renames: Mapping[str, str]) -> str:
    """Rename span labels by exact match. Renames are not transitive: given A to B and B to C, A becomes B."""
    if not renames:
        return spans
    labels = rename_each("span.labels", renames)
    return f"transform({spans}, span -> named_struct('start', span.start, 'end', span.end, 'labels', {labels}))"


def filter_by_labels(spans: str, labels: Iterable[str]) -> str:
    """Keep the spans whose label is in ``labels``, preserving order."""
    return f"filter({spans}, span -> array_contains({string_array(labels)}, {get_label('span')}))"


def has_label(span_labels: str, labels: Iterable[str]) -> str:
    """Check whether a ``get_labels`` array contains any of ``labels``; never null."""
    return f"coalesce(arrays_overlap({span_labels}, {string_array(labels)}), false)"


def label_counts(span_labels: str) -> str:
    """Count labels in a ``get_labels`` array as ``array<struct<label, instances>>``, unlabeled spans under null."""
    return let(
        labels=span_labels,
        result="""transform(
            array_distinct(labels),
            label -> named_struct('label', label, 'instances', size(filter(labels, other -> other <=> label))))""",
    )


def mark(start: str, end: str, label: str) -> str:
    """Build a ``start:end:label`` span key, or null if any component is null.

    The key is a string because Spark's array set functions hash strings but not structs.
    """
    return f"concat({start}, ':', {end}, ':', {label})"


def distinct_span_keys(spans: str) -> str:
    """Return the distinct keys (see ``mark``) of the spans that have both offsets and a label; never null."""
    span_keys = f"transform({spans}, span -> {mark('span.start', 'span.end', get_label('span'))})"
    return f"coalesce(array_distinct(array_compact({span_keys})), array())"


def labels_from_span_keys(span_keys: str) -> str:
    """Extract the label from each span key."""
    return f"transform({span_keys}, mark -> split(mark, ':', 3)[2])"
