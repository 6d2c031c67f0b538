"""Parse span lists serialized in CSV cells.

A cell holds JSON or Python literal syntax, which adds single-quoted strings, ``\\'`` and ``\\xNN`` escapes, ``True``
and ``False``, and several null markers. It is normalized for Spark's JSON parser and never evaluated as code.
"""

from docketry.functions.characters import strip_spaces
from docketry.functions.json_values import (
    variant_to_string,
    variant_to_int,
    parse_variant_list,
)
from docketry.functions.sql import let, literal, string_array

# Unquoted tokens that represent a missing value.
NULL_MARKERS = ("None", "null", "nan", "NaN", "<NA>")

SPAN_FIELDS = ("start", "end", "labels")

_STRING_LITERAL_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_SINGLE_STRING_PATTERN = rf"(?s)\A(?:{_STRING_LITERAL_PATTERN})\z"
_HEX_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x"
# No span field is a boolean, so True and False can safely be replaced with null along with the null markers.
_BARE_WORD_PATTERN = "|".join((*NULL_MARKERS, "True", "False"))
_NEXT_BARE_WORD_PATTERN = rf"""(?s)\G((?:{_STRING_LITERAL_PATTERN}|[^"'A-Za-z<]++|(?!{_BARE_WORD_PATTERN})[A-Za-z<])*+)(?:{_BARE_WORD_PATTERN})"""


def _convert_hex_escapes(text: str) -> str:
    converted = (
        f"regexp_replace({text}, {literal(_HEX_ESCAPE_PATTERN)}, {literal(r'$1\\u00')})"
    )
    return f"if(contains({text}, {literal(r'\x')}), {converted}, {text})"


def _unquote_cell(cell: str) -> str:
    """Unquote a cell that was double-encoded as a string literal. Other cells are returned unchanged."""
    content = f"get(from_json(concat('[', {_convert_hex_escapes(cell)}, ']'), 'array<string>'), 0)"
    return f"if({cell} RLIKE {literal(_SINGLE_STRING_PATTERN)}, coalesce({strip_spaces(content)}, {cell}), {cell})"


def span_from_json(raw_span: str) -> str:
    """Build a span from a struct of variant ``SPAN_FIELDS``. Values of the wrong type become null."""
    return f"""named_struct(
        'start', {variant_to_int(f"{raw_span}.start")},
        'end', {variant_to_int(f"{raw_span}.end")},
        'labels', transform(try_cast({raw_span}.labels AS array<variant>), label -> {variant_to_string("label")}))"""


def parse_cell_objects(cell: str) -> str:
    """Parse a cell into an array of structs of variant ``SPAN_FIELDS``.

    A cell that is null, blank or just a null marker yields an empty array. Anything else that is not a list of
    objects yields null.
    """
    normalized_json = f"regexp_replace({_convert_hex_escapes('content')}, {literal(_NEXT_BARE_WORD_PATTERN)}, '$1null')"
    is_missing = f"content IS NULL OR array_contains({string_array(('', *NULL_MARKERS))}, content)"
    return let(
        stripped=strip_spaces(cell),
        content=_unquote_cell("stripped"),
        result=parse_variant_list(
            f"if({is_missing}, '[]', {normalized_json})",
            SPAN_FIELDS,
            single_quotes=True,
        ),
    )


def parse_cell(cell: str) -> str:
    """Parse a cell into an array of spans, or null if it is malformed."""
    return (
        f"transform({parse_cell_objects(cell)}, fields -> {span_from_json('fields')})"
    )
