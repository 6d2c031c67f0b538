"""Parsers for span and offset CSV exports."""

import csv
import re
import sys
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from docketry.functions.sql import identifier, literal

# Required columns for each format, as named in the CSV header.
SPAN_COLUMNS = ("Source", "Text", "label")
OFFSET_COLUMNS = ("Text", "Begin Offset", "End Offset")

_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")
# A lone surrogate, which cannot occur in decoded text.
_CR_PLACEHOLDER = "\ud800"


def parse_csv_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Yield the non-empty CSV records. Only LF or CRLF ends a record, so bare CRs are masked during parsing."""
    csv.field_size_limit(sys.maxsize)
    for record in csv.reader(
        _BARE_CR_PATTERN.sub(_CR_PLACEHOLDER, line) for line in lines
    ):
        if record:
            yield [field.replace(_CR_PLACEHOLDER, "\r") for field in record]


def span_rows(records_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select ``row_id``, ``file_name``, ``source``, ``text``, the raw ``label`` and extra columns from span records."""
    column_names = ("source", "text", "label", *extra_columns)
    field_exprs = [
        f"fields[{i}] AS {identifier(name)}" for i, name in enumerate(column_names)
    ]
    return records_df.selectExpr("row_id", "file_name", *field_exprs)


def offset_rows(records_df: DataFrame) -> DataFrame:
    """Select ``row_id``, ``file_name``, ``text`` and the offsets. An offset that is not a 32-bit integer is null."""
    offset_exprs = [
        f"try_cast(get(regexp_extract_all(fields[{i}], {literal(_INTEGER_PATTERN)}, 1), 0) AS int) AS {column}"
        for i, column in enumerate(("begin_offset", "end_offset"), start=1)
    ]
    return records_df.selectExpr(
        "row_id", "file_name", "fields[0] AS text", *offset_exprs
    )
