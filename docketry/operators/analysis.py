"""Extract one structured record per sentencing text. All transformations are row-level and support streaming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from docketry.functions import durations, sentence_types
from docketry.functions.sentence_types import SENTENCE_TYPES
from docketry.functions.spans import covered_text, get_label, slice_text
from docketry.functions.sql import identifier
from docketry.labels import DURATION_LABELS

# Boolean columns in the record schema, and the confidence used when a record does not specify one.
FLAG_COLUMNS = (
    "fines_fees",
    "restitution",
    "life_sentence_indicator",
    "community_service",
    "diversion",
)
DEFAULT_CONFIDENCE = "LOW"


@dataclass(frozen=True)
class Rules:
    """Configuration for rule-based text parsing.

    ``compat`` selects the legacy matching rules and case-sensitive keywords, including their known parsing errors, so
    that earlier results can be reproduced. ``keywords`` maps each keyword to its sentence type, highest priority first.
    """

    compat: bool = False
    keywords: Mapping[str, str] = field(
        default_factory=sentence_types.TYPE_KEYWORDS.copy
    )
    days_per_unit: Mapping[str, float] = field(
        default_factory=durations.DAYS_PER_UNIT.copy
    )

    def sentence_type(self, text: str) -> str:
        """Return SQL for a text's sentence type."""
        return sentence_types.sentence_type(text, self.compat, self.keywords)

    def term_days(self, text: str) -> str:
        """Return SQL for a text's term in days."""
        return durations.term_days(text, self.compat, self.days_per_unit)

    def span_days(self, text: str) -> str:
        """Return SQL for the term in days parsed from the text of a duration span."""
        return durations.span_days(text, self.compat, self.days_per_unit)


DEFAULT_RULES = Rules()
COMPAT_RULES = Rules(compat=True)


def classify(
    df: DataFrame, text_column: str = "text", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the highest-priority ``keyword``, its ``sentence_type``, and ``types_found`` (above 1 for mixed texts)."""
    keywords_expr = sentence_types.find_keywords(
        identifier(text_column), rules.compat, rules.keywords
    )
    types_expr = f"transform(_keywords, keyword -> {sentence_types.keyword_to_sentence_type('keyword', rules.keywords)})"
    return (
        df.selectExpr("*", f"{keywords_expr} AS _keywords")
        .selectExpr(
            "*",
            "get(_keywords, 0) AS keyword",
            f"get({types_expr}, 0) AS sentence_type",
            f"size(array_distinct({types_expr})) AS types_found",
        )
        .drop("_keywords")
    )


def with_type_and_term(
    df: DataFrame, text_column: str = "text", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``sentence_type`` and ``term_days``. Each is null if the rules find no match."""
    text_expr = identifier(text_column)
    return df.selectExpr(
        "*",
        f"{rules.sentence_type(text_expr)} AS sentence_type",
        f"{rules.term_days(text_expr)} AS term_days",
    )


def build_sentence_records(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Conform an analyzer's output to the standard record schema.

    ``df`` may have ``confidence``, any of the ``FLAG_COLUMNS``, and ``<type>_min_days`` and ``<type>_max_days`` for
    each sentence type. Missing columns and null values get their defaults. A range without a minimum has both bounds
    set to null. If ``df`` has ``<type>_source``, which identifies what extracted the range, it is passed through.
    """
    input_columns = set(df.columns)

    def column_or_default(column: str, default: str) -> str:
        return f"coalesce({column}, {default})" if column in input_columns else default

    range_exprs = {}
    for sentence_type in SENTENCE_TYPES:
        min_expr, max_expr = (
            column_or_default(f"{sentence_type}_{bound}_days", "bigint(NULL)")
            for bound in ("min", "max")
        )
        range_exprs[f"{sentence_type}_min_days"] = min_expr
        range_exprs[f"{sentence_type}_max_days"] = (
            f"if({min_expr} IS NULL, NULL, {max_expr})"
        )
        if (source_column := f"{sentence_type}_source") in input_columns:
            range_exprs[source_column] = (
                f"if({min_expr} IS NULL, NULL, {source_column})"
            )
    return df.selectExpr(
        *map(identifier, id_columns),
        f"{column_or_default('confidence', repr(DEFAULT_CONFIDENCE))} AS confidence",
        *(f"{expr} AS {column}" for column, expr in range_exprs.items()),
        f"{range_exprs['confinement_max_days']} AS maximum_terms_of_confinement_days",
        *(f"{column_or_default(flag, 'false')} AS {flag}" for flag in FLAG_COLUMNS),
    )


def nest_ranges(records: DataFrame) -> DataFrame:
    """Replace each pair of range columns with a ``<type>_range_days`` struct, as used in the JSON output.

    A range is ``struct<min_value, max_value, source>``, or null. Its source is ``<type>_source`` if that column exists.
    """
    range_exprs, drop_columns = [], []
    for sentence_type in SENTENCE_TYPES:
        min_column, max_column, source_column = (
            f"{sentence_type}_{suffix}" for suffix in ("min_days", "max_days", "source")
        )
        source_expr = (
            source_column if source_column in records.columns else "string(NULL)"
        )
        struct_expr = f"named_struct('min_value', {min_column}, 'max_value', {max_column}, 'source', {source_expr})"
        range_exprs.append(
            f"if({min_column} IS NULL, NULL, {struct_expr}) AS {sentence_type}_range_days"
        )
        drop_columns += [min_column, max_column, source_column]
    return records.selectExpr("*", *range_exprs).drop(*drop_columns)


def analyze_sentences(
    df: DataFrame,
    id_columns: Sequence[str] = ("id",),
    text_column: str = "text",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one standard record per row, using the first duration as both bounds of the top keyword's range.

    The rules do not distinguish clauses: ``PROBATION 2 YRS; JAIL 10 DAYS`` is parsed as 730 days of confinement. To
    handle such texts, tag them and use ``with_entity_ranges``. Rows without a type or duration get null ranges.
    """
    id_exprs = list(map(identifier, id_columns))
    parsed_df = with_type_and_term(
        df.selectExpr(*id_exprs, f"{identifier(text_column)} AS _text"), "_text", rules
    )
    bound_exprs = [
        f"if(sentence_type = '{sentence_type}', term_days, NULL) AS {sentence_type}_{bound}_days"
        for sentence_type in SENTENCE_TYPES
        for bound in ("min", "max")
    ]
    return build_sentence_records(
        parsed_df.selectExpr(*id_exprs, *bound_exprs), id_columns
    )


def _with_duration_ranges(
    documents: DataFrame,
    spans_column: str,
    label_expr: str,
    text_expr: str,
    rules: Rules,
) -> DataFrame:
    """Add min and max days per type. ``label_expr`` and ``text_expr`` refer to one ``span`` in ``spans_column``."""
    days_expr = rules.span_days(text_expr)
    duration_exprs = [
        f"transform(filter({spans_column}, span -> {label_expr} = '{duration_label}'), span -> {days_expr}) AS _{sentence_type}"
        for sentence_type, duration_label in DURATION_LABELS.items()
    ]
    bound_exprs = [
        f"array_{bound}(_{sentence_type}) AS {sentence_type}_{bound}_days"
        for sentence_type in DURATION_LABELS
        for bound in ("min", "max")
    ]
    return documents.selectExpr("*", *duration_exprs).selectExpr(
        *map(identifier, documents.columns), *bound_exprs
    )


def with_span_ranges(
    documents: DataFrame, text_column: str = "text", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the minimum and maximum days of the annotated duration ``spans``, for confinement and for probation.

    Each span's text is parsed independently, so every duration is assigned to the sentence type given by its label.
    """
    return _with_duration_ranges(
        documents,
        "spans",
        get_label("span"),
        covered_text(identifier(text_column), "span"),
        rules,
    )


def with_entity_ranges(
    documents: DataFrame, text_column: str = "text", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the same columns as ``with_span_ranges``, computed from the ``entities`` predicted by a tagger."""
    text_expr = slice_text(identifier(text_column), "span.start", "span.end")
    return _with_duration_ranges(documents, "entities", "span.label", text_expr, rules)


def build_tagged_records(
    tagged_df: DataFrame,
    id_columns: Sequence[str] = ("id",),
    text_column: str = "text",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one standard record per row from its ``entities``, including the source of each range.

    The source is ``tagger`` if the tagger found a parsable duration of that type, and falls back to ``rules``.
    """
    texts_df = tagged_df.selectExpr(
        *map(identifier, id_columns), f"{identifier(text_column)} AS _text", "entities"
    )
    # The rules produce only one range, so skip term parsing for texts where the tagger already found that range.
    has_range_entries = ", ".join(
        f"'{sentence_type}', {sentence_type}_min_days IS NOT NULL"
        for sentence_type in DURATION_LABELS
    )
    fallback_text_expr = f"if(map({has_range_entries})[{rules.sentence_type('_text')}], NULL, _text) AS _unsettled"
    entity_ranges_df = with_entity_ranges(texts_df, "_text", rules).selectExpr(
        "*", fallback_text_expr
    )
    parsed_df = with_type_and_term(entity_ranges_df, "_unsettled", rules)
    range_exprs = []
    for sentence_type in SENTENCE_TYPES:
        rules_expr = f"if(sentence_type = '{sentence_type}', term_days, NULL)"
        tagger_exprs = {
            bound: (
                f"{sentence_type}_{bound}_days"
                if sentence_type in DURATION_LABELS
                else "NULL"
            )
            for bound in ("min", "max")
        }
        range_exprs += [
            f"coalesce({expr}, {rules_expr}) AS {sentence_type}_{bound}_days"
            for bound, expr in tagger_exprs.items()
        ]
        range_exprs.append(
            f"if({tagger_exprs['min']} IS NULL, 'rules', 'tagger') AS {sentence_type}_source"
        )
    return build_sentence_records(
        parsed_df.selectExpr(*map(identifier, id_columns), *range_exprs), id_columns
    )
