"""Convert annotated documents into a corpus of ``tokens`` and non-overlapping, token-aligned ``entities``.

A document's tokens and spans are arrays in one row, so building a corpus needs no shuffle and supports streaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import alignment, tags, tokens
from docketry.functions.spans import get_label, span_count, slice_text, is_within_text
from docketry.functions.sql import identifier

_ALIGNMENT_EXPR = alignment.align_spans("text", "tokens", "spans")


def with_tokens(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``tokens``, an ``array<struct<start, end, text>>``."""
    return df.selectExpr("*", f"{tokens.tokens(identifier(text_column))} AS tokens")


def explode_tokens(
    df: DataFrame, keep_columns: Sequence[str], text_column: str = "text"
) -> DataFrame:
    """Return one row per token with ``keep_columns``, ``token_index``, ``span_start``, ``span_end`` and ``token``."""
    keep_exprs = list(map(identifier, keep_columns))
    exploded_df = df.selectExpr(
        *keep_exprs,
        f"posexplode({tokens.tokens(identifier(text_column))}) AS (token_index, found)",
    )
    return exploded_df.selectExpr(
        *keep_exprs,
        "token_index",
        "found.start AS span_start",
        "found.end AS span_end",
        "found.text AS token",
    )


def filter_trainable(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Keep the documents that have non-null text and at least one span.

    ``keep_empty`` also keeps documents without spans, so that a tagger's false positives on them are counted.
    """
    with_text_df = documents.where("text IS NOT NULL")
    return with_text_df if keep_empty else with_text_df.where("size(spans) > 0")


def build_corpus(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Apply ``filter_trainable`` and replace ``spans`` with ``tokens`` and ``entities``.

    An entity is ``struct<start, end, token_start, token_end, label>``. Documents left with no entities are retained.
    """
    entity_expr = (
        "struct(kept.start, kept.end, kept.token_start, kept.token_end, kept.label)"
    )
    entities_expr = f"coalesce(transform({alignment.resolve_overlaps(_ALIGNMENT_EXPR)}, kept -> {entity_expr}), array())"
    return with_tokens(filter_trainable(documents, keep_empty)).selectExpr(
        "* EXCEPT (spans)", f"{entities_expr} AS entities"
    )


def explode_entities(
    corpus: DataFrame, keep_columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return one row per entity with ``keep_columns``, ``entity_index``, offsets, token positions and ``label``.

    With ``keep_empty``, a document without entities produces one row with index -1.
    """
    keep_exprs = list(map(identifier, keep_columns))
    # Use an outer explode so that Spark does not recompute the entities in an inferred size filter.
    exploded_df = corpus.selectExpr(
        *keep_exprs, "posexplode_outer(entities) AS (place, entity)"
    )
    return (
        exploded_df if keep_empty else exploded_df.where("place IS NOT NULL")
    ).selectExpr(
        *keep_exprs,
        "coalesce(place, -1) AS entity_index",
        "entity.start AS span_start",
        "entity.end AS span_end",
        "entity.token_start",
        "entity.token_end",
        "entity.label",
    )


def explode_entity_texts(
    corpus: DataFrame, keep_columns: Sequence[str], text_column: str = "text"
) -> DataFrame:
    """Return one row per entity with ``keep_columns``, ``span_start``, ``span_end``, ``label`` and ``entity_text``."""
    # Slice the text before exploding to avoid copying a long document once per entity.
    entity_text_expr = slice_text(identifier(text_column), "entity.start", "entity.end")
    return corpus.selectExpr(
        *map(identifier, keep_columns),
        f"""inline(transform(entities, entity -> struct(
            entity.start AS span_start, entity.end AS span_end, entity.label, {entity_text_expr} AS entity_text)))""",
    )


def compute_corpus_sizes(corpus: DataFrame) -> DataFrame:
    """Count the documents, tokens and entities in each split."""
    sizes_df = corpus.selectExpr(
        "split",
        "size(tokens.start) AS tokens",
        "size(entities) AS entities",
        "aggregate(entities, 0, (total, entity) -> total + entity.token_end - entity.token_start) AS entity_tokens",
    )
    return sizes_df.groupBy("split").agg(
        F.expr("count(*) AS documents"),
        F.expr("count_if(entities = 0) AS documents_without_entities"),
        F.expr("sum(tokens) AS tokens"),
        F.expr("sum(entities) AS entities"),
        F.expr("sum(entity_tokens) AS entity_tokens"),
        F.expr("max(tokens) AS max_tokens"),
    )


def count_dropped_spans(documents: DataFrame) -> DataFrame:
    """Report whether each document passes ``filter_trainable`` and, if so, count its dropped spans by reason."""
    is_incomplete = (
        f"span.start IS NULL OR span.end IS NULL OR {get_label('span')} IS NULL"
    )
    is_in_range = f"NOT ({is_incomplete}) AND {is_within_text('span', 'length(text)')}"
    counts_df = with_tokens(documents).selectExpr(
        "doc_id",
        f"""CASE WHEN {span_count("spans")} = 0 THEN 'no_spans'
                 WHEN text IS NULL THEN 'null_text'
                 ELSE 'kept' END AS status""",
        "size(spans) AS listed",
        f"size(filter(spans, span -> {is_incomplete})) AS incomplete",
        f"size(filter(spans, span -> {is_in_range})) AS in_range",
        f"size({_ALIGNMENT_EXPR}) AS usable",
    )
    count_exprs = {
        "incomplete_spans": "incomplete",
        "out_of_range_spans": "listed - incomplete - in_range",
        "tokenless_spans": "in_range - usable",
        "usable_spans": "usable",
    }
    return counts_df.selectExpr(
        "doc_id",
        "status",
        *(
            f"if(status = 'kept', {expr}, NULL) AS {name}"
            for name, expr in count_exprs.items()
        ),
    )


def explode_aligned_spans(
    documents: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per span that can be aligned to tokens, including duplicates and overlaps.

    ``moved`` indicates whether alignment changed the span's offsets.
    """
    keep_exprs = list(map(identifier, keep_columns))
    exploded_df = with_tokens(filter_trainable(documents)).selectExpr(
        *keep_exprs, f"inline({_ALIGNMENT_EXPR})"
    )
    return exploded_df.selectExpr(
        *keep_exprs,
        "span_index",
        "label",
        "start AS span_start",
        "`end` AS span_end",
        "token_start",
        "token_end",
        "moved",
    )


def explode_overlap_decisions(
    documents: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per aligned span, with a ``kept`` flag for the spans retained by overlap resolution."""
    decisions_expr = alignment.overlap_resolution_flags(_ALIGNMENT_EXPR)
    return with_tokens(filter_trainable(documents)).selectExpr(
        *map(identifier, keep_columns), f"inline({decisions_expr})"
    )


def explode_tags(corpus: DataFrame) -> DataFrame:
    """Return one row per corpus token with ``doc_id``, ``token_index``, ``token`` and ``tag``."""
    tagged_tokens_expr = f"""transform({tags.encode_tags("tokens", "entities")}, (tag, place) -> named_struct(
        'token_index', place, 'token', tokens[place].text, 'tag', tag))"""
    return corpus.selectExpr("doc_id", f"inline({tagged_tokens_expr})")


def with_decoded_entities(tagged_df: DataFrame) -> DataFrame:
    """Add ``entities`` decoded from each row's ``tags`` and ``text``; null unless there is one tag per token."""
    entities_expr = f"if(array_size(tags) = array_size(tokens), {tags.decode_tags('tokens', 'tags')}, NULL)"
    return with_tokens(tagged_df).selectExpr(
        "* EXCEPT (tokens)", f"{entities_expr} AS entities"
    )
