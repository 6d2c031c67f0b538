"""Test span alignment, overlap resolution and tag encoding."""

import random
import time

from docketry.functions.tags import decode_tags, encode_tags
from docketry.operators.corpus import (
    explode_aligned_spans,
    build_corpus,
    explode_overlap_decisions,
)
from docketry.schemas import SPANS_TYPE, TABLE_SCHEMAS
from docketry.session import create_small_dataframe
from docketry.sources.tables import read_table
from docketry.streaming.inputs import read_input_stream
from tests.brute_force.annotations import aligned, resolve_overlapping_spans
from tests.odd_rows import span
from tests.support import assert_same_rows


def collect_entities(spark, text, *spans):
    documents_df = create_small_dataframe(
        spark, [(text, list(spans))], f"text string, spans {SPANS_TYPE}"
    )
    return [
        tuple(entity)
        for entity in build_corpus(documents_df, keep_empty=True).first().entities
    ]


def test_span_expands_to_token_boundaries(spark):
    spans = span(6, 10, "TERM"), span(4, 5, "SPACE"), span(0, 99, "TOO_LONG")
    assert collect_entities(spark, "JAIL 30 DAYS", *spans) == [(5, 12, 1, 3, "TERM")]


def test_rejected_span_does_not_suppress_other_spans(spark):
    spans = span(6, 11, "MIDDLE"), span(10, 13, "LAST"), span(0, 7, "FIRST")
    assert collect_entities(spark, "a b c d e f g", *spans) == [
        (0, 7, 0, 4, "FIRST"),
        (10, 13, 5, 7, "LAST"),
    ]


def test_breaks_ties_by_start_token_then_span_index(spark):
    spans = span(2, 5, "LATER"), span(0, 3, "Z"), span(0, 3, "A")
    assert collect_entities(spark, "a b c", *spans) == [(0, 3, 0, 2, "Z")]


def test_keep_empty_retains_documents_without_spans(spark):
    assert collect_entities(spark, "CASE DISMISSED") == []


def test_long_densely_annotated_document_is_not_truncated(spark):
    spans = [span(start, start + 4, "CONFINEMENT") for start in range(0, 25_000, 5)]
    entities = collect_entities(
        spark, "JAIL " * 40_000, *spans, span(199_995, 199_999, "LAST")
    )
    assert len(entities) == 5001
    assert entities[-1] == (199_995, 199_999, 39_999, 40_000, "LAST")


def test_resolves_tens_of_thousands_of_overlapping_spans(spark):
    starts = range(0, 240_000, 12)
    spans = [
        span(start + shift, start + shift + 7, "TERM")
        for shift in (5, 0)
        for start in starts
    ]
    documents_df = create_small_dataframe(
        spark,
        [("JAIL 3 DAYS " * len(starts), spans)],
        f"text string, spans {SPANS_TYPE}",
    )
    decisions = explode_overlap_decisions(documents_df, []).collect()
    assert len(decisions) == len(spans)
    assert [row.span_index for row in decisions if row.kept] == list(
        range(len(starts), len(spans))
    )


def test_nested_span_does_not_mask_later_overlap(spark):
    spans = (
        span(0, 9, "OUTER"),
        span(2, 3, "INNER"),
        span(8, 11, "ACROSS"),
        span(12, 13, "TOUCHING"),
    )
    assert collect_entities(spark, "a b c d e f g", *spans) == [
        (0, 9, 0, 5, "OUTER"),
        (12, 13, 6, 7, "TOUCHING"),
    ]


def test_dense_random_overlaps_match_sequential_reference(spark):
    rng, documents = random.Random(0), []
    for num_spans in [
        0,
        1,
        63,
        64,
        65,
        128,
        129,
        *(rng.randrange(400) for _ in range(60)),
    ]:
        text, max_span_length = "a " * rng.choice([20, 300]), rng.choice([3, 9, 40])
        starts = [
            rng.randrange(len(text) - max_span_length + 1) & ~1
            for _ in range(num_spans)
        ]
        documents.append(
            (
                text,
                [
                    (start, start + rng.randint(1, max_span_length), rng.choice("AB"))
                    for start in starts
                ],
            )
        )
    rows = [
        (doc_id, text, [span(*fields) for fields in spans])
        for doc_id, (text, spans) in enumerate(documents)
    ]
    documents_df = create_small_dataframe(
        spark, rows, f"doc_id int, text string, spans {SPANS_TYPE}"
    )

    expected_entities = [resolve_overlapping_spans(*document) for document in documents]
    assert dict(
        build_corpus(documents_df, keep_empty=True)
        .select("doc_id", "entities")
        .collect()
    ) == {
        doc_id: [entity[:5] for entity in entities]
        for doc_id, entities in enumerate(expected_entities)
    }
    expected_decisions = [
        (doc_id, candidate.span_index, candidate in expected_entities[doc_id])
        for doc_id, document in enumerate(documents)
        for candidate in aligned(*document)
    ]
    assert_same_rows(
        explode_overlap_decisions(documents_df, ["doc_id"])
        .select("doc_id", "span_index", "kept")
        .collect(),
        expected_decisions,
    )


def test_overlap_chain_resolves_in_near_linear_time(spark):
    def measure_runtime(chain_length):
        spans = [
            span(2 * token, 2 * token + 3, "TERM") for token in range(chain_length)
        ]
        chain_df = create_small_dataframe(
            spark,
            [("a " * (chain_length + 1), spans)],
            f"text string, spans {SPANS_TYPE}",
        ).repartition(1)
        start_time = time.perf_counter()
        assert build_corpus(chain_df).selectExpr("entities.token_start").first()[
            0
        ] == list(range(0, chain_length, 2))
        return time.perf_counter() - start_time

    measure_runtime(8000)
    assert measure_runtime(64_000) < 20 * measure_runtime(8000)


def test_streaming_query_resolves_long_overlap_chain(spark, folder):
    spans = [span(2 * token, 2 * token + 3, "TERM") for token in range(8000)]
    (folder / "inbox").write_table(
        create_small_dataframe(
            spark,
            [(1, "train", None, "a " * 8001, spans)],
            TABLE_SCHEMAS["dataset_docs"],
        )
    )
    writer = build_corpus(
        read_input_stream(folder / "inbox", "dataset_docs")
    ).writeStream.trigger(availableNow=True)
    writer.start(
        (folder / "corpus").path, checkpointLocation=(folder / "progress").path
    ).awaitTermination()
    (document,) = spark.read.parquet((folder / "corpus").path).collect()
    assert [entity.token_start for entity in document.entities] == list(
        range(0, 8000, 2)
    )


def test_tag_encoding_round_trips(spark, tables):
    corpus_df = build_corpus(read_table(spark, tables.folder, "dataset_docs"))
    tagged_df = corpus_df.selectExpr(
        "tokens", "entities", f"{encode_tags('tokens', 'entities')} AS tags"
    )
    rows = tagged_df.selectExpr(
        "entities", f"{decode_tags('tokens', 'tags')} AS decoded"
    ).collect()
    assert any(row.entities for row in rows)
    for row in rows:
        assert row.decoded == [entity for entity in row.entities if entity.label]


def test_alignment_is_idempotent(spark, tables):
    corpus_df = build_corpus(read_table(spark, tables.folder, "dataset_docs"))
    spans_expr = "transform(entities, entity -> struct(entity.start, entity.end, array(entity.label) AS labels)) AS spans"
    realigned_df = explode_aligned_spans(
        corpus_df.selectExpr("doc_id", "text", spans_expr), ["doc_id"]
    )
    assert {row.moved for row in realigned_df.collect()} == {False}
