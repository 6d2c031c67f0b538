"""Tests for the tagger's weight updates, compared with a dense-matrix reference implementation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from docketry.functions import alignment
from docketry.operators.corpus import build_corpus
from docketry.tagger import linear
from docketry.tagger.encoding import build_window_features
from docketry.tagger.lexicon import Lexicon
from docketry.tagger.training import fit
from docketry.tagger.validation import fit_and_dev, score

TAGS = ("O", "B-A", "I-A")


def document(buckets, layout, vectors):
    word_ids = np.arange(len(buckets))
    encoded = pa.array(
        [{"words": word_ids.tolist(), "buckets": buckets.ravel().tolist()}]
    )
    return linear.unpack_features(
        encoded, layout, Lexicon({0: (word_ids, vectors)}, 1, layout.dimension)
    )


@pytest.mark.parametrize(("count", "dimension"), [(1, 0), (1, 2), (40, 0), (128, 3)])
def test_updates_match_dense_adagrad_for_shared_and_unshared_rows(count, dimension):
    rng = np.random.default_rng(count)
    layout = linear.FeatureLayout(((0, 0, 300), (-1, 1, 5)), dimension, TAGS)
    buckets = rng.integers(0, [300, 5], (count, 2))
    tags = rng.integers(0, len(TAGS), count)
    vectors = rng.normal(size=(count, dimension)).astype(np.float32)
    positions = np.arange(count)
    inputs = np.zeros((count, layout.rows))
    inputs[positions, buckets[:, 0]] = inputs[
        positions, 301 + np.append(5, buckets[:-1, 1])
    ] = 1
    inputs[:, 307:] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    weights = linear.Weights(layout, linear.EMPTY_WEIGHTS)
    expected_weights = np.zeros((layout.rows, len(TAGS)))
    expected_grad_squares = np.ones(layout.rows)
    for _ in range(3):
        weights.learn(
            document(buckets, layout, vectors), tags, 0.5, rng.permutation(count)
        )
        exp_logits = np.exp(inputs @ expected_weights)
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(len(TAGS))[tags]
        )
        expected_grad_squares += (gradient**2).sum(axis=1)
        expected_weights -= 0.5 * gradient / np.sqrt(expected_grad_squares)[:, None]

    updated_rows, actual_weights, actual_grad_squares = weights.changes()
    assert updated_rows.tolist() == np.flatnonzero(inputs.any(axis=0)).tolist()
    np.testing.assert_allclose(
        actual_weights, expected_weights[updated_rows], atol=1e-5
    )
    np.testing.assert_allclose(
        actual_grad_squares, expected_grad_squares[updated_rows], rtol=1e-5
    )


def test_update_does_not_allocate_dense_feature_matrix():
    layout = linear.FeatureLayout(build_window_features(5), 0, TAGS)
    positions = np.arange(128)
    features = document(
        np.tile(positions[:, None], 4),
        layout,
        np.zeros((len(positions), 0), np.float32),
    )
    weights = linear.Weights(layout, linear.EMPTY_WEIGHTS)
    tracemalloc.start()
    try:
        weights.learn(features, positions % len(TAGS), 1.0, positions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    dense_matrix_bytes = (
        len(weights.changes()[0]) * len(positions) * np.float32().itemsize
    )
    assert peak_bytes < dense_matrix_bytes / 2


def test_squared_error_is_computed_once_per_token_for_unshared_rows(monkeypatch):
    layout = linear.FeatureLayout(build_window_features(0), 0, TAGS)
    positions = np.arange(128)
    features = document(
        np.tile(positions[:, None], 4),
        layout,
        np.zeros((len(positions), 0), np.float32),
    )
    weights = linear.Weights(layout, linear.EMPTY_WEIGHTS)
    operand_lengths = []
    original_einsum = np.einsum

    def einsum_spy(subscripts, left, right):
        operand_lengths.append(len(left))
        return original_einsum(subscripts, left, right)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    weights.learn(features, positions % len(TAGS), 1.0, positions)
    assert (len(weights.changes()[0]), sum(operand_lengths)) == (
        4 * len(positions),
        len(positions),
    )


def test_context_window_does_not_cross_document_boundaries():
    layout = linear.FeatureLayout(build_window_features(5), 0, TAGS)
    lengths = np.array([0, 1, 7, 0, 0, 3, 5, 12, 2, 0])
    buckets = np.arange(4 * lengths.sum()).reshape(-1, 4)
    word_ids = np.zeros(lengths.sum(), int)
    features = linear.build_context_features(
        lengths, buckets, word_ids, np.zeros((1, 0), np.float32), layout
    )
    first_row = 0
    for rows, (offset, attribute, size) in zip(
        features.rows, layout.features, strict=True
    ):
        assert (rows - first_row).tolist() == [
            (
                doc_buckets[position + offset, attribute]
                if 0 <= position + offset < len(doc_buckets)
                else size
            )
            for doc_buckets in np.split(buckets, lengths.cumsum())
            for position in range(len(doc_buckets))
        ]
        first_row += size + 1


def test_only_overlapping_or_unsorted_spans_are_ranked(spark, monkeypatch):
    # Stub the ranking to drop every candidate, so an empty result identifies the documents that were ranked.
    monkeypatch.setattr(alignment, "_ranked", lambda aligned: f"slice({aligned}, 1, 0)")
    in_order = [(0, 2), (2, 3), (5, 9)]
    overlapping = [(0, 2), (1, 3)]
    out_of_order = [(4, 5), (0, 2)]
    schema = "aligned array<struct<token_start: int, token_end: int>>"
    documents_df = spark.createDataFrame(
        [(in_order,), (overlapping,), (out_of_order,), (None,)], schema
    )
    assert documents_df.selectExpr(alignment.resolve_overlaps("aligned")).collect() == [
        (in_order,),
        ([],),
        ([],),
        (None,),
    ]


def test_only_dev_documents_are_cached_with_tokens_and_entities(spark):
    spans = "array(named_struct('start', 5, 'end', 12, 'labels', array('A'))) AS spans"
    corpus_df = build_corpus(
        spark.range(50).selectExpr(
            "id AS doc_id", "'X' AS source", "'JAIL 30 DAYS' AS text", spans
        )
    )
    with fit_and_dev(corpus_df, None) as (train_set, dev_set):
        assert (
            train_set.rows.select("tokens", "entities", "tags").collect()
            == [(None, None, [0, 1, 2])] * 45
        )
        scores = score(fit(train_set), dev_set)
    assert (scores.documents, scores.tp, scores.ents_f) == (5, 5, 1.0)
