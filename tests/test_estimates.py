"""Test approximate and hash-based jobs against exact values and their documented error bounds."""

from collections import Counter

import numpy as np

from docketry.functions.tokens import TABLE_SIZES
from docketry.queries import features, reports, scoring, scoring_sql
from tests.brute_force import annotations
from tests.brute_force.feed_results import (
    group_by_key,
    known,
    group_terms_by_source_and_type,
)
from tests.support import assert_same_rows


def list_source_token_pairs(rows):
    return [
        (row["source"], token.text)
        for row in rows
        for token in annotations.tokens(row["text"])
    ]


def test_term_quantile_rank_error_is_within_half_a_percent(spark, sample):
    groups = {
        key: known(terms)
        for key, terms in group_terms_by_source_and_type(sample)
        if key[1] and known(terms)
    }
    rows = reports.approx_term_quantiles(spark, sample.folder).collect()
    assert_same_rows(
        (row[:3] for row in rows), [(*key, len(terms)) for key, terms in groups.items()]
    )
    for row in rows:
        terms = groups[row.source, row.sentence_type]
        for quantile, days in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert days in terms
            assert (
                sum(term < days for term in terms)
                <= (quantile + 0.005) * len(terms) + 1
            )
            assert (
                sum(term <= days for term in terms)
                >= (quantile - 0.005) * len(terms) - 1
            )


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    source_tokens = [
        (source, token.lower())
        for source, token in list_source_token_pairs(tables["sentence_texts"])
    ]
    groups = {
        ("source", source): tokens for source, tokens in group_by_key(source_tokens)
    } | {("all", None): [token for _, token in source_tokens]}
    rows = features.approx_vocabulary_size(spark, tables.folder).collect()
    assert_same_rows(
        (row[:3] for row in rows),
        [(*key, len(tokens)) for key, tokens in groups.items()],
    )
    for row in rows:
        exact_size = len(set(groups[row.scope, row.source]))
        assert abs(row.vocabulary_size - exact_size) <= max(3, 0.05 * exact_size)


def test_frequent_oov_words_match_exact_counts(spark, tables):
    vocabulary = {row["word"] for row in tables["word_vectors"]}
    tokens = (token for _, token in list_source_token_pairs(tables["sentence_texts"]))
    oov_counts = Counter(
        token for token in tokens if token.isalpha() and token not in vocabulary
    )
    expected = [
        (word, count)
        for word, count in oov_counts.items()
        if count >= 0.004 * oov_counts.total()
    ]
    assert_same_rows(
        features.approx_frequent_unknown_words(spark, tables.folder).collect(), expected
    )


def test_feature_hash_buckets_are_well_distributed_and_stable_across_datasets(
    spark, tables, sample
):
    rows = features.hash_token_features(spark, tables.folder).collect()
    tokens = (token for _, token in list_source_token_pairs(tables["dataset_docs"]))
    feature_counts = Counter(
        feature for token in tokens for feature in annotations.attributes(token).items()
    )
    assert_same_rows(
        (row[:3] for row in rows),
        [(*feature, count) for feature, count in feature_counts.items()],
    )

    bucket_sizes = Counter((row.attribute, row.bucket) for row in rows)
    assert all(
        row.bucket_values == bucket_sizes[row.attribute, row.bucket] for row in rows
    )
    for attribute, buckets in group_by_key((row.attribute, row.bucket) for row in rows):
        assert 0 <= min(buckets) <= max(buckets) < TABLE_SIZES[attribute]
        assert len(set(buckets)) >= min(len(buckets), TABLE_SIZES[attribute]) / 2

    sample_buckets = {
        row[:2]: row.bucket
        for row in features.hash_token_features(spark, sample.folder).collect()
    }
    assert all(sample_buckets.get(row[:2], row.bucket) == row.bucket for row in rows)


def test_score_intervals_match_document_level_bootstrap(spark, tables):
    test_ids = [
        row["doc_id"] for row in tables["dataset_docs"] if row["split"] == "test"
    ]
    resamples = np.random.default_rng(1).integers(
        len(test_ids), size=(4000, len(test_ids))
    )
    outcomes = dict(
        group_by_key(
            (row[:2], (row[2], row[-1]))
            for row in tables.run_sql(scoring_sql.ENTITY_OUTCOMES)
        )
    )
    rows = scoring.entity_score_intervals(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(outcomes)
    for row in rows:
        counts = Counter(outcomes[row[:2]])
        tp, fp, fn = (
            np.array([counts[doc_id, outcome] for doc_id in test_ids])
            for outcome in ("tp", "fp", "fn")
        )
        scores = (
            2 * tp[resamples].sum(axis=1) / (2 * tp + fp + fn)[resamples].sum(axis=1)
        )
        low, high = np.quantile(scores, [0.025, 0.975])
        assert row.ents_f == 2 * tp.sum() / (2 * tp + fp + fn).sum()
        assert (
            max(abs(row.f_low - low), abs(row.f_high - high))
            <= (high - low) / 10 + 0.001
        )
    assert_same_rows(
        scoring.entity_score_intervals(spark, tables.folder).collect(), rows
    )
