"""Tests for source mixing, checked against targets computed with exact fractions."""

import math
import re
from collections import Counter

import pytest

from docketry.llm import queries
from docketry.llm.mixing import assign_round_robin_weights, mix_documents, plan_mix
from docketry.operators import joins
from docketry.session import create_small_dataframe
from tests.llm.brute_force import compute_source_targets, split_words
from tests.support import assert_same_rows, get_query_plan

WEIGHTS_SCHEMA = "source string, weight double"


def assert_meets_targets(rows, sources_and_texts, slack):
    sizes, sampled_sizes = Counter(), Counter()
    for row, (source, text) in zip(rows, sources_and_texts, strict=True):
        assert row.size == len(split_words(text)) and 0 <= row.taken <= 2 * row.size
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
    targets = compute_source_targets(sizes)
    for row, (source, _) in zip(rows, sources_and_texts, strict=True):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - targets[source]) <= slack


def test_every_source_meets_its_budget_without_python_udfs(spark, sample):
    plan_df = queries.source_mix(spark, sample.folder)
    rows = plan_df.collect()
    docs = {doc["doc_id"]: (doc["source"], doc["text"]) for doc in sample["documents"]}
    assert_meets_targets(rows, [docs[row.doc_id] for row in rows], slack=0.5)
    assert len(rows) == len(docs)
    assert (
        max(
            Counter(
                docs[row.doc_id][0] for row in rows if row.taken % row.size
            ).values()
        )
        == 1
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(plan_df))


def test_sampled_sizes_match_greedy_allocation_in_hash_order(spark, sample):
    docs = [
        (doc["doc_id"], doc["source"], len(split_words(doc["text"])))
        for doc in sample["documents"]
    ]
    docs_df = create_small_dataframe(
        spark, docs, "doc_id bigint, source string, size bigint"
    )
    hash_ordered_rows = sorted(
        docs_df.selectExpr("xxhash64(0, doc_id, size)", "*").collect()
    )
    sizes = Counter()
    expected = Counter()
    for _, source, size in docs:
        sizes[source] += size
    budgets = {
        source: math.floor(target + 0.5)
        for source, target in compute_source_targets(sizes).items()
    }
    for _, doc_id, source, size in hash_ordered_rows * 2:
        expected[doc_id] += min(size, budgets[source])
        budgets[source] -= min(size, budgets[source])
    assert dict(
        queries.source_mix(spark, sample.folder).select("doc_id", "taken").collect()
    ) == dict(expected)


def test_edge_case_documents(odd):
    rows = plan_mix(
        odd, assign_round_robin_weights(odd, (5, 2, 1)), keep=odd.columns
    ).collect()
    assert_meets_targets(rows, [(row.source, row.text) for row in rows], slack=2.5)
    assert len(rows) == odd.count() and {(row.draw, row["a.b"]) for row in rows} == {
        ("mine", "mine")
    }


def test_sampling_depends_on_seed_not_physical_plan(spark, monkeypatch):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "string(least(id % 5, 2)) AS source", "10 AS n_tokens"
    )
    weights_df = create_small_dataframe(
        spark, [("0", 7.0), ("2", 1.0), ("1", 0.0), ("unused", 9.0)], WEIGHTS_SCHEMA
    )

    def collect_sampled_sizes(df, seed):
        plan_df = plan_mix(
            df, weights_df, volume=0.8, max_epochs=4, size="n_tokens", seed=seed
        )
        return dict(plan_df.select("doc_id", "taken").collect())

    baseline = collect_sampled_sizes(docs_df, 0)
    assert Counter(baseline.values()) == {40: 90, 30: 90, 10: 90, 0: 630}
    assert collect_sampled_sizes(docs_df, 1) != baseline
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert collect_sampled_sizes(docs_df.repartition(5), 0) == baseline


def test_upsampling_repeats_documents_and_truncates_last_copy(spark):
    long_text = " a\tb\n" * 20_000
    rows = [(long_text, 1, "s", "mine"), (None, 2, "s", "mine")]
    docs_df = create_small_dataframe(
        spark, rows, "text string, doc_id bigint, source string, size string"
    )
    mixed_df = mix_documents(
        docs_df,
        create_small_dataframe(spark, [("s", 1.0)], WEIGHTS_SCHEMA),
        volume=2.5,
        max_epochs=3,
    )
    assert_same_rows(
        mixed_df.collect(), [rows[0], rows[0], (long_text[:49_999], 1, "s", "mine")]
    )


def test_empty_input(no_documents):
    assert plan_mix(
        no_documents, assign_round_robin_weights(no_documents, [1])
    ).isEmpty()
