"""Tests for BM25 ranked search, checked against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docketry.llm import queries, queries_sql
from docketry.llm.batches import lengths_to_offsets
from docketry.llm.norm_buckets import (
    TopKAccumulator,
    QueryBatch,
    bucket_ranges,
    vector_norms,
)
from docketry.llm.ranked_search import BM25Params, rank_documents, split_terms
from docketry.session import create_small_dataframe
from tests.llm.odd_documents import (
    EDGE_CASE_ID_TEXT_PAIRS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def terms_of(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def rank_by_brute_force(documents, items, top_k, saturation=20, length_norm_pct=50):
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in documents
        if (counts := Counter(terms_of(text)))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def bm25_score(counts, matched_terms):
        damping = saturation * (
            100
            - length_norm_pct
            + length_norm_pct * counts.total() * n_docs // total_terms
        )
        return sum(
            idf[term] * (10**9 * counts[term] // (1000 * counts[term] + damping))
            for term in matched_terms
        )

    for item_id, text in set(items):
        query_terms = set(terms_of(text))
        scores = [
            (doc_id, bm25_score(counts, query_terms & counts.keys()))
            for doc_id, counts in doc_term_counts
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[
            :top_k
        ]
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(top_hits, start=1)
            if hit[1]
        )


def test_split_terms_uses_only_ascii_delimiters():
    texts = [
        "",
        "".join(map(chr, range(300))),
        "It's A_b-Ω x 📎9",
        *filter(None, EDGE_CASE_TEXTS[:9]),
    ]
    terms = split_terms(pa.array(["left out", *texts])[1:])
    assert terms.vocabulary.take(terms.codes).to_pylist() == [
        term for text in texts for term in terms_of(text)
    ]
    assert terms.counts.tolist() == [len(terms_of(text)) for text in texts]


@pytest.mark.parametrize("seed", range(3))
def test_score_bounds_prune_most_pairs_and_preserve_top_k(seed):
    rng, top_k = np.random.default_rng(seed), 5
    frequency = 1 / np.arange(2, 202)
    doc_term_mask = rng.random((4000, 200)) < frequency * rng.exponential(2, (4000, 1))
    impacts = (
        doc_term_mask
        * rng.integers(1, 4, doc_term_mask.shape)
        * rng.integers(1, 300_000, (4000, 1))
    )
    weights = (-1000 * np.log(frequency)).astype(np.int64)
    query_term_mask = rng.random((30, 200)) < 0.04
    query_batch = QueryBatch(
        lengths_to_offsets(query_term_mask.sum(axis=1)),
        query_term_mask.nonzero()[1],
        weights,
    )
    norms = vector_norms(
        doc_term_mask.sum(axis=1),
        weights[doc_term_mask.nonzero()[1]],
        impacts[doc_term_mask],
    )

    accumulator = TopKAccumulator(query_batch, top_k, np.ones(30, np.int64), pa.int64())
    order = np.argsort(-norms)
    for start, end in bucket_ranges(norms[order], doc_term_mask.sum(axis=1)[order]):
        bucket_mask = doc_term_mask[rows := order[start:end]]
        assert norms[rows[-1]] >= 0.89 * norms[rows[0]]
        accumulator.offer(
            pa.array(rows),
            norms[rows],
            bucket_mask.sum(axis=1),
            bucket_mask.nonzero()[1],
            impacts[rows][bucket_mask],
        )
    scores = (query_term_mask * weights) @ impacts.T
    expected = [
        (i, row, query_scores[row])
        for i, query_scores in enumerate(scores)
        for row in np.argsort(-query_scores, kind="stable")[:top_k]
    ]
    assert_same_rows(
        zip(*accumulator.best.to_pydict().values()), [hit for hit in expected if hit[2]]
    )
    assert accumulator.pairs["in_reach"] < 0.7 * accumulator.pairs["offered"]
    assert accumulator.pairs["rescored"] < 0.03 * accumulator.pairs["offered"]


def test_ranks_edge_case_documents_across_multiple_query_blocks(spark, odd):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "BUY, now!"),
        (None, generate_prose(5, 30)),
        (99, "unheard"),
    ]
    queries_df = create_small_dataframe(spark, items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS size", "2 AS before", "3 AS doc_id"
    )
    ranked_df = rank_documents(odd, queries_df, top=4, block_bytes=100_000)
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        ranked_df.collect(), rank_by_brute_force(EDGE_CASE_ID_TEXT_PAIRS, items, 4)
    )


def test_breaks_ties_by_id_across_partitions_with_custom_params(spark):
    texts = [
        generate_prose(0, 80) if i % 3 == 0 else generate_prose(i, 1 + i % 70)
        for i in range(1500)
    ]
    items = [(i, generate_prose(i, 12)) for i in range(12)]
    docs_df = (
        make_documents_df(spark, texts)
        .repartition(5)
        .selectExpr("string(doc_id) AS name", "text")
    )
    ranked_df = rank_documents(
        docs_df,
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        20,
        BM25Params(12, 75),
        id_column="name",
    )
    named_docs = [(str(i), text) for i, text in enumerate(texts)]
    assert_same_rows(
        ranked_df.collect(), rank_by_brute_force(named_docs, items, 20, 12, 75)
    )


def test_returns_no_results_without_documents_queries_or_terms(
    spark, odd, no_documents
):
    for docs_df, items in (
        (no_documents, [(1, "one")]),
        (odd, []),
        (odd, [(1, None), (2, "...")]),
    ):
        assert (
            rank_documents(
                docs_df, create_small_dataframe(spark, items, ITEMS_SCHEMA)
            ).collect()
            == []
        )


def test_length_normalization_does_not_overflow_on_large_corpus():
    impacts = BM25Params().impacts(
        pa.array([10**8]), pa.array([[7]]), documents=10**11, all_terms=10**14
    )
    assert impacts.tolist() == [7 * 10**9 // (7000 + 20 * (50 + 5 * 10**6))]


def test_benchmark_rankings_query_matches_sql(spark, sample):
    actual = queries.benchmark_rankings(spark, sample.folder).collect()
    assert_same_rows(actual, sample.run_sql(queries_sql.BENCHMARK_RANKINGS))
