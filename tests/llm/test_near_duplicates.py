"""Tests for b-bit MinHash and near-duplicate grouping, checked against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from docketry.llm import near_duplicates, queries, queries_sql
from docketry.llm.minhash import MinHash
from docketry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from docketry.llm.tiles import map_tiles
from docketry.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.odd_documents import EDGE_CASE_ID_TEXT_PAIRS, make_documents_df
from tests.support import assert_same_rows


def words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def compute_signatures_and_buckets(texts, minhash=MinHash()):
    _, _, signatures, buckets = minhash.sketch(pa.array(texts))
    return np.array(signatures.to_pylist()), np.array(buckets.to_pylist())


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shift", [0, 20, 100, 200])
def test_estimates_are_corrected_for_collisions(bits, shift):
    minhash = MinHash(bits=bits)
    left, right = (
        compute_signatures_and_buckets(
            [words(f"w{n}-", s, s + 204) for n in range(100)], minhash
        )[0]
        for s in (0, shift)
    )
    assert left.nbytes == 100 * 256 * bits // 8
    assert minhash.estimates(left, right).diagonal().mean() == pytest.approx(
        (200 - shift) / (200 + shift), abs=0.02
    )


@pytest.mark.parametrize("shingles", [4, 40])
def test_pairs_exactly_at_threshold_pass_lsh_banding_and_estimate_filter(shingles):
    sizes = shingles + 4, shingles * 3 // 4 + 4
    (left, left_buckets), (right, right_buckets) = (
        compute_signatures_and_buckets([words(f"w{n}-", 0, size) for n in range(2000)])
        for size in sizes
    )
    assert (left_buckets == right_buckets).any(axis=1).all()
    assert (
        MinHash().estimates(left, right).diagonal().min() >= MinHash().lowest_estimate
    )


def test_sql_estimate_matches_numpy(spark):
    signatures, _ = compute_signatures_and_buckets(
        [words("w", 0, 50), words("w", 9, 60)]
    )
    pair_df = create_small_dataframe(
        spark, [signatures.tolist()], "a array<bigint>, b array<bigint>"
    )
    expected = MinHash().estimates(signatures[:1], signatures[1:]).item()
    assert pair_df.selectExpr(MinHash().estimate_sql("a", "b")).first()[
        0
    ] == pytest.approx(expected)


def test_sample_groups_match_sql_reference(spark, sample):
    actual = queries.near_duplicate_groups(spark, sample.folder).collect()
    assert_same_rows(actual, sample.run_sql(queries_sql.NEAR_DUPLICATE_GROUPS))


@pytest.mark.parametrize("block_documents", [3, 32])
def test_skewed_buckets_chains_and_threshold_pairs_match_brute_force(
    spark, block_documents
):
    rng = random.Random(0)
    base_words = words("b", 0, 90).split()
    texts = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.03 else word for word in base_words
        )
        for _ in range(300)
    ]
    texts += [
        f"{words('p', 0, 60)} {words(f'own{n // 2}-', 0, 12)} {words(f'end{n}-', 0, n % 20)}"
        for n in range(200)
    ]
    texts += [words("c", start, start + 60) for start in range(0, 700, 7)]
    texts += [
        words("t", 0, 104),
        words("t", 0, 79),
        words("u", 0, 104),
        words("u", 0, 78),
    ]
    rng.shuffle(texts)
    expected = brute_force.near_duplicate_groups(list(enumerate(texts)))
    assert 100 < sum(kept for *_, kept in expected) < 400
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), block_documents=block_documents
    )
    assert_same_rows(groups_df.collect(), expected)


def test_non_duplicates_sharing_a_passage_do_not_send_large_buckets_to_tiling(
    spark, monkeypatch
):
    max_bucket_sizes = []

    def spy_map_tiles(members_df, *args):
        max_bucket_sizes.append(
            members_df.groupBy("bucket")
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
        return map_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", spy_map_tiles)
    texts = [f"{words('p', 0, 70)} {words(f'own{n}-', 0, 30)}" for n in range(3000)]
    assert (
        group_near_duplicates(make_documents_df(spark, texts), block_documents=6)
        .where("kept")
        .count()
        == 3000
    )
    assert max_bucket_sizes[0] <= 50


def test_edge_case_documents(odd):
    expected = [
        *brute_force.near_duplicate_groups(EDGE_CASE_ID_TEXT_PAIRS[:-1]),
        (None, 26, None, True),
    ]
    assert_same_rows(group_near_duplicates(odd).collect(), expected)


def test_rows_with_duplicate_ids_are_treated_as_one_document(spark):
    rows = [
        (1, "first text", "a"),
        (2, "second text", "a"),
        (3, "first text", "a"),
        (3, "second text", "a"),
    ]
    rows += [(4, "x", "a"), (4, "y", "a"), (4, "y", "b")]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, kept string"
    )
    assert_same_rows(drop_near_duplicates(docs_df).collect(), [rows[0], rows[-1]])


def test_empty_input(no_documents):
    assert group_near_duplicates(no_documents).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"minima": 100}, {"bands": 60}, {"similarity_percent": 0}, {"bits": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
