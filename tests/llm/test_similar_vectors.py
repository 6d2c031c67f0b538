"""Tests for cross-polytope LSH and similar-vector grouping, checked against all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.llm import queries, queries_sql
from docketry.llm.cross_polytope import (
    CrossPolytope,
    hadamard_transform,
    may_reach_cosine,
)
from docketry.llm.similar_vectors import group_similar_vectors
from docketry.session import create_small_dataframe
from tests.llm import brute_force
from tests.support import Tables, assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def estimate_collision_rate(lsh, dimensions, cosine):
    left, other = unit(np.random.default_rng(0).normal(size=(2, 1000, dimensions)))
    orthogonal = unit(other - (left * other).sum(axis=1, keepdims=True) * left)
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    (left_buckets, left_signs), (right_buckets, right_signs) = lsh.hash(left), lsh.hash(
        right
    )
    assert (
        may_reach_cosine(0.95, left_signs, right_signs).diagonal().tolist()
        == [cosine >= 0.95] * 1000
    )
    return (left_buckets[:, :, None] == right_buckets[:, None]).any(axis=(1, 2)).mean()


def test_fast_transform_matches_hadamard_matrix():
    assert hadamard_transform(np.eye(16)).tolist() == [
        [(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_recall_at_similarity_threshold(dimensions):
    assert estimate_collision_rate(CrossPolytope(), dimensions, 0.95) >= 0.99


def test_multiprobe_improves_recall_and_orthogonal_vectors_rarely_collide():
    single_probe_rate, multiprobe_rate = (
        estimate_collision_rate(CrossPolytope(tables=1, probes=probes), 64, 0.95)
        for probes in (1, 3)
    )
    assert multiprobe_rate > 2 * single_probe_rate
    assert estimate_collision_rate(CrossPolytope(), 64, 0.0) < 0.01


def make_correlated_vectors(n_rows, mean_cosine, seed=0):
    """Generate unit vectors with a common direction and an average pairwise cosine of about `mean_cosine`."""
    noise = unit(np.random.default_rng(seed).normal(size=(n_rows, 64)))
    return unit(
        math.sqrt(mean_cosine) * unit(np.arange(64.0) - 20)
        + math.sqrt(1 - mean_cosine) * noise
    )


@pytest.mark.parametrize("mean_cosine", [0, 0.75])
def test_candidate_pairs_grow_subquadratically(mean_cosine):
    def count_candidate_pairs(n_rows):
        vectors = make_correlated_vectors(n_rows, mean_cosine)
        _, bucket_sizes = np.unique(
            CrossPolytope.fitted(vectors[:1000], n_rows, 0.95).hash(vectors)[0],
            return_counts=True,
        )
        return (bucket_sizes * (bucket_sizes - 1) // 2).sum()

    small_count = count_candidate_pairs(2000)
    large_count = count_candidate_pairs(8000)
    assert large_count < 8 * small_count and large_count < 15 * 8000


def test_recall_against_all_pairs_for_correlated_vectors(spark):
    vectors = make_correlated_vectors(3000, 0.75)
    orthogonal = np.random.default_rng(1).normal(size=(1000, 64))
    orthogonal = unit(
        orthogonal
        - (orthogonal * vectors[:1000]).sum(axis=1, keepdims=True) * vectors[:1000]
    )
    vectors = np.vstack(
        [vectors, 0.951 * vectors[:1000] + math.sqrt(1 - 0.951**2) * orthogonal]
    )
    expected_links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    rows = sorted(
        group_similar_vectors(
            create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
        ).collect()
    )
    actual_links = np.array([row.n_links for row in rows])
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.97 * expected_links.sum() >= 0.97 * 2000


def test_skips_centring_when_one_cluster_dominates():
    assert (
        CrossPolytope.fitted(
            np.vstack(
                [
                    make_correlated_vectors(900, 0.99),
                    make_correlated_vectors(100, 0, seed=1),
                ]
            ),
            10**6,
            0.95,
        ).centre
        == ()
    )


def test_similar_embedding_groups_query_matches_sql_with_near_duplicates(
    spark, sample, tmp_path
):
    table = pq.read_table(f"{sample.folder}/embeddings.parquet")
    near_duplicates = [
        {
            "vec_id": -1 - i,
            "embedding": [0.0, *sample["embeddings"][i % 40]["embedding"][1:]],
        }
        for i in range(60)
    ]
    table = pa.concat_tables(
        [table, pa.Table.from_pylist(near_duplicates, table.schema)]
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = queries.similar_embedding_groups(spark, str(tmp_path)).collect()
    assert {row.n_links for row in actual} >= {0, 1, 2}
    assert_same_rows(
        actual, Tables(tmp_path).run_sql(queries_sql.SIMILAR_EMBEDDING_GROUPS)
    )


def test_counts_each_link_once_in_dense_clusters(spark):
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(3, 24)))
    noise_scales = [0.0] * 150, [0.02] * 120 + [0.04] * 10, [0.06] * 15
    vectors = [
        centre + rng.normal(size=24) * scale
        for centre, scales in zip(centres, noise_scales, strict=True)
        for scale in scales
    ]
    rows = list(
        enumerate(
            rng.permutation(
                [*vectors, *vectors[::4], *rng.normal(size=(100, 24))]
            ).tolist()
        )
    )
    groups_df = group_similar_vectors(
        create_small_dataframe(spark, rows, SCHEMA), block_vectors=40
    )
    assert_same_rows(groups_df.collect(), brute_force.similar_vector_groups(rows))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [-1.0, -2.0],
        [1.0, 2.0, 0.0],
        [3.0],
        [4.0],
        [1.0] * 3000,
    ]
    rows = list(
        enumerate(
            [
                *invalid_vectors,
                *valid_vectors,
                [0, 0, 1.0],
                [0, 0.328, 1.0],
                [0, -0.329, 1.0],
            ],
            start=-5,
        )
    )
    rows += rows[12:13] * 2
    df = create_small_dataframe(spark, [*rows, (None, [1.0, 2.0])], SCHEMA)
    df = df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS kept")
    expected = [*brute_force.similar_vector_groups(rows), (None, 0, None, True)]
    assert_same_rows(group_similar_vectors(df).collect(), expected)


def test_empty_input_produces_no_groups(spark):
    assert group_similar_vectors(create_small_dataframe(spark, [], SCHEMA)).isEmpty()
