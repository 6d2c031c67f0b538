"""Tests for connected components, tiling and prefix sums."""

import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.batches import rebatch_by_key
from docketry.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from docketry.llm.prefix_sums import with_prefix_sum
from docketry.llm.tiles import map_tiles
from docketry.session import create_small_dataframe
from tests.llm import brute_force
from tests.support import assert_same_rows


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def compute_star_edges(edges):
    component_ids = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return sorted((node, root) for node, root in component_ids.items() if node != root)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_to_star_edges_matches_brute_force(edges):
    src_ids, dst_ids = np.array(edges, np.int64).reshape(-1, 2).T
    assert list(
        zip(*to_star_edges(src_ids, dst_ids), strict=True)
    ) == compute_star_edges(edges)


def test_connected_components_handles_long_path_and_large_star_across_partitions(
    spark, folder, many_partitions
):
    path = pairwise(random.Random(0).sample(range(1000), 1000))
    edges = [*path, *((9999, leaf) for leaf in range(2000, 5000)), (7, 7)]
    assert sorted(
        connected_components(
            create_small_dataframe(spark, edges, EDGE_SCHEMA), folder
        ).collect()
    ) == compute_star_edges(edges)


def test_rebatch_by_key_never_splits_a_key_across_tables():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4], [4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, ["key"])] == [
        [1] * 3,
        [2, 2, 2, 3],
        [4, 4],
    ]


def test_tiles_have_bounded_size_and_cover_each_cross_part_pair_once(
    spark, folder, many_partitions
):
    rows = (
        [(1, n, 0 if n < 300 else n, 1) for n in range(340)]
        + [(2, n, n % 2, 1) for n in range(5)]
        + [(3, 1, 1, 1)]
    )
    members_df = create_small_dataframe(
        spark, rows, "bucket bigint, id bigint, part bigint, weight int"
    )

    def get_candidate_pairs(tile):
        ids = tile.ids_of(tile.open_pairs())
        return np.minimum(*ids), np.maximum(*ids), np.full(len(ids[0]), len(tile["id"]))

    output_schema = "low bigint, high bigint, members bigint"
    actual = map_tiles(
        members_df, spark.range(340), get_candidate_pairs, output_schema, 20, folder
    ).collect()
    expected = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    ]
    assert_same_rows((row[:2] for row in actual), expected)
    assert max(row.members for row in actual) < 70


def test_prefix_sums_accumulate_across_range_partitions(spark, folder, many_partitions):
    df = spark.range(3000).selectExpr(
        "id", "int(id % 10 = 0) AS side", "id % 7 AS amount"
    )
    expected = []
    for side in (0, 1):
        ids = [n for n in range(3000) if (n % 10 == 0) == side]
        expected += zip(ids, accumulate((n % 7 for n in ids), initial=0), strict=False)
    result_df = with_prefix_sum(df, "amount", ["id"], folder, ["side"])
    assert_same_rows(result_df.select("id", "before").collect(), expected)
