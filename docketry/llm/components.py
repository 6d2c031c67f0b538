"""Connected components by alternating star contraction (Kiveris et al. 2014, "Connected Components in MapReduce")."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import rebatch_by_key
from docketry.sources.folder import Folder

EDGE_SCHEMA = "id bigint, other bigint"

_EDGES_PER_BATCH = 500_000


def to_star_edges(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a minimal equivalent set that links each node to the smallest ID in its component."""
    nodes, node_indices = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    left = node_indices[: len(src_ids)]
    right = node_indices[len(src_ids) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    roots = nodes[parent]
    return nodes[nodes != roots], roots[nodes != roots]


def connected_components(edges_df: DataFrame, scratch: Folder) -> DataFrame:
    """Given edges (``id``, ``other``), return each non-root ``id`` with its component's smallest ID as ``other``.

    The edge count never grows, and edges are partitioned by their larger endpoint, so the root of a huge component
    does not become a hot key. Each iteration is materialized, and the number of iterations is roughly logarithmic in
    the length of the longest path.
    """
    edges_df = edges_df.where("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    while True:
        edges_df = scratch.store(
            edges_df.repartition("id")
            .sortWithinPartitions("id")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if (non_star_df := scratch.store(_find_non_star_nodes(edges_df))).isEmpty():
            return edges_df
        joined_df = edges_df.withColumnRenamed("other", "node").join(
            non_star_df, "node", "left"
        )
        edges_df = joined_df.selectExpr("id", "coalesce(parent, node) AS other")


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, ["id"], _EDGES_PER_BATCH):
        yield pa.record_batch(
            list(to_star_edges(edges["id"].to_numpy(), edges["other"].to_numpy())),
            ["id", "other"],
        )


def _find_non_star_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with multiple parents, or a parent and children, and its smallest ``parent``. Stars have none."""
    grouped_by_node = edges_df.selectExpr(
        "stack(2, id, other, other, NULL) AS (node, parent)"
    ).groupBy("node")
    role_count = F.expr("count(parent) + max(int(parent IS NULL)) AS roles")
    return (
        grouped_by_node.agg(F.min("parent").alias("parent"), role_count)
        .where("roles > 1")
        .drop("roles")
    )
