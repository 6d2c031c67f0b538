"""Cluster near-duplicate embeddings using multiprobe cross-polytope LSH and exact cosine verification.

Identical vectors are deduplicated first, and a single count by bucket key identifies the shared and oversized buckets.
Vectors in the same bucket are prefiltered in tiles using 32-byte sign sketches, so full vectors are only shuffled to a
tile if they have a candidate match. Each pair is counted only in the first bucket it shares, and a tile emits one count
and one edge per vector instead of all its pairs.

A large cluster of near-duplicates would make this quadratic, so vectors in oversized buckets are first compared with
their centroid. By the triangle inequality, those within half the threshold angle of the centroid all match each other
and form a clique, which only needs to be compared with vectors outside it.
"""

import hashlib
import math
import statistics
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import map_rows
from docketry.llm.components import to_star_edges, connected_components
from docketry.llm.cross_polytope import CrossPolytope, may_reach_cosine
from docketry.llm.membership import filter_by_ids
from docketry.llm.tiles import Tile, map_tiles
from docketry.session import checkpoint_dataframe
from docketry.sources.folder import Folder

_SKETCH_SCHEMA = (
    "length double, digest binary, buckets array<bigint>, signs array<bigint>"
)
_BUCKET_MEMBER_SCHEMA = "bucket bigint, id bigint, part bigint"
_MATCH_SCHEMA = "id bigint, other bigint, n_links bigint"
_ROUNDING_MARGIN = 1e-9


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    hashing: CrossPolytope | None = None,
    block_vectors: int = 512,
    sample_vectors: int = 2000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other vectors found with a cosine similarity of at least ``min_cosine``, computed in double
    precision. ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that vector.
    Vectors that are null, empty or all zeros, contain a null or non-finite element, or have a null id match nothing.
    Vectors of different dimensions never match. Rows with the same id are treated as one vector, their maximum. Other
    columns are ignored, and empty input produces empty output.

    ``block_vectors`` sets the tile size, and any bucket with more vectors is treated as oversized. If ``hashing`` is
    omitted, the LSH parameters are fitted on at most ``sample_vectors`` vectors and then applied to all vectors.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"min_cosine must lie between 0 and 1, not at {min_cosine}.")
    with Folder.temporary(embeddings.sparkSession, "similar-vectors") as scratch:
        input_df = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        deduplicated = (
            input_df.where("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        hashing = hashing or _fit_lsh_params(input_df, min_cosine, sample_vectors)
        hashed = scratch.store(
            map_rows(
                deduplicated,
                partial(_sketch_vectors, hashing),
                ["vector"],
                _SKETCH_SCHEMA,
                ["id", "vector"],
            )
        )
        valid_df = hashed.where("length > 0")
        canonical = scratch.store(
            valid_df.groupBy("digest").agg(
                F.expr("min(id) AS id"), F.expr("count(*) AS copies")
            )
        )
        sketches = scratch.store(
            valid_df.select("id", "buckets", "signs").join(
                canonical.drop("digest"), "id"
            )
        )
        vectors = valid_df.select("id", "vector", "length")

        matches = scratch.store(
            _find_matches(sketches, vectors, min_cosine, block_vectors, scratch)
        )
        link_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(matches.select("id", "other"), scratch)
        joined = canonical.join(link_counts, "id", "left").join(
            components, "id", "left"
        )
        n_links_expr = "copies - 1 + coalesce(n_links, 0) AS n_links"
        by_digest = joined.selectExpr(
            "digest", n_links_expr, "coalesce(other, id) AS root"
        )
        grouped = input_df.select("id").join(
            valid_df.select("id", "digest").join(by_digest, "digest"), "id", "left"
        )
        columns = [
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
        ]
        return checkpoint_dataframe(
            grouped.selectExpr(*columns, "coalesce(root = id, true) AS kept")
        )


def _fit_lsh_params(
    df: DataFrame, min_cosine: float, sample_vectors: int
) -> CrossPolytope:
    """Fit LSH parameters on a sample selected by id hash, using its valid vectors of the most common dimension."""
    row_count = df.count()
    sample_key = F.expr(f"xxhash64(id) / {2**64}D + 0.5")
    oversampled = df.where(sample_key <= (2 * sample_vectors + 100) / max(row_count, 1))
    sample = (
        oversampled.orderBy(sample_key, "vector")
        .limit(sample_vectors)
        .select("vector")
        .toArrow()["vector"]
        .drop_null()
    )
    valid = [
        vector
        for vector in sample.to_numpy()
        if np.isfinite(vector).all() and vector.any()
    ]
    if not valid:
        return CrossPolytope()
    dim = statistics.mode(map(len, valid))
    return CrossPolytope.fitted(
        _normalize_vectors(
            np.stack([vector for vector in valid if len(vector) == dim])
        )[0],
        row_count,
        min_cosine,
    )


def _find_matches(
    sketches: DataFrame,
    vectors: DataFrame,
    min_cosine: float,
    block_vectors: int,
    scratch: Folder,
) -> DataFrame:
    """Return edges from ``id`` to ``other``, with partial ``n_links`` that sum to each distinct vector's matches."""
    bucket_sizes = (
        sketches.selectExpr("explode(buckets) AS bucket").groupBy("bucket").count()
    )
    shared_buckets = scratch.store(
        bucket_sizes.where("count > 1").selectExpr(
            "bucket", f"count > {block_vectors} AS is_crowded"
        )
    )
    cliques = scratch.store(
        _find_cliques(
            sketches, vectors, shared_buckets.where("is_crowded"), min_cosine, scratch
        )
    )
    with_cliques = sketches.select("id", "buckets").join(cliques, "id", "left")
    entries = with_cliques.selectExpr(
        "explode(buckets) AS bucket", "id", "coalesce(other, id) AS part"
    )
    members = scratch.store(entries.join(shared_buckets, "bucket"))
    oversized = members.where("is_crowded").selectExpr("*", "1 AS weight")
    small = members.where("NOT is_crowded")

    signs = sketches.select("id", "signs")
    prefiltered = map_tiles(
        oversized,
        signs,
        partial(_find_candidates, min_cosine),
        _BUCKET_MEMBER_SCHEMA,
        block_vectors,
        scratch,
        small,
    )
    candidates = scratch.store(prefiltered.distinct().selectExpr("*", "1 AS weight"))
    candidate_ids = scratch.store(candidates.select("id").distinct())
    payloads = _join_sketches_and_vectors(candidate_ids, sketches, vectors).select(
        "id", "vector", "buckets", "copies"
    )
    verified = map_tiles(
        candidates,
        payloads,
        partial(_verify_pairs, min_cosine),
        _MATCH_SCHEMA,
        block_vectors,
        scratch,
    )
    return verified.union(cliques)


def _join_sketches_and_vectors(
    ids: DataFrame, sketches: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Join sketches to vectors, filtering both sides to the materialized ``ids`` before the join."""
    return filter_by_ids(sketches, ids, "left_semi").join(
        filter_by_ids(vectors, ids, "left_semi"), "id"
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. Scaling first prevents overflow and underflow when squaring."""
    scales = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / scales
    norms = np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    return scaled / norms, (scales * norms)[:, 0]


def _sketch_vectors(hashing: CrossPolytope, vectors: pa.Array) -> tuple:
    """Return each vector's norm, digest, LSH buckets and sign sketch. Invalid vectors get a norm of 0 and nulls."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    norms = np.zeros(len(vectors))
    digests, buckets, signs = ([None] * len(vectors) for _ in range(3))
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        )
        if (is_valid := np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)).any():
            unit_vectors, norms[rows[is_valid]] = _normalize_vectors(matrix[is_valid])
            for row, unit_vector, *hashes in zip(
                rows[is_valid].tolist(),
                unit_vectors,
                *hashing.hash(unit_vectors),
                strict=True,
            ):
                digests[row], buckets[row], signs[row] = (
                    hashlib.sha256(unit_vector).digest()[:16],
                    *hashes,
                )
    return norms, digests, buckets, signs


def _find_cliques(
    sketches: DataFrame,
    vectors: DataFrame,
    oversized_buckets: DataFrame,
    min_cosine: float,
    scratch: Folder,
) -> DataFrame:
    """Return a match row for each clique member, with the clique's smallest id and the number of other members.

    Vectors are grouped by ``crowd``, the minimum id hash across their oversized buckets. Members of a large
    near-duplicate cluster are very likely to share this key.
    """
    if oversized_buckets.isEmpty():
        return sketches.selectExpr("id", "id AS other", "0L AS n_links").limit(0)
    entries = sketches.selectExpr("id", "explode(buckets) AS bucket").join(
        oversized_buckets, "bucket", "left_semi"
    )
    min_hashes = scratch.store(
        entries.groupBy("bucket").agg(F.expr("min(xxhash64(id)) AS draw"))
    )
    assignments = scratch.store(
        entries.join(min_hashes, "bucket")
        .groupBy("id")
        .agg(F.min("draw").alias("crowd"))
    )
    members = _join_sketches_and_vectors(
        assignments.select("id"), sketches, vectors
    ).join(assignments, "id")
    unit_vectors = scratch.store(
        members.selectExpr(
            "id", "copies", "crowd", "transform(vector, x -> x / length) AS unit"
        )
    )
    sums = (
        unit_vectors.selectExpr("crowd", "posexplode(unit)")
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy("crowd").agg(
        F.expr("array_sort(collect_list(struct(pos, total))).total AS centre")
    )

    def dot_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"

    cos_half_angle = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    thresholds = centroids.selectExpr(
        "*", f"{cos_half_angle}D * sqrt({dot_sql('centre', 'centre')}) AS least_dot"
    )
    near_centroid = unit_vectors.join(scratch.store(thresholds), "crowd").where(
        f"{dot_sql('unit', 'centre')} > least_dot"
    )
    clique_members = scratch.store(near_centroid.select("id", "copies", "crowd"))
    cliques = clique_members.groupBy("crowd").agg(
        F.expr("min(id) AS other"), F.expr("sum(copies) AS size")
    )
    return clique_members.join(scratch.store(cliques), "crowd").selectExpr(
        "id", "other", "size - copies AS n_links"
    )


def _find_candidates(min_cosine: float, tile: Tile) -> list[np.ndarray] | None:
    """Return the tile members whose sign sketch is close to that of a member with a different ``part``."""
    signs = np.stack(tile["signs"])
    candidate_pairs = (
        may_reach_cosine(min_cosine, signs[tile.left], signs[tile.right])
        & tile.open_pairs()
    )
    if not candidate_pairs.any():
        return None
    is_candidate = np.zeros(len(signs), bool)
    is_candidate[tile.left] |= candidate_pairs.any(axis=1)
    is_candidate[tile.right] |= candidate_pairs.any(axis=0)
    return [tile[name][is_candidate] for name in ("bucket", "id", "part")]


def _verify_pairs(
    min_cosine: float, tile: Tile
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return per-vector match rows for the tile's pairs that meet ``min_cosine`` and share no earlier bucket."""
    unit_vectors, _ = _normalize_vectors(np.stack(tile["vector"]))
    is_match = (
        unit_vectors[tile.left] @ unit_vectors[tile.right].T >= min_cosine
    ) & tile.open_pairs()
    if is_match.any():
        buckets = np.stack(tile["buckets"])
        is_earlier = buckets < tile["bucket"][0]
        is_match &= (
            tile.shared_items(np.nonzero(is_earlier)[0], buckets[is_earlier]) == 0
        )
    if not is_match.any():
        return None
    ids = tile["id"]
    copies = tile["copies"]
    counts = np.zeros(len(unit_vectors), np.int64)
    counts[tile.left] += is_match @ copies[tile.right]
    counts[tile.right] += copies[tile.left] @ is_match
    roots = dict(zip(*to_star_edges(*tile.ids_of(is_match)), strict=True))
    return (
        ids[counts > 0],
        np.array([roots.get(vec_id, vec_id) for vec_id in ids[counts > 0]]),
        counts[counts > 0],
    )
