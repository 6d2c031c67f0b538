"""Group near-duplicate documents using b-bit MinHash LSH, verifying matches on the full shingle sets.

Only the connected components are needed, so pairs that are already connected can skip verification:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the lowest-id document in each of its LSH buckets. This takes linear time and connects
   most components.
3. Prune hot buckets, where boilerplate makes unrelated documents collide, by removing documents with too much unique
   text to match.
4. Screen buckets that still span several components in tiles, using signatures only. Cluster the candidate matches and
   verify their texts, also in tiles. Bucket sizes are not capped, so no candidate pair is lost.

Aggregates per bucket, shingle or cluster are materialized before being joined back, so Spark can split skewed keys.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import identifier
from docketry.llm.batches import map_rows, lengths_to_offsets, split_batches, text_of
from docketry.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from docketry.llm.membership import filter_by_ids
from docketry.llm.minhash import SKETCH_SCHEMA, MinHash
from docketry.llm.tiles import Tile, map_tiles
from docketry.llm.words import distinct_pairs
from docketry.session import checkpoint_dataframe
from docketry.sources.folder import Folder

_SHINGLES_PER_DOCUMENT = 512
# Above roughly this many blocks, pairwise screening of a bucket costs more than counting its documents' shingles.
_HOT_BUCKET_BLOCKS = 8


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_documents: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the connected component, and that document is marked as ``kept``. Null and
    blank texts have no shingles and never match. A text shorter than one shingle counts as a single shingle, and long
    texts are not truncated. Rows with the same id are treated as one document that can match on any of their texts.
    Rows with a null id never match and are always kept. Other columns are ignored, and empty input produces empty
    output. ``block_documents`` only controls the tile size.
    """
    with Folder.temporary(docs.sparkSession, "near-duplicates") as scratch:
        rows = docs.selectExpr("bigint(doc_id) AS id", f"{text_of('text')} AS text")
        sketches = scratch.store(
            map_rows(rows, minhash.sketch, ["text"], SKETCH_SCHEMA, ["id"])
        )
        valid = sketches.where("id IS NOT NULL AND n_shingles > 0")
        deduped = scratch.store(
            valid.groupBy(*valid.drop("id").columns).agg(F.min("id").alias("id"))
        )
        exact_edges = (
            valid.select("digest", "id")
            .join(deduped.selectExpr("digest", "id AS other"), "digest")
            .drop("digest")
        )

        near_edges = _find_duplicate_edges(
            deduped, rows, minhash, block_documents, scratch
        )
        components = connected_components(
            exact_edges.distinct().union(near_edges), scratch
        )
        grouped = sketches.select("id", "n_shingles").join(components, "id", "left")
        columns = [
            "id AS doc_id",
            "n_shingles",
            "coalesce(other, id) AS component_id",
            "other IS NULL AS kept",
        ]
        return checkpoint_dataframe(grouped.selectExpr(*columns))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, with all its columns.

    If several rows share that id, keep the one whose text sorts last.
    """
    groups = (
        group_near_duplicates(docs, minhash)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = checkpoint_dataframe(groups.where("NOT kept OR count > 1"))
    columns = [identifier(name) for name in docs.columns]
    unique_docs = filter_by_ids(docs, duplicates.select("doc_id"), "left_anti").select(
        *columns
    )
    if (repeated_ids := duplicates.where("kept").select("doc_id")).isEmpty():
        return unique_docs
    max_row = F.max_by(
        F.struct(*columns), F.struct("text", F.to_json(F.struct(*columns)))
    ).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )


def _find_duplicate_edges(
    sketches: DataFrame,
    rows: DataFrame,
    minhash: MinHash,
    block_documents: int,
    scratch: Folder,
) -> DataFrame:
    """Return verified edges that yield the same connected components as verifying every candidate pair."""
    doc_buckets = sketches.selectExpr("id", "explode(buckets) AS bucket")
    id_ranges = doc_buckets.groupBy("bucket").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    shared_buckets = scratch.store(
        id_ranges.where("first_id < last_id").drop("last_id")
    )
    candidates = scratch.store(doc_buckets.join(shared_buckets, "bucket"))
    candidate_ids = candidates.select("id").distinct()
    signatures = scratch.store(
        sketches.select("id", "n_shingles", "signature").join(
            candidate_ids, "id", "left_semi"
        )
    )
    texts = scratch.store(
        filter_by_ids(rows, signatures.select("id"), "left_semi").distinct()
    )

    components = connected_components(
        _link_to_bucket_representatives(candidates, signatures, texts, minhash), scratch
    )
    labeled = candidates.join(components, "id", "left").selectExpr(
        "bucket", "id", "coalesce(other, id) AS part"
    )
    members = _prune_hot_buckets(
        scratch.store(labeled),
        texts,
        minhash,
        _HOT_BUCKET_BLOCKS * block_documents,
        scratch,
    )

    weighted = members.selectExpr("*", "1 AS weight")
    block_shingles = block_documents * _SHINGLES_PER_DOCUMENT
    candidate_edges = map_tiles(
        weighted,
        signatures,
        partial(_find_candidate_edges, minhash),
        EDGE_SCHEMA,
        block_documents,
        scratch,
    )
    groups = _group_candidates(
        candidate_edges, members, signatures, minhash.bands * block_shingles, scratch
    )
    return components.union(
        map_tiles(
            groups,
            texts,
            partial(_verify_edges, minhash),
            EDGE_SCHEMA,
            block_shingles,
            scratch,
        )
    )


def _link_to_bucket_representatives(
    candidates: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges from each document to the lowest id in each of its buckets.

    Only pairs whose estimated similarity meets the threshold are verified.
    """

    def join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        left = lookup.select("id", column)
        right = lookup.selectExpr("id AS other", f"{column} AS other_{column}")
        return pairs.join(left, "id").join(right, "other")

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in split_batches(batches, "text"):
            text_indices, shingle_ids = minhash.sets(
                pa.concat_arrays([pairs["text"], pairs["other_text"]])
            )
            sizes, other_sizes = np.bincount(
                text_indices, minlength=2 * len(pairs)
            ).reshape(2, -1)
            union_sizes = np.bincount(
                distinct_pairs(text_indices % len(pairs), shingle_ids)[0],
                minlength=len(pairs),
            )
            is_match = minhash.are_linked(
                sizes + other_sizes - union_sizes, sizes, other_sizes
            )
            yield pairs.select(["id", "other"]).filter(is_match)

    pairs = (
        candidates.where("id != first_id")
        .selectExpr("id", "first_id AS other")
        .distinct()
    )
    estimate = minhash.estimate_sql("signature", "other_signature")
    likely_pairs = join_both_sides(pairs, signatures, "signature").where(
        f"100 * ({estimate}) >= {minhash.similarity_percent}"
    )
    return join_both_sides(
        likely_pairs.select("id", "other"), texts, "text"
    ).mapInArrow(verify_pairs, EDGE_SCHEMA)


def _prune_hot_buckets(
    members: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    max_components: int,
    scratch: Folder,
) -> DataFrame:
    """Remove documents from hot buckets if they cannot reach the similarity threshold with another component there.

    A match requires at least ``similarity_percent`` percent of a document's shingles to occur in other components,
    which a single linear-time count can rule out.
    """
    hot_buckets = scratch.store(
        members.groupBy("bucket")
        .agg(F.count_distinct("part").alias("n"))
        .where(f"n > {max_components}")
    )
    if hot_buckets.isEmpty():
        return members

    def hash_shingles(texts: pa.Array) -> tuple:
        sizes, hashes = minhash.hashed_sets(texts)
        return sizes, pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), hashes.view(np.int64)
        )

    hot_members, other_members = (
        members.join(hot_buckets, "bucket", how) for how in ("left_semi", "left_anti")
    )
    documents = hot_members.select("id", "part").distinct().join(texts, "id")
    shingle_sets = map_rows(
        documents,
        hash_shingles,
        ["text"],
        "size bigint, shingles array<bigint>",
        ["id", "part"],
    )
    shingles = shingle_sets.selectExpr(
        "id", "part", "size", "explode(shingles) AS shingle"
    )
    shared = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(part) < max(part) AS shared"))
        .where("shared")
    )
    shared_counts = (
        shingles.join(scratch.store(shared), "shingle", "left_semi")
        .groupBy("id", "size")
        .count()
    )
    eligible = shared_counts.where(
        f"100 * count >= {minhash.similarity_percent} * size"
    )
    return scratch.store(
        other_members.unionByName(hot_members.join(eligible, "id", "left_semi"))
    )


def _group_candidates(
    candidate_edges: DataFrame,
    members: DataFrame,
    signatures: DataFrame,
    max_weight: int,
    scratch: Folder,
) -> DataFrame:
    """Cluster documents by their candidate edges and assign them to groups for text verification.

    Each cluster normally forms one group, so a text is shuffled once rather than once per band. A cluster above
    ``max_weight`` may be a long chain in which most pairs share no bucket, so it is verified per bucket instead.
    """
    clusters = connected_components(candidate_edges, scratch)
    cluster_members = clusters.selectExpr(
        "other AS cluster", "explode(array(id, other)) AS id"
    ).distinct()
    weights = signatures.selectExpr(
        "id", f"greatest(n_shingles, {_SHINGLES_PER_DOCUMENT}) AS weight"
    )
    weighted = scratch.store(cluster_members.join(weights, "id"))
    size_flags = weighted.groupBy("cluster").agg(
        F.expr(f"sum(weight) > {max_weight} AS is_large")
    )
    joined = weighted.join(scratch.store(size_flags), "cluster").join(members, "id")
    groups = joined.selectExpr(
        "IF(is_large, bucket, cluster) AS bucket", "id", "part", "weight"
    )
    return scratch.store(groups.distinct())


def _find_candidate_edges(
    minhash: MinHash, tile: Tile
) -> tuple[np.ndarray, np.ndarray] | None:
    signatures = np.stack(tile["signature"])
    estimates = minhash.estimates(signatures[tile.left], signatures[tile.right])
    is_candidate = (estimates >= minhash.lowest_estimate) & tile.open_pairs()
    return to_star_edges(*tile.ids_of(is_candidate)) if is_candidate.any() else None


def _verify_edges(minhash: MinHash, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    text_indices, shingle_ids = minhash.sets(pa.array(tile["text"], pa.large_string()))
    sizes = np.bincount(text_indices, minlength=len(tile["id"]))
    intersections = tile.shared_items(text_indices, shingle_ids)
    is_match = minhash.are_linked(
        intersections, sizes[tile.left, None], sizes[tile.right]
    )
    return to_star_edges(*tile.ids_of(is_match & tile.open_pairs()))
