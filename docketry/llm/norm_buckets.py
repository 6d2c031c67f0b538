"""Top-k inner product search over vectors sorted by descending norm (Teflioudi, Gemulla and Mykytiuk 2015, "LEMP").

A score is the sum of weight times impact over the terms shared by a query and a document. Scaling each side by the
square root of the weight makes it an inner product whose Cauchy-Schwarz bound is tight when both have the same terms.
Bounds are computed in floating point with a tolerance and are used only for pruning; reported scores are exact integer
sums. This code runs on executors.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from docketry.llm.batches import lengths_to_offsets, chunk_ranges, expand_ranges

# Relative tolerance, well above the floating-point rounding error of any bound.
SCORE_TOLERANCE = 1e-6

_CELLS_PER_BATCH = 2**20
_BUCKET_ENTRIES, _BUCKET_LENGTH_RATIO = 2**16, 0.9


@dataclass(frozen=True)
class QueryBatch:
    """A batch of queries: their distinct ``terms``, delimited by ``offsets``, and an integer weight per term id."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of terms in each query."""
        return np.diff(self.offsets)

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each query vector."""
        return vector_norms(
            self.sizes, self.weights[self.terms], np.ones(len(self.terms))
        )

    def terms_of(self, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms of the given queries as parallel arrays of index into ``query_ids`` and term id."""
        query_indices, positions = expand_ranges(
            self.offsets[query_ids], self.sizes[query_ids]
        )
        return query_indices, self.terms[positions]


def vector_norms(
    sizes: np.ndarray, weights: np.ndarray, impacts: np.ndarray
) -> np.ndarray:
    """Compute the L2 norms of concatenated sparse vectors from their per-term weights and impacts."""
    vector_indices = np.repeat(np.arange(len(sizes)), sizes)
    return np.sqrt(
        np.bincount(
            vector_indices,
            weights * impacts.astype(np.float64) ** 2,
            minlength=len(sizes),
        )
    )


def bucket_ranges(norms: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split vectors sorted by descending norm into index ranges at each 10% drop in norm or when a bucket is full."""
    norm_bins = np.floor(np.log1p(norms) / np.log(_BUCKET_LENGTH_RATIO))
    is_start = (np.diff(norm_bins, prepend=np.nan) != 0) | (
        np.diff(lengths_to_offsets(sizes) // _BUCKET_ENTRIES) != 0
    )
    return pairwise([*np.flatnonzero(is_start).tolist(), len(norms)])


class NormBucket:
    """An inverted index over impact vectors of similar norm, with postings of ``rows`` and ``impacts`` per term."""

    def __init__(
        self,
        norms: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        num_terms: int,
    ):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        keys = terms.astype(np.int64) * len(sizes) + rows
        order = np.argsort(keys)
        self.norms = norms
        self.keys = keys[order]
        self.rows = rows[order]
        self.impacts = impacts[order]
        self.holders = np.bincount(terms, minlength=num_terms)
        self.starts = lengths_to_offsets(self.holders)
        self.largest = np.zeros(num_terms, np.int64)
        np.maximum.at(self.largest, terms, impacts)

    def candidates(
        self, queries: QueryBatch, query_ids: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs whose score upper bound reaches the query's threshold.

        A term contributes at most its weight times its maximum impact in the bucket. A query's lowest-scoring terms,
        whose bounds sum to less than half its threshold, are non-essential and their postings are skipped. Only rows
        that contain an essential term can qualify. Their remaining score is bounded both by the skipped terms' maxima
        and by Cauchy-Schwarz on the rest of the two vectors.
        """
        query_indices, terms = queries.terms_of(query_ids)
        terms = terms[
            np.lexsort((queries.weights[terms] * self.largest[terms], query_indices))
        ]
        weights = queries.weights[terms]
        max_scores = weights * self.largest[terms]
        prefix_sums = lengths_to_offsets(max_scores)
        is_skipped = (
            prefix_sums[1:]
            - prefix_sums[lengths_to_offsets(queries.sizes[query_ids])[query_indices]]
            < thresholds[query_ids][query_indices] // 2
        )
        skipped_bound = np.bincount(
            query_indices, max_scores * is_skipped, minlength=len(query_ids)
        )
        skipped_norm = np.sqrt(
            np.bincount(query_indices, weights * is_skipped, minlength=len(query_ids))
        )

        essential = np.flatnonzero(~is_skipped)
        term_indices, postings = expand_ranges(
            self.starts[terms[essential]], self.holders[terms[essential]]
        )
        pair_keys = (
            query_indices[essential][term_indices] * len(self.norms)
            + self.rows[postings]
        )
        impacts = self.impacts[postings]
        term_scores = (weights[essential][term_indices] * impacts).astype(np.float64)
        partial_scores = np.bincount(pair_keys, term_scores)
        matched_norm_sq = np.bincount(pair_keys, term_scores * impacts)

        matched_keys = np.flatnonzero(partial_scores)
        query, row = np.divmod(matched_keys, len(self.norms))
        residual_norm = np.sqrt(
            np.maximum(
                self.norms[row] ** 2 * (1 + SCORE_TOLERANCE)
                - matched_norm_sq[matched_keys],
                0,
            )
        )
        upper_bound = partial_scores[matched_keys] + np.minimum(
            skipped_bound[query], skipped_norm[query] * residual_norm
        )
        is_candidate = (
            upper_bound * (1 + SCORE_TOLERANCE) >= thresholds[query_ids][query]
        )
        return query_ids[query[is_candidate]], row[is_candidate]

    def scores(
        self, queries: QueryBatch, query_ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each (query, row) pair."""
        scores = np.zeros(len(query_ids), np.int64)
        for start, end in chunk_ranges(queries.sizes[query_ids], _CELLS_PER_BATCH):
            pair_indices, terms = queries.terms_of(query_ids[start:end])
            lookup_keys = (
                terms.astype(np.int64) * len(self.norms) + rows[start:end][pair_indices]
            )
            positions = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            term_scores = (
                queries.weights[terms]
                * self.impacts[positions]
                * (self.keys[positions] == lookup_keys)
            )
            np.add.at(scores, start + pair_indices, term_scores)
        return scores


class TopKAccumulator:
    """Track the ``top`` documents per query across the buckets seen so far, ranked by score and then id.

    ``bars`` holds each query's threshold, the minimum score that can still enter its top k. ``pairs`` counts the
    (query, document) pairs that were seen (``offered``), survived norm pruning (``in_reach``) and were scored exactly
    (``rescored``).
    """

    def __init__(
        self,
        queries: QueryBatch,
        top: int,
        thresholds: np.ndarray,
        id_type: pa.DataType,
    ) -> None:
        self.queries = queries
        self.top = top
        self.bars = thresholds.copy()
        self.pairs = Counter()
        self.best = pa.schema(
            {"query": pa.int64(), "doc_id": id_type, "score": pa.int64()}
        ).empty_table()

    def in_reach(self, norm: float) -> np.ndarray:
        """Return the queries whose threshold a vector of this norm could reach, by the Cauchy-Schwarz bound."""
        return np.flatnonzero(
            self.queries.norms * norm * (1 + SCORE_TOLERANCE) >= self.bars
        )

    def offer(
        self,
        ids: pa.Array,
        norms: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        """Search one bucket and update the top k, skipping the bucket if its maximum norm is too low for all queries."""
        queries = self.queries
        active_ids = self.in_reach(norms.max())
        self.pairs.update(
            offered=len(self.bars) * len(ids), in_reach=len(active_ids) * len(ids)
        )
        if not len(active_ids):
            return
        bucket = NormBucket(norms, sizes, terms, impacts, len(queries.weights))
        query_indices, query_terms = queries.terms_of(active_ids)
        costs = len(ids) + np.bincount(
            query_indices, bucket.holders[query_terms], minlength=len(active_ids)
        ).astype(np.int64)
        for start, end in chunk_ranges(costs, _CELLS_PER_BATCH):
            query_ids, rows = bucket.candidates(
                queries, active_ids[start:end], self.bars
            )
            scores = bucket.scores(queries, query_ids, rows)
            self.pairs.update(rescored=len(scores))
            if (is_hit := scores >= self.bars[query_ids]).any():
                self._admit(
                    pa.table(
                        [query_ids[is_hit], ids.take(rows[is_hit]), scores[is_hit]],
                        schema=self.best.schema,
                    )
                )

    def _admit(self, hits: pa.Table) -> None:
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        is_affected = np.isin(self.best["query"].to_numpy(), hits["query"].to_numpy())
        merged = (
            pa.concat_tables([self.best.filter(is_affected), hits])
            .combine_chunks()
            .sort_by(sort_keys)
        )
        query_ids = merged["query"].to_numpy()
        ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
        self.bars[query_ids[ranks == self.top - 1]] = merged["score"].to_numpy()[
            ranks == self.top - 1
        ]
        top_k_tables = [self.best.filter(~is_affected), merged.filter(ranks < self.top)]
        self.best = pa.concat_tables(top_k_tables).combine_chunks()
