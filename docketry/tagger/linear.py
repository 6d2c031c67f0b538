"""Numerical routines for the linear tagger. They run inside tasks, on one Arrow batch at a time.

A token's score for each tag is the sum of one weight row per hashed feature, plus its word vector multiplied by the
last rows of the weight matrix. With L labels, tag 0 is outside, tags 1 to L are begin tags and the rest are inside tags.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.tagger.lexicon import Lexicon

WEIGHTS_SCHEMA = "feature int, weights array<float>, squared_gradient float"
EMPTY_WEIGHTS = pa.schema(
    {
        "feature": pa.int32(),
        "weights": pa.list_(pa.float32()),
        "squared_gradient": pa.float32(),
    }
).empty_table()

_TOKENS_PER_CHUNK = 100_000
_TOKENS_PER_UPDATE = 128
# Small enough that the tokens' weight rows stay in the CPU cache while they are summed.
_TOKENS_PER_SUM = 128


class FeatureLayout(NamedTuple):
    """The shape of a model. Each feature is a tuple of (distance from the token, attribute index, hash table size)."""

    features: tuple[tuple[int, int, int], ...]
    dimension: int
    tags: tuple[str, ...]

    @property
    def rows(self) -> int:
        """The number of weight rows: each feature's hash table and padding row, then one row per vector dimension."""
        return (
            sum(table_size + 1 for _, _, table_size in self.features) + self.dimension
        )


class TokenFeatures(NamedTuple):
    """Token features for a batch of documents, which start at ``offsets``.

    ``rows`` holds weight row indices, shaped (features, tokens). ``words`` holds each token's index into ``vectors``.
    """

    offsets: np.ndarray
    rows: np.ndarray
    words: np.ndarray
    vectors: np.ndarray


def _lists_to_matrix(lists: pa.Array, num_rows: int) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(num_rows, len(values) // max(num_rows, 1))


def _get_document_lengths(encoded: pa.StructArray) -> np.ndarray:
    return pc.list_value_length(encoded.field("words")).fill_null(0).to_numpy()


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors, so that one learning rate suits any vector table."""
    finite = np.where(np.isfinite(vectors), vectors, 0)
    return finite / np.maximum(
        np.linalg.norm(finite, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def iter_chunks(encoded: pa.StructArray) -> Iterator[slice]:
    """Split a batch into chunks of whole documents, to limit memory use when documents are long."""
    return iter_chunks_by_length(_get_document_lengths(encoded))


def iter_chunks_by_length(lengths: np.ndarray) -> Iterator[slice]:
    """Return the same slices as ``iter_chunks``, given each document's token count."""
    _, starts = np.unique(np.cumsum(lengths) // _TOKENS_PER_CHUNK, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(lengths)])


def unpack_features(
    encoded: pa.StructArray, layout: FeatureLayout, lexicon: Lexicon
) -> TokenFeatures:
    """Convert encoded documents to token features."""
    keys = pc.list_flatten(encoded.field("words")).dictionary_encode()
    buckets = _lists_to_matrix(encoded.field("buckets"), len(keys))
    vectors = lexicon.vectors(keys.dictionary.to_numpy())
    return build_context_features(
        _get_document_lengths(encoded),
        buckets,
        keys.indices.to_numpy(),
        vectors,
        layout,
    )


def build_context_features(
    lengths: np.ndarray,
    buckets: np.ndarray,
    word_indices: np.ndarray,
    vectors: np.ndarray,
    layout: FeatureLayout,
) -> TokenFeatures:
    """Build context window features from hash buckets. Positions outside a document use the table's padding row."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    rows = np.empty((len(layout.features), len(word_indices)), np.intp)
    buckets_by_attribute = np.ascontiguousarray(buckets.T)
    table_offset = 0
    for feature_index, (distance, attribute_index, table_size) in enumerate(
        layout.features if len(word_indices) else ()
    ):
        rows[feature_index] = table_offset + np.roll(
            buckets_by_attribute[attribute_index], -distance
        )
        for boundary_distance in range(abs(distance)):
            boundary_tokens = (
                offsets[:-1] + boundary_distance
                if distance < 0
                else offsets[1:] - 1 - boundary_distance
            )
            rows[feature_index, boundary_tokens[lengths > boundary_distance]] = (
                table_offset + table_size
            )
        table_offset += table_size + 1
    return TokenFeatures(offsets, rows, word_indices, _normalize_vectors(vectors))


def _compute_vector_scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply vectors by the last weight rows, in float64 so that rounding does not depend on a vector's position."""
    vector_weights = weights[len(weights) - vectors.shape[1] :]
    return (
        vectors.astype(np.float64)
        .dot(vector_weights.astype(np.float64))
        .astype(np.float32)
    )


def _sum_weight_rows(
    weights: np.ndarray, rows: np.ndarray, initial_scores: np.ndarray
) -> np.ndarray:
    """Sum each token's initial score and the weight rows indexed by ``rows``, in feature order."""
    terms = weights.take(rows, axis=0)
    terms[0] += initial_scores
    return np.add.reduce(terms)


@lru_cache(maxsize=_TOKENS_PER_UPDATE)
def _get_token_indices(features: int, tokens: int) -> np.ndarray:
    """Return the token index of each entry in a flattened (features, tokens) array."""
    return np.tile(np.arange(tokens), features)


def _compute_squared_norms(gradient: np.ndarray) -> np.ndarray:
    """Return each row's squared L2 norm, excluding the last column, which does not correspond to a tag."""
    tag_gradient = gradient[:, :-1]
    return np.einsum("ij,ij->i", tag_gradient, tag_gradient)


def _whole_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one item per row, so that NumPy copies rows as blocks instead of element by element."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")[:, 0]


def upsert_weights(table: pa.Table, updates: pa.Table) -> pa.Table:
    """Upsert rows into a weights table by ``feature`` and return the result sorted by that key."""
    unchanged = table.filter(
        np.isin(table["feature"].to_numpy(), updates["feature"].to_numpy(), invert=True)
    )
    return pa.concat_tables(
        part.cast(EMPTY_WEIGHTS.schema) for part in (unchanged, updates)
    ).sort_by("feature")


class Weights:
    """A model's weight matrix, with the accumulated squared gradient that sets each row's step size (AdaGrad).

    The accumulator is stored as the last column, so that one memory access fetches all of a row's state.
    """

    def __init__(self, layout: FeatureLayout, table: pa.Table):
        self.layout = layout
        self._vector_rows = np.arange(layout.rows - layout.dimension, layout.rows)
        self._values = np.zeros((layout.rows, len(layout.tags) + 1), np.float32)
        self._values[:, -1] = 1
        self._updated = np.zeros(len(self._values), bool)
        self._places = np.zeros(len(self._values), np.intp)
        self._whole_rows = _whole_rows(self._values)
        if table:
            rows = table["feature"].to_numpy()
            self._values[rows, :-1] = _lists_to_matrix(table["weights"], len(rows))
            self._values[rows, -1] = table["squared_gradient"].to_numpy()

    def scores(self, tokens: TokenFeatures) -> np.ndarray:
        """Return each token's score for each tag."""
        scores = _compute_vector_scores(tokens.vectors, self._values).take(
            tokens.words, axis=0
        )
        for start in range(0, len(scores), _TOKENS_PER_SUM):
            block = slice(start, start + _TOKENS_PER_SUM)
            scores[block] = _sum_weight_rows(
                self._values, tokens.rows[:, block], scores[block]
            )
        return scores[:, :-1]

    def learn(
        self,
        tokens: TokenFeatures,
        tags: np.ndarray,
        learning_rate: float,
        order: np.ndarray,
        step_offsets: Sequence[int] = (0,),
    ) -> None:
        """Run mini-batch gradient descent on the softmax loss of the gold ``tags``, visiting tokens in ``order``.

        ``step_offsets`` holds the positions in ``order`` at which steps start. A mini-batch never spans two steps.
        """
        rows = tokens.rows.take(order, axis=1)
        word_indices = tokens.words[order]
        tags = tags[order]
        for step_start, step_stop in pairwise([*step_offsets, len(order)]):
            for batch_start in range(step_start, step_stop, _TOKENS_PER_UPDATE):
                batch = slice(
                    batch_start, min(batch_start + _TOKENS_PER_UPDATE, step_stop)
                )
                self._update(
                    rows[:, batch],
                    tokens.vectors.take(word_indices[batch], axis=0),
                    tags[batch],
                    learning_rate,
                )

    def _update(
        self,
        rows: np.ndarray,
        vectors: np.ndarray,
        tags: np.ndarray,
        learning_rate: float,
    ) -> None:
        active_rows, inverse, singleton_tokens = self._touched(rows)
        values = self._values.take(active_rows, axis=0)
        error = _sum_weight_rows(
            values, inverse.reshape(rows.shape), _compute_vector_scores(vectors, values)
        )
        error[:, -1] = -np.inf
        flat_error = error.ravel()
        error_offsets = np.arange(0, error.size, error.shape[1])
        error -= flat_error.take(error_offsets + error.argmax(axis=1))[:, None]
        np.exp(flat_error, out=flat_error)
        error /= np.add.reduce(error[:, :-1], axis=1, keepdims=True)
        flat_error[error_offsets + tags] -= 1

        # Most rows are used by one token, so their gradient is its error. They all map to a dummy first row of inputs.
        num_singletons = len(singleton_tokens)
        inputs = np.zeros(
            (1 + len(active_rows) - num_singletons, len(tags)), np.float32
        )
        input_offsets = np.zeros(len(active_rows), np.intp)
        input_offsets[num_singletons:] = np.arange(len(tags), inputs.size, len(tags))
        inputs.ravel()[
            input_offsets.take(inverse) + _get_token_indices(*rows.shape)
        ] = 1
        inputs[len(inputs) - vectors.shape[1] :] = vectors.T
        gradient = np.empty_like(values)
        error.take(singleton_tokens, axis=0, out=gradient[:num_singletons], mode="clip")
        np.matmul(inputs[1:], error, out=gradient[num_singletons:])

        squared_gradient = values[:, -1] + np.concatenate(
            [
                _compute_squared_norms(error).take(singleton_tokens),
                _compute_squared_norms(gradient[num_singletons:]),
            ]
        )
        gradient *= (learning_rate / np.sqrt(squared_gradient))[:, None]
        values -= gradient
        values[:, -1] = squared_gradient
        self._set(active_rows, values)
        self._updated[active_rows] = True

    def _touched(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate ``rows`` without sorting, and return the distinct weight rows and the inverse indices.

        Singleton rows (used by one token) come first and vector rows last. The third result is each singleton's token.
        """
        flat_rows = rows.ravel()
        positions = np.arange(rows.size)
        self._places[flat_rows] = positions
        representatives = self._places.take(flat_rows)
        counts = np.bincount(representatives)
        ranks = np.empty_like(positions)
        (singletons,), (shared,) = (counts == 1).nonzero(), (counts > 1).nonzero()
        unique_positions = np.concatenate([singletons, shared])
        ranks[unique_positions] = positions[: len(unique_positions)]
        active_rows = np.concatenate(
            [flat_rows.take(unique_positions), self._vector_rows]
        )
        return (
            active_rows,
            ranks.take(representatives),
            _get_token_indices(*rows.shape).take(singletons),
        )

    def _set(self, rows: np.ndarray, values: np.ndarray) -> None:
        self._whole_rows.put(rows, values.view(self._whole_rows.dtype))

    def changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, weights and squared gradients of the rows updated by ``learn``."""
        rows = np.flatnonzero(self._updated)
        values = self._values.take(rows, axis=0)
        return rows, values[:, :-1], values[:, -1]

    def return_to(self, snapshot: "Weights") -> None:
        """Roll back all updates, restoring the changed rows from an earlier copy of the weights."""
        rows = np.flatnonzero(self._updated)
        self._set(rows, snapshot._values.take(rows, axis=0))
        self._updated[rows] = False


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each document, where an inside tag must continue the same label."""
    num_labels = scores.shape[1] // 2
    begin = slice(1, 1 + num_labels)
    inside = slice(1 + num_labels, None)

    # If a token's outside score exceeds every entity score plus its possible gain on the next token, the token is
    # outside on the best path. Decoding restarts after such tokens, so even long documents take few iterations.
    continuation_gain = np.maximum(scores[1:, inside] - scores[1:, begin], 0)
    entity_upper_bound = (
        np.maximum(scores[:-1, begin], scores[:-1, inside]) + continuation_gain
    ).max(axis=1, initial=-np.inf)
    is_segment_start = np.zeros(len(scores), bool)
    is_segment_start[1:] = scores[:-1, 0] > entity_upper_bound
    is_segment_start[offsets[offsets < len(scores)]] = True
    positions = np.arange(len(scores))
    timesteps = positions - np.maximum.accumulate(
        np.where(is_segment_start, positions, 0)
    )
    indices_by_timestep = np.split(
        np.argsort(timesteps, kind="stable"), np.cumsum(np.bincount(timesteps))[:-1]
    )

    path_scores = scores.copy()
    path_scores[is_segment_start, inside] = -np.inf
    for indices in indices_by_timestep[1:]:
        previous = path_scores[indices - 1]
        path_scores[indices, inside] += np.maximum(
            previous[:, begin], previous[:, inside]
        ) - previous.max(axis=1, keepdims=True)
    tags = path_scores.argmax(axis=1)
    for indices in reversed(indices_by_timestep[1:]):
        predecessors = indices[tags[indices] > num_labels] - 1
        inside_tags = tags[predecessors + 1]
        tags[predecessors] = np.where(
            path_scores[predecessors, inside_tags]
            > path_scores[predecessors, inside_tags - num_labels],
            inside_tags,
            inside_tags - num_labels,
        )
    return tags


def tags_to_token_ranges(
    tags: np.ndarray, offsets: np.ndarray, labels: tuple[str, ...]
) -> pa.ListArray:
    """Convert well-formed tags to a list of ``token_start``, ``token_end`` and ``label`` structs per document."""
    starts = np.flatnonzero((tags > 0) & (tags <= len(labels)))
    boundaries = np.append(np.flatnonzero(tags <= len(labels)), len(tags))
    ends = boundaries[np.searchsorted(boundaries, starts, side="right")]
    document_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
    fields = {
        "token_start": pa.array(starts - document_starts, pa.int32()),
        "token_end": pa.array(ends - document_starts, pa.int32()),
        "label": pa.array(labels, pa.string()).take(tags[starts] - 1),
    }
    ranges = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), ranges
    )
