"""Cross-polytope hashing (Andoni et al. 2015, "Practical and Optimal LSH for Angular Distance")."""

import math
from dataclasses import dataclass, replace

import numpy as np

from docketry.llm.words import mix_hash

SIGN_BITS = 256

_MARGIN_STD_DEVS = 6
_ROTATION_STEPS = 3
_MIN_DIMENSIONS = 64
_NUM_PROBE_VERTICES = 3
_VALUES_PER_BATCH = 2**17
_BUCKETS_PER_VECTOR = 64
_CENTERING_THRESHOLD = 0.2
_PAIRS_PER_ENTRY = 20
_TRIAL_PAIRS = 400


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled fast Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result, stride = values.copy(), 1
    while stride < len(values):
        halves = result.reshape(len(values) // (2 * stride), 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
        stride *= 2
    return result


def may_reach_cosine(
    min_cosine: float, left_signs: np.ndarray, right_signs: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that may reach ``min_cosine``, given that each sign bit differs with probability angle / pi."""
    flip_prob = math.acos(min_cosine) / math.pi
    hamming_distances = np.zeros((len(left_signs), len(right_signs)), np.uint16)
    for left, right in zip(
        left_signs.view(np.uint64).T, right_signs.view(np.uint64).T, strict=True
    ):
        hamming_distances += np.bitwise_count(left[:, None] ^ right)
    return hamming_distances <= SIGN_BITS * flip_prob + _MARGIN_STD_DEVS * math.sqrt(
        SIGN_BITS * flip_prob * (1 - flip_prob) + 1
    )


@dataclass(frozen=True)
class CrossPolytope:
    """Multi-probe LSH configuration for assigning vectors to buckets.

    Each hash rotates a vector and selects the nearest cross-polytope vertex: the largest-magnitude coordinate and its
    sign. A bucket key combines ``hashes`` such hashes. In each of the ``tables`` hash tables, a vector probes its
    ``probes`` nearest buckets, starting with its own. ``last_axes`` optionally limits the axes used by the last hash,
    and ``centre`` is subtracted from vectors of matching dimension before hashing.

    With the defaults, two vectors with cosine similarity 0.95 collide with probability above 99%, but false positives
    increase with the number of vectors. Use ``fitted`` to tune the settings to a dataset's size and distribution.
    """

    tables: int = 10
    hashes: int = 3
    probes: int = 3
    seed: int = 0
    last_axes: int | None = None
    centre: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        if (
            min(self.tables, self.hashes, self.probes) < 1
            or self.probes > _NUM_PROBE_VERTICES**self.hashes
        ):
            raise ValueError(
                "tables, hashes and probes must be positive, and a hash offers three vertices to probe."
            )

    @classmethod
    def fitted(
        cls, sample: np.ndarray, num_rows: int, min_cosine: float, recall: float = 0.995
    ) -> "CrossPolytope":
        """Tune settings to reach ``recall`` at ``min_cosine`` for ``num_rows`` unit vectors distributed like ``sample``.

        The bucket count scales with the row count to keep false positives per vector constant. Hash tables are added
        until synthetic pairs at the threshold collide often enough. Real embeddings tend to share a direction, which
        skews them into a few buckets. Mean centering reduces the skew but needs more tables, so both are evaluated.
        """
        vertex_bits = _padded_dimensions(sample.shape[1]).bit_length()
        key_bits = math.log2(_BUCKETS_PER_VECTOR * num_rows)
        num_hashes = math.ceil(key_bits / vertex_bits)
        last_axes = max(
            _NUM_PROBE_VERTICES,
            round(2 ** (key_bits - vertex_bits * (num_hashes - 1) - 1)),
        )
        mean = sample.mean(axis=0)
        base_config = cls(hashes=num_hashes, last_axes=last_axes)
        configs = [base_config, replace(base_config, centre=tuple(mean.tolist()))][
            : 1 + (np.linalg.norm(mean) >= _CENTERING_THRESHOLD)
        ]
        tuned_configs = [
            config._with_enough_tables(sample, min_cosine, recall) for config in configs
        ]
        if len(tuned_configs) == 1:
            return tuned_configs[0]
        return min(
            tuned_configs,
            key=lambda config: config.tables
            * config._cost_of_a_table(sample, num_rows, min_cosine),
        )

    def hash(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit keys of the probed buckets and the packed sign bits for each unit vector.

        Keys are specific to the hash table and vector dimension. The sign bits come from ``SIGN_BITS`` rotated
        coordinates of the uncentered vector.
        """
        padded_dims = _padded_dimensions(unit_vectors.shape[1])
        centered = self._centred(unit_vectors)
        batch_size = max(
            1, _VALUES_PER_BATCH // (self.tables * self.hashes * padded_dims)
        )
        buckets, signs = [], []
        for start in range(0, len(unit_vectors), batch_size):
            rotated = _rotate_vectors(
                centered[start : start + batch_size],
                self.hashes,
                self.tables,
                2 * self.seed,
            )
            buckets.append(self._nearest_buckets(rotated, unit_vectors.shape[1]))
            (projections,) = _rotate_vectors(
                unit_vectors[start : start + batch_size],
                1,
                -(-SIGN_BITS // padded_dims),
                2 * self.seed + 1,
            )
            signs.append(
                np.packbits(
                    projections.reshape(len(projections), -1)[:, :SIGN_BITS] < 0, axis=1
                )
            )
        return np.concatenate(buckets), np.concatenate(signs).view(np.int64)

    def _centred(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (
            unit_vectors - self.centre
            if len(self.centre) == unit_vectors.shape[1]
            else unit_vectors
        )

    def _with_enough_tables(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> "CrossPolytope":
        """Return a copy with enough hash tables to reach ``recall`` on synthetic pairs at ``min_cosine``.

        Pairs are generated from the vectors nearest the center, because centering widens their angles the most.
        """
        sorted_sample = sample[
            np.argsort(np.linalg.norm(self._centred(sample), axis=1), kind="stable")
        ]
        left = sorted_sample[np.arange(_TRIAL_PAIRS) % len(sorted_sample)]
        orthogonal = np.random.default_rng(self.seed).normal(size=left.shape)
        orthogonal -= (orthogonal * left).sum(axis=1, keepdims=True) * left
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
        )
        left_keys, right_keys = (
            self.hash(vectors)[0]
            for vectors in (
                left,
                min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal,
            )
        )
        collided = (
            left_keys.reshape(-1, self.probes, 1)
            == right_keys.reshape(-1, 1, self.probes)
        ).any(axis=(1, 2))
        collision_prob = (np.count_nonzero(collided) + 1) / (len(collided) + 2)
        return replace(
            self,
            tables=max(
                self.tables, math.ceil(math.log(1 - recall, 1 - collision_prob))
            ),
        )

    def _cost_of_a_table(
        self, sample: np.ndarray, num_rows: int, min_cosine: float
    ) -> float:
        """Estimate one hash table's cost per vector: its bucket entries plus false positives, which cost far less each."""
        trial_config = replace(self, tables=CrossPolytope.tables)
        keys = trial_config.hash(sample)[0][:, :: self.probes]
        is_dissimilar = sample @ sample.T < min_cosine
        false_positives = (
            sum(
                np.count_nonzero((table_keys[:, None] == table_keys) & is_dissimilar)
                for table_keys in keys.T
            )
            / trial_config.tables
        )
        return (
            self.probes
            + self.probes**2
            * false_positives
            / len(sample) ** 2
            * num_rows
            / _PAIRS_PER_ENTRY
        )

    def _nearest_buckets(self, rotated: np.ndarray, dimensions: int) -> np.ndarray:
        """Find the buckets to probe by beam search over the hashes. A vertex's cost is its squared gap to the nearest one."""
        num_vectors = rotated.shape[1]
        keys = mix_hash(
            np.arange(self.tables, dtype=np.uint64) + np.uint64(dimensions << 32)
        )[None, :, None]
        costs = np.zeros((1, 1, 1), np.float32)
        for coordinates in (*rotated[:-1], rotated[-1, ..., : self.last_axes]):
            axes = _top_k_indices(np.abs(coordinates), _NUM_PROBE_VERTICES)
            values = np.take_along_axis(coordinates, axes, -1)
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            gaps = np.abs(values[..., :1]) - np.abs(values)
            keys = mix_hash(keys[..., None] ^ vertices[..., None, :]).reshape(
                num_vectors, self.tables, -1
            )
            costs = (costs[..., None] + gaps[..., None, :] ** 2).reshape(
                num_vectors, self.tables, -1
            )
            best_indices = _top_k_indices(-costs, self.probes)
            keys = np.take_along_axis(keys, best_indices, -1)
            costs = np.take_along_axis(costs, best_indices, -1)
        return keys.reshape(num_vectors, -1).view(np.int64)


def _padded_dimensions(dimensions: int) -> int:
    return max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())


def _rotate_vectors(
    vectors: np.ndarray, num_hashes: int, num_tables: int, seed: int
) -> np.ndarray:
    """Apply each hash's pseudorandom rotation to each vector. The result axes are (hash, vector, table, coordinate)."""
    shape = (
        _ROTATION_STEPS,
        _padded_dimensions(vectors.shape[1]),
        num_hashes,
        1,
        num_tables,
    )
    random_bits = mix_hash(
        np.arange(1, np.prod(shape) + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    rotated = np.zeros((shape[1], 1, len(vectors), 1), np.float32)
    rotated[: vectors.shape[1], 0, :, 0] = vectors.T
    for signs in np.where(random_bits & 1, np.float32(1), np.float32(-1)).reshape(
        shape
    ):
        rotated = hadamard_transform(rotated * signs)
    return np.ascontiguousarray(np.moveaxis(rotated, 0, -1))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values along the last axis, largest first. Ties go to the lowest index."""
    remaining, indices = values.copy(), []
    for _ in range(min(k, values.shape[-1])):
        indices.append(remaining.argmax(axis=-1, keepdims=True))
        np.put_along_axis(remaining, indices[-1], -np.inf, -1)
    return np.concatenate(indices, axis=-1)
