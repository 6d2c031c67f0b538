"""b-bit MinHash signatures of word shingles (Li and König 2010, "b-Bit Minwise Hashing")."""

import hashlib
import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import lengths_to_offsets
from docketry.llm.words import Shingles, Words, distinct_pairs, mix_hash

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, buckets array<bigint>"
)

_MARGIN_STD_DEVS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH settings, with methods to sketch texts and compare their Jaccard similarity.

    A signature stores the lowest ``bits`` bits of each of ``minima`` min-hashes, 64 bytes by default. LSH buckets are
    derived from the first ``bands * rows`` untruncated min-hashes. With the defaults, a pair exactly at the threshold
    is missed (no shared bucket, or too low an estimate) about four times in a million, and more similar pairs far less
    often.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    minima: int = 256
    bits: int = 2
    bands: int = 48
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.minima % 64 or not 0 < self.bands * self.rows <= self.minima:
            raise ValueError(
                "minima must be a multiple of 64, and enough for all rows of all bands."
            )
        if (
            self.shingle_words < 1
            or not 0 < self.similarity_percent <= 100
            or not 0 < self.bits <= 32
        ):
            raise ValueError(
                "A shingle needs a word, the similarity is 1 to 100 percent, and bits are 1 to 32."
            )

    @property
    def lowest_estimate(self) -> float:
        """The estimated similarity below which a pair is rejected without comparing its texts."""
        collision_prob = 2.0**-self.bits
        match_prob = (
            collision_prob + (1 - collision_prob) * self.similarity_percent / 100
        )
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return self.similarity_percent / 100 - _MARGIN_STD_DEVS * std_dev

    def shingles(self, texts: pa.Array) -> Shingles:
        """Return the word shingles of each text after lowercasing ASCII letters."""
        return Words.of(pc.ascii_lower(texts)).shingles(self.shingle_words)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact shingle sets as distinct (text index, shingle id) pairs."""
        shingles = self.shingles(texts)
        return distinct_pairs(shingles.owners, shingles.numbers())

    def are_linked(
        self, intersections: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Test each pair of sets against the Jaccard threshold using integer arithmetic. Empty sets never match."""
        percent = np.int64(self.similarity_percent)
        return ((100 + percent) * intersections >= percent * (sizes + other_sizes)) & (
            intersections > 0
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact size of each text's shingle set and the concatenated shingle hashes of all sets."""
        shingles = self.shingles(texts)
        shingle_ids = shingles.numbers()
        text_indices, member_ids = distinct_pairs(shingles.owners, shingle_ids)
        hash_by_id = np.empty(len(shingle_ids), np.uint64)
        hash_by_id[shingle_ids] = shingles.hashes()
        return np.bincount(text_indices, minlength=len(texts)), hash_by_id[member_ids]

    def sketch(self, texts: pa.Array) -> tuple:
        """Compute the ``SKETCH_SCHEMA`` columns for each text.

        Identical shingle sets have identical digests. An empty set has an empty signature and no buckets.
        """
        sizes, hashes = self.hashed_sets(texts)
        offsets = lengths_to_offsets(sizes)
        non_empty = sizes > 0
        digests = [
            hashlib.sha256(np.sort(hashes[a:b])).digest()[:16]
            for a, b in pairwise(offsets.tolist())
        ]
        min_hashes = self._minima(hashes, offsets[:-1][non_empty])

        def to_list_array(matrix: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                lengths_to_offsets(non_empty * matrix.shape[1]),
                matrix.ravel().view(np.int64),
            )

        return (
            sizes,
            digests,
            to_list_array(self._packed(min_hashes)),
            to_list_array(self._buckets(min_hashes)),
        )

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of estimated Jaccard similarities between the left and right signatures."""
        left, right, mismatches = (
            left.view(np.uint64),
            right.view(np.uint64),
            np.zeros((len(left), len(right)), "u2"),
        )
        for planes in self._planes_by_word():
            mismatches += np.bitwise_count(
                reduce(np.bitwise_or, (left[:, n, None] ^ right[:, n] for n in planes))
            )
        return 1 - mismatches / np.float32(self._differing_by_chance)

    def estimate_sql(self, left: str, right: str) -> str:
        """Return a SQL expression that estimates Jaccard similarity from two signature columns."""
        masks = (
            " | ".join(f"({left}[{n}] ^ {right}[{n}])" for n in planes)
            for planes in self._planes_by_word()
        )
        return f"1 - ({' + '.join(f'bit_count({mask})' for mask in masks)}) / {self._differing_by_chance}D"

    @property
    def _differing_by_chance(self) -> float:
        """The expected number of b-bit mismatches between disjoint sets, used to correct for chance collisions."""
        return self.minima * (1 - 2.0**-self.bits)

    def _planes_by_word(self) -> list[range]:
        """Return the signature indices of the bit planes for each group of 64 min-hashes."""
        num_words = self.minima // 64
        return [
            range(word, self.bits * num_words, num_words) for word in range(num_words)
        ]

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        seeds = mix_hash(
            np.arange(1, self.minima + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        values = hashes.astype(np.uint32)
        min_hashes = np.empty((self.minima, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, seeds.astype(np.uint32) | 1, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        # Rehash, because the low bits of each product correlate with those of the shingle hash in every permutation.
        return mix_hash(min_hashes.T + seeds)

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        planes = [
            np.packbits((min_hashes >> bit & 1).astype(np.uint8), axis=1)
            for bit in range(self.bits)
        ]
        return np.ascontiguousarray(np.hstack(planes)).view(np.uint64)

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = mix_hash(
                buckets ^ min_hashes[:, row : self.bands * self.rows : self.rows]
            )
        return buckets
