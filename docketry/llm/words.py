"""Vectorised word splitting and shingling for a batch of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NO_WORD = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to unsigned 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    values = (values ^ (values >> 29)) * _HASH_MULTIPLIER
    return values ^ (values >> 32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two parallel arrays of non-negative 32-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` holds the index of its text. ``counts``
    holds the word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, minlength=len(self.counts))

    def shingles(self, size: int) -> "Shingles":
        """Return every window of ``size`` words. A shorter text has one padded window, and an empty text has none."""
        remaining = np.cumsum(self.counts)[self.owners] - np.arange(len(self.codes))
        starts = np.flatnonzero(
            (remaining >= size) | (remaining == self.counts[self.owners])
        )
        padded = np.concatenate([self.codes, np.full(size, _NO_WORD, self.codes.dtype)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, size)[starts]
        windows[np.arange(size) >= remaining[starts, None]] = _NO_WORD
        return Shingles(self.vocabulary, starts, self.owners[starts], windows)


@dataclass(frozen=True)
class Shingles:
    """The word shingles of a batch of texts, in order.

    For each shingle, ``starts`` holds the index of its first word, ``owners`` holds the index of its text, and
    ``windows`` holds its word codes.
    """

    vocabulary: pa.Array
    starts: np.ndarray
    owners: np.ndarray
    windows: np.ndarray

    def numbers(self) -> np.ndarray:
        """Return an id for each shingle, shared only by identical shingles. Ids are valid only within this batch."""
        row_bytes = self.windows.shape[1] * self.windows.itemsize
        rows = pa.Array.from_buffers(
            pa.binary(row_bytes),
            len(self.windows),
            [None, pa.py_buffer(self.windows.ravel())],
        )
        return rows.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that depends only on its words."""
        word_hashes = np.append(hash_strings(self.vocabulary), np.uint64(0))
        hashes = np.zeros(len(self.windows), np.uint64)
        for codes in self.windows.T:
            hashes = hashes * _HASH_MULTIPLIER + word_hashes[codes]
        return mix_hash(hashes)
