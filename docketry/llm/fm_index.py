"""A bidirectional FM-index over a shard of a vocabulary, and search schemes for one error. This runs inside tasks.

The words stand in one circular text, each after a delimiter. A pattern is known by two intervals of suffix ranks: its
own in that text, and its mirror image's in the reversed text. Wavelet matrices over the two Burrows-Wheeler transforms
keep both in step, so a pattern can grow at either end (Schnattinger, Ohlebusch and Gog 2012; Lam et al. 2009). All
patterns of a shard grow together, as arrays.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import lengths_to_offsets

LEFT, RIGHT = 0, 1
DELIMITER = 0

# The rows of an array of searches, after the first rank of the interval that grows to the LEFT and of the one that
# grows to the RIGHT: the intervals' size, the number of the search, and the place in the text of its next symbol.
_SIZE, _SEARCH, _PLACE = 2, 3, 4
_STEP = {LEFT: -1, RIGHT: 1}


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of a circular text, in the order of at least the ``depth`` symbols that begin there."""
    keys, compared = text.astype(np.int64), 1
    while True:
        while compared < depth and (base := int(keys.max()) + 1) < 2**31:
            keys = keys * base + np.roll(keys, -compared)
            compared = 2 * compared
        order = np.argsort(keys)
        ranks = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        if compared >= depth or ranks[-1] == len(text) - 1:
            return order
        keys[order] = ranks


class _WaveletMatrix:
    """The symbols before the sorted suffixes of a text, split by one bit after another, the highest first."""

    def __init__(self, symbols: np.ndarray) -> None:
        first_ranks = lengths_to_offsets(np.bincount(symbols))[:-1]
        self.levels = []
        for shift in reversed(range(max(int(symbols.max()).bit_length(), 1))):
            is_zero = (symbols >> shift) & 1 == 0
            self.levels.append((shift, lengths_to_offsets(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # Equal symbols now stand together. This leads from there to the ranks of the suffixes that begin with them.
        runs = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.to_rank = first_ranks
        self.to_rank[symbols[runs]] -= runs

    def narrow(
        self, low: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Put a symbol before each interval: the new one's start and size, and the suffixes after smaller symbols."""
        high, smaller = low + size, 0
        for shift, zeros in self.levels:
            is_one = (symbols >> shift) & 1 == 1
            low_zeros = zeros[low]
            high_zeros = zeros[high]
            smaller = smaller + is_one * (high_zeros - low_zeros)
            low = np.where(is_one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(is_one, zeros[-1] + high - high_zeros, high_zeros)
        return low + self.to_rank[symbols], high - low, smaller

    def symbols_in(
        self, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Every distinct symbol that stands before each interval, with the interval's number."""
        high, owners, symbols = (
            low + size,
            np.arange(len(low)),
            np.zeros(len(low), np.int64),
        )
        for shift, zeros in self.levels:
            low, high = (
                np.concatenate([zeros[end], zeros[-1] + end - zeros[end]])
                for end in (low, high)
            )
            owners, symbols = np.tile(owners, 2), np.concatenate(
                [symbols, symbols | 1 << shift]
            )
            low, high, owners, symbols = (
                values[low < high] for values in (low, high, owners, symbols)
            )
        return owners, symbols


class VocabularyIndex:
    """The index of some distinct, non-empty words."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        numbered = np.cumsum(np.bincount(letters) > 0).astype(np.int32)[letters]
        text = np.insert(numbered, lengths_to_offsets(self.lengths)[:-1], DELIMITER)
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1
        self.text = np.append(text, DELIMITER)

        mirrored = text[::-1]
        depth = int(self.lengths.max()) + 2
        order = build_suffix_array(text, depth)
        self.wavelets = _WaveletMatrix(text[order - 1]), _WaveletMatrix(
            mirrored[build_suffix_array(mirrored, depth) - 1]
        )
        # Suffixes that begin with the delimiter come first, so a whole word's rank tells which word it is.
        self.word_at_rank = np.searchsorted(self.starts, order[: len(words)] + 1)

    def one_edit_away(
        self, words: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of the numbered ``words`` and a word that it becomes by one deletion or replacement.

        The edit lies at a place from ``first`` to before ``last``, within one half of the word. The other half is
        matched exactly, outwards to its delimiter; then the search turns round and crosses the edit. Of a run of equal
        letters only the last may be deleted, so each pair has one place.
        """
        in_right_half = first >= self.lengths[words] // 2
        found = []
        for side, searches in (
            (RIGHT, np.flatnonzero(in_right_half)),
            (LEFT, np.flatnonzero(~in_right_half)),
        ):
            turn = self.starts[words] + (first if side == RIGHT else last - 1)
            states = np.zeros((5, len(searches)), np.int64)
            states[_SIZE], states[_SEARCH], states[_PLACE] = (
                len(self.text) - 1,
                searches,
                turn[searches] - _STEP[side],
            )
            anchored = self._match_to_delimiter(states, 1 - side, at_least=2)
            anchored[_PLACE] = turn[anchored[_SEARCH]]
            edited = np.hstack(
                [states[:, :0], *self._edits(anchored, side, last - first)]
            )
            found.append(self._match_to_delimiter(edited, side, at_least=1))
        matches = np.hstack(found)
        return words[matches[_SEARCH]], self.word_at_rank[matches[LEFT]]

    def _extend(self, states: np.ndarray, side: int, symbols: np.ndarray) -> np.ndarray:
        """Add a symbol to one side of each pattern, in place of the word's next one."""
        grown = states.copy()
        grown[side], grown[_SIZE], smaller = self.wavelets[side].narrow(
            states[side], states[_SIZE], symbols
        )
        grown[1 - side] += smaller
        grown[_PLACE] += _STEP[side]
        return grown

    def _match_to_delimiter(
        self, states: np.ndarray, side: int, at_least: int
    ) -> np.ndarray:
        """Follow each word exactly to its end on one side, for as long as its pattern occurs often enough."""
        arrived = [states[:, :0]]
        while states.size:
            symbols = self.text[states[_PLACE]]
            states = self._extend(states, side, symbols)
            occurs = states[_SIZE] >= at_least
            arrived.append(states[:, occurs & (symbols == DELIMITER)])
            states = states[:, occurs & (symbols != DELIMITER)]
        return np.hstack(arrived)

    def _edits(
        self, states: np.ndarray, side: int, widths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Walk exact patterns over their next places, and branch off every deletion and every replacement that occurs.

        A pattern that occurs only once is in no other word than its own, so its walk ends.
        """
        walked = 0
        while states.size:
            own = self.text[states[_PLACE]]
            skipped = states[:, own != self.text[states[_PLACE] + 1]]
            skipped[_PLACE] += _STEP[side]
            yield skipped

            owners, symbols = self.wavelets[side].symbols_in(
                states[side], states[_SIZE]
            )
            differs = (symbols != own[owners]) & (symbols != DELIMITER)
            yield self._extend(states[:, owners[differs]], side, symbols[differs])

            states = self._extend(states, side, own)
            walked = walked + 1
            states = states[
                :, (states[_SIZE] >= 2) & (widths[states[_SEARCH]] > walked)
            ]
