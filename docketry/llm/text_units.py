"""Split text into the units used for insult detection.

A unit is a run of letters, digits and combining marks, so any punctuation or Unicode space acts as a delimiter. Runs
that are too long to be a word, or that use a script written without spaces, have no visible word boundaries. These are
split into overlapping character n-grams, one starting at each character.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from docketry.llm.batches import lengths_to_offsets, expand_ranges
from docketry.llm.words import WORD_PATTERN, Words

LONGEST_WORD, WINDOW_CHARS = 20, 8
# Scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_RUNS, _UNSPACED, _WORDS = map(
    regex.compile, (r"[\p{L}\p{N}\p{M}]+", UNSPACED_SCRIPT_PATTERN, WORD_PATTERN)
)


def get_unit_spans(word: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of each unit in a word."""
    spans = []
    for run in _RUNS.finditer(word):
        start, end = run.span()
        if end - start <= LONGEST_WORD and (
            word.isascii() or not _UNSPACED.search(word, start, end)
        ):
            spans.append((start, end))
        else:
            spans += [(pos, min(pos + WINDOW_CHARS, end)) for pos in range(start, end)]
    return spans


def split_into_units(words: Words) -> tuple[Words, np.ndarray]:
    """Split words into units, returning the units as ``Words`` and the offset of each word's first unit."""
    vocabulary = words.vocabulary.cast(pa.string())
    # Fast path: most words are a single unit, optionally followed by a period or comma.
    trimmed = pc.utf8_rtrim(vocabulary, ".,")
    is_word = pc.and_(
        pc.utf8_is_alnum(trimmed), pc.less_equal(pc.utf8_length(trimmed), LONGEST_WORD)
    )
    is_simple = pc.and_not(
        is_word, pc.match_substring_regex(trimmed, UNSPACED_SCRIPT_PATTERN)
    ).to_numpy(zero_copy_only=False)
    unit_lists = [
        [word[start:end] for start, end in get_unit_spans(word)]
        for word in vocabulary.filter(~is_simple).to_pylist()
    ]

    unit_counts = np.ones(len(vocabulary), np.int64)
    starts = np.cumsum(is_simple) - 1
    unit_counts[~is_simple] = list(map(len, unit_lists))
    starts[~is_simple] = (
        np.count_nonzero(is_simple) + lengths_to_offsets(unit_counts[~is_simple])[:-1]
    )
    split_units = pa.array(unit_lists, pa.list_(pa.string())).flatten()
    encoded = pa.concat_arrays(
        [trimmed.filter(is_simple), split_units]
    ).dictionary_encode()
    word_indices, unit_indices = expand_ranges(
        starts[words.codes], unit_counts[words.codes]
    )
    text_indices = words.owners[word_indices]
    units_per_text = np.bincount(text_indices, minlength=len(words.counts))
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[unit_indices],
        text_indices,
        units_per_text,
    ), lengths_to_offsets(unit_counts[words.codes])


def get_unit_char_offsets(
    text: str, first_unit_indices: np.ndarray, unit_indices: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the start and end character offsets in ``text`` of the given units.

    ``unit_indices`` must be ascending, and ``first_unit_indices`` holds the index of each word's first unit. A word's
    leading and trailing punctuation is included in its first and last unit, respectively.
    """
    matches, words_consumed = _WORDS.finditer(text), 0
    for unit_idx, word_idx in zip(
        unit_indices,
        np.searchsorted(first_unit_indices, unit_indices, side="right") - 1,
        strict=True,
    ):
        if word_idx >= words_consumed:
            match = next(islice(matches, word_idx - words_consumed, None))
            words_consumed = word_idx + 1
            spans = get_unit_spans(match[0]) or [(0, len(match[0]))]
        start, end = spans[span_idx := unit_idx - first_unit_indices[word_idx]]
        yield match.start() + (start if span_idx else 0), (
            match.start() + end if span_idx < len(spans) - 1 else match.end()
        )
