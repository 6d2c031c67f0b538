"""Split a batch of texts into lines, and compute per-line boilerplate features and per-text counts."""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.words import Words, hash_strings

# The weight of each line feature before training. Features range from 0 to 1, and positive weights indicate boilerplate.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "length": -1.5,
    "word_length": 0.0,
    "with_symbols": 5.0,
    "without_letters": 4.0,
    "upper_case": 3.0,
    "capitalised": 1.5,
    "exclaimed": 2.0,
    "stuttered": 8.0,
    "repeated_words": 1.0,
    "repeated_line": 4.0,
    "ends_sentence": -1.5,
    "notice": 6.0,
}
REPEAT_WINDOW = 5
WORD_BUCKETS = 2**16

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# A heuristic for notices when no labels are available. Training learns notices in any language from word features.
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|©|(licensed|released) under|privacy policy|terms of (use|service)"
    r"|(uses?|accept( all)?) cookies|enable javascript|subscribe to|skip to (main )?content"
)
_WORDS_PER_NOTICE = 20
_LONG_LINE_WORDS, _LONG_WORD_CHARS = 30, 12


@dataclass(frozen=True)
class Lines:
    """Lines with at least one word, each with its text index, line number, word character count, and features.

    ``contents`` holds the line strings, ``buckets`` the hash buckets of their words, and ``sizes`` the words per line.
    ``counts`` holds, for each text, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    """

    owners: np.ndarray
    numbers: np.ndarray
    chars: np.ndarray
    features: np.ndarray
    contents: pa.Array
    sizes: np.ndarray
    buckets: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on newlines and compute the line features. ``texts`` must not contain nulls."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        text_ids = pc.list_parent_indices(line_lists).to_numpy()
        words = Words.of(lines)

        def sum_per_line(vocabulary_values: pa.Array) -> np.ndarray:
            return words.totals(
                vocabulary_values.to_numpy(zero_copy_only=False)[words.codes]
            )

        def matches_regex(values: pa.Array, pattern: str) -> np.ndarray:
            return pc.match_substring_regex(values, pattern).to_numpy(
                zero_copy_only=False
            )

        symbol_counts = pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        line_stats = {
            "n_words": words.counts,
            "word_chars": sum_per_line(pc.utf8_length(words.vocabulary)),
            "n_symbols": sum_per_line(symbol_counts),
            "n_dup_lines": _flag_duplicate_lines(lines, text_ids) & (words.counts > 0),
            "n_repeat_words": words.totals(
                _flag_repeated_ngrams(words, text_ids, len(texts))
            ),
        }
        sizes = np.maximum(words.counts, 1)
        features = {
            "constant": np.ones(len(lines)),
            "length": np.minimum(np.log(sizes) / np.log(_LONG_LINE_WORDS), 1),
            "word_length": np.minimum(
                line_stats["word_chars"] / sizes / _LONG_WORD_CHARS, 1
            ),
            "with_symbols": sum_per_line(pc.greater(symbol_counts, 0)) / sizes,
            "without_letters": 1
            - sum_per_line(pc.match_substring_regex(words.vocabulary, r"\pL")) / sizes,
            "upper_case": sum_per_line(pc.utf8_is_upper(words.vocabulary)) / sizes,
            "capitalised": sum_per_line(pc.utf8_is_title(words.vocabulary)) / sizes,
            "exclaimed": sum_per_line(pc.ends_with(words.vocabulary, "!")) / sizes,
            "stuttered": words.totals(
                np.diff(words.owners << 32 | words.codes, prepend=-1) == 0
            )
            / sizes,
            "repeated_words": line_stats["n_repeat_words"] / sizes,
            "repeated_line": line_stats["n_dup_lines"],
            "ends_sentence": matches_regex(lines, r"""[.?…。]["')»”]?\s*$"""),
            "notice": np.minimum(
                _WORDS_PER_NOTICE
                * pc.count_substring_regex(lines, _NOTICE_PATTERN).to_numpy()
                / sizes,
                1,
            ),
        }
        counts = {
            name: np.bincount(text_ids, values, len(texts)).astype(np.int64)
            for name, values in line_stats.items()
        }
        non_empty = np.flatnonzero(words.counts)
        line_numbers = non_empty - np.searchsorted(text_ids, text_ids[non_empty])
        matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
        buckets = (
            hash_strings(pc.utf8_trim(pc.utf8_lower(words.vocabulary), punctuation))
            % WORD_BUCKETS
        )
        word_fields = (
            lines.take(non_empty),
            sizes[non_empty],
            buckets.astype(np.int32)[words.codes],
        )
        return cls(
            text_ids[non_empty],
            line_numbers,
            line_stats["word_chars"][non_empty],
            matrix[non_empty],
            *word_fields,
            counts
        )

    def feature(self, name: str) -> np.ndarray:
        """Return the named feature for every line."""
        return self.features[:, list(PRIOR_WEIGHTS).index(name)]


def _flag_duplicate_lines(lines: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            text_ids << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    return is_duplicate


def _flag_repeated_ngrams(
    words_by_line: Words, line_text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Flag each word that is part of an n-gram occurring more than once in its text. N-grams can span lines."""
    text_ids = line_text_ids[words_by_line.owners]
    words_by_text = Words(
        words_by_line.vocabulary,
        words_by_line.codes,
        text_ids,
        np.bincount(text_ids, minlength=num_texts),
    )
    shingles = words_by_text.shingles(REPEAT_WINDOW)
    ngram_ids = (
        pa.array(shingles.owners << 32 | shingles.numbers())
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = shingles.starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated
