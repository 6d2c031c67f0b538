"""Secret detection using three fixed regexes plus a token-efficiency test for other random-looking strings.

A BPE vocabulary encodes natural language in few tokens and has no long tokens for random character sequences. Words
average three to five characters per token, while generated keys average about 1.5.
"""

import base64
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from docketry.functions.sql import identifier
from docketry.llm.batches import map_rows, broadcast_lazy, text_of
from docketry.llm.vocabularies import read_vocabulary

RANDOM_KIND = "random"
# Maps each kind to its regex (group 1 captures the secret) and the minimum secret length.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, RANDOM_KIND)

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHARS_PER_CALL = 1024
# Hex digest lengths of MD5, SHA-1 and the SHA-2 family.
_DIGEST_DIGITS = (32, 40, 56, 64, 96, 128)
# Allowlist of random-looking public strings: numbers, addresses, integrity hashes, ULIDs, content ids and timestamps.
_PUBLIC_ID_PATTERN = re.compile(
    r"[0-9+/_-]+|0x[0-9A-Fa-f]{0,16}|(?:md5|sha\d+)-.+|[0-7][0-9A-HJKMNP-TV-Z]{25}|Qm[1-9A-HJ-NP-Za-km-z]{44}"
    r"|\d{4}-?\d\d-?\d\dT[\dZ+-]+"
)
_UUID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_DIGEST_PATTERN = "|".join(f"[0-9a-f]{{{digits}}}" for digits in _DIGEST_DIGITS)
_UUID_OR_DIGEST_PATTERN = re.compile(
    rf"(?i)(?<![a-z0-9])(?:0x)?(?:{_UUID_PATTERN}|{_DIGEST_PATTERN})(?![a-z0-9])"
)
_PUBLIC_LABEL_PATTERN = re.compile(
    r"(?i)(?:(?<![a-z])(?:md5|sha-?\d+|checksum|digest|hash|etag|commit|[gu]uid|id)[\"' :=]{1,5}|;base64,)\Z"
)
# Overrides the public labels: ids and hashes that grant access are still secrets.
_PRIVATE_LABEL_PATTERN = re.compile(
    r"(?i)(?:sess(?:ion)?|auth|access|key|secret|token|password)[ _.-](?:id|hash)\W+\Z"
)
_LABEL_LOOKBEHIND_CHARS = 24
_HEX_PATTERN = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_DIGITS_IN_WORD_PATTERN = re.compile(r"(?<=[A-Za-z])[0-9]+(?=[A-Za-z])")
_ALPHABET_RUN_PATTERN = re.compile(r"(?i)abcdefgh|stuvwxyz")
_MIN_MEAN_PART, _LONGEST_WORD = 3, 40
_SEPARATORS_AS_SPACES = str.maketrans("_-/+", "    ")


@dataclass(frozen=True)
class TokenEfficiency:
    """Thresholds for the token-efficiency test.

    A run of at least ``min_chars`` key characters is classified as random if it averages fewer than
    ``max_chars_per_token`` characters per token. Rare words tokenize almost as poorly as random letters, so a run that
    looks like an identifier and has natural-language letter frequencies uses the lower ``max_chars_per_word_token``.
    """

    vocabulary_file: str | Path = "byte_bpe_50k.tiktoken"
    min_chars: int = 16
    max_chars_per_token: float = 1.9
    max_chars_per_word_token: float = 1.6


def scan_secrets(
    docs: DataFrame,
    test: TokenEfficiency = TokenEfficiency(),
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and a ``secrets`` array of ``kind``, ``start`` and ``end`` (code point offsets).

    Spans are sorted by start offset, then in ``KINDS`` order. Spans of the same kind never overlap, but spans of
    different kinds may. An assignment's span starts at its keyword. Null or empty text yields no spans, and long text
    is not truncated. Rows are scanned independently, including duplicates, and empty input produces empty output. The
    result overwrites any ``keep`` column named ``secrets``. No shuffle is required.
    """
    ranks = read_vocabulary(test.vocabulary_file)
    get_scanner = broadcast_lazy(docs.sparkSession, lambda: SecretScanner(ranks, test))
    result_schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return map_rows(
        docs,
        lambda texts: [get_scanner().scan(texts)],
        [text_of(text_column)],
        result_schema,
        keep,
    )


def redact_secrets(
    docs: DataFrame,
    test: TokenEfficiency = TokenEfficiency(),
    *,
    mask: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``, preserving all rows and columns.

    For assignments, only the value is masked. Null text stays null.
    """
    ranks = read_vocabulary(test.vocabulary_file)
    get_scanner = broadcast_lazy(docs.sparkSession, lambda: SecretScanner(ranks, test))

    def redact_batch(texts: pa.Array) -> list:
        scanned = zip(
            texts.to_pylist(),
            get_scanner().scan(texts.fill_null(""), values_only=True),
            strict=True,
        )
        return [
            [
                _mask_spans(text, spans, mask) if spans else text
                for text, spans in scanned
            ]
        ]

    column = identifier(text_column)
    redacted_df = map_rows(
        docs,
        redact_batch,
        [f"make_valid_utf8({column})"],
        f"{column} string",
        docs.columns,
    )
    return redacted_df.select(*map(identifier, docs.columns))


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join(parts) + text[position:]


class SecretScanner:
    """Detects secrets in text. ``ranks`` is the content of a tiktoken rank file."""

    def __init__(self, ranks: bytes, test: TokenEfficiency) -> None:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.strip().splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self.test = test
        char_counts = Counter(b"".join(merges).lower().decode("ascii", "ignore"))
        mean_count = sum(char_counts[letter] for letter in ascii_lowercase) / len(
            ascii_lowercase
        )
        # Log-odds that a letter came from a uniform distribution rather than the vocabulary's letter distribution.
        self.rarity = {
            letter: math.log((mean_count + 1) / (char_counts[letter] + 1))
            for letter in ascii_lowercase
        }
        self.patterns = {
            **PATTERNS,
            RANDOM_KIND: (
                rf"([A-Za-z0-9+/_-]{{{test.min_chars},}}={{0,2}})",
                test.min_chars,
            ),
        }

    def scan(
        self, texts: pa.Array, values_only: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans of each text, using Arrow's linear-time regex engine to prefilter the rows."""
        spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_chars) in self.patterns.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                text = texts[row].as_py()
                matches = (
                    match
                    for match in re.finditer(pattern, text, re.ASCII)
                    if len(match[1]) >= min_chars
                )
                spans = [match.span(1 if values_only else 0) for match in matches]
                spans = (
                    list(self._random_among(spans, text, spans_by_row[row]))
                    if kind == RANDOM_KIND
                    else spans
                )
                spans_by_row[row] += [(kind, *span) for span in spans]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    def chars_per_token(self, candidate: str) -> float:
        """Return the mean characters per token. Separators become spaces, which merge into the next word's token."""
        normalized = candidate.rstrip("=").translate(_SEPARATORS_AS_SPACES)
        chunks = (
            normalized[start : start + _CHARS_PER_CALL]
            for start in range(0, len(normalized), _CHARS_PER_CALL)
        )
        return len(normalized) / sum(
            len(self.encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _random_among(
        self, candidates: list[tuple[int, int]], text: str, detected: list
    ) -> Iterator[tuple[int, int]]:
        """Yield the candidate spans that look random, skipping public ids and spans covered by detected secrets."""
        covered = np.zeros(len(text), bool)
        for _, start, end in detected:
            covered[start:end] = True
        for start, end in candidates:
            candidate = _UUID_OR_DIGEST_PATTERN.sub("", text[start:end])
            if (
                _is_mostly_separators(candidate)
                or _PUBLIC_ID_PATTERN.fullmatch(candidate)
                or covered[start:end].all()
            ):
                continue
            lookbehind = text, max(0, start - _LABEL_LOOKBEHIND_CHARS), start
            is_public = _PUBLIC_LABEL_PATTERN.search(
                *lookbehind
            ) and not _PRIVATE_LABEL_PATTERN.search(*lookbehind)
            if not is_public and self._is_random(candidate):
                yield start, end

    def _is_random(self, candidate: str) -> bool:
        threshold = self.test.max_chars_per_token
        if _looks_like_identifier(candidate) and not _HEX_PATTERN.fullmatch(candidate):
            parts = candidate.rstrip("=").translate(_SEPARATORS_AS_SPACES).split()
            candidate, length = " ".join(parts), sum(map(len, parts))
            log_odds = [
                self.rarity[char] for char in candidate.lower() if char.isalpha()
            ]
            # Short names padded with separators, serial numbers and alphabet runs tokenize poorly but are not keys.
            if (
                length < self.test.min_chars
                or 2 * len(log_odds) <= length
                or _ALPHABET_RUN_PATTERN.search(candidate)
            ):
                return False
            if sum(log_odds) <= 0:
                threshold = min(threshold, self.test.max_chars_per_word_token)
        return self.chars_per_token(candidate) < threshold


def _is_mostly_separators(candidate: str) -> bool:
    """Return whether at least half of the characters are separators."""
    return 2 * sum(map(str.isalnum, candidate)) <= len(candidate)


def _looks_like_identifier(candidate: str) -> bool:
    """Return whether the string looks like a word, identifier or path made of parts of typical word length."""
    lengths = list(map(len, _NAME_PART_PATTERN.findall(candidate)))
    is_word_like = (
        sum(lengths) >= _MIN_MEAN_PART * len(lengths) and max(lengths) <= _LONGEST_WORD
    )
    return is_word_like and len(_DIGITS_IN_WORD_PATTERN.findall(candidate)) < 2
