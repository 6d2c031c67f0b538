"""Exact token counts for texts of any length, computed by encoding overlapping chunks and splicing the results.

A tokenizer needs about 100 bytes of memory per byte of text, so large documents are encoded one chunk at a time.
Chunk boundaries can split words, so both ends of a chunk may be tokenised incorrectly. However, a tokenizer first
splits text into pre-tokens, using a stateless forward scan with a short lookahead, and then encodes each one
independently. Adjacent chunks can therefore be spliced at any pre-token that both contain at the same offsets, as long
as it is out of reach of any lookahead or special token at the chunk boundaries. By induction, the left chunk is correct
up to that pre-token, and the right chunk is synchronised from there on. If an overlap contains no such pre-token, it is
doubled, up to the end of the text if necessary.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from docketry.llm.batches import map_rows, broadcast_lazy, text_of
from docketry.llm.encoders import load_tokenizer, make_cached_encoder
from docketry.llm.vocabularies import read_vocabulary

_LOOKAHEAD = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path = "byte_bpe_50k.json",
    *,
    chunk_chars: int = 8192,
    overlap_chars: int = 128,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` (chunks spliced).

    Counts match the ``tokenizers`` library on the full text without added special tokens, truncation or padding. Null
    text is treated as empty, with zero bytes and tokens. Rows are counted independently, including duplicates, and
    empty input produces empty output. Output columns replace ``keep`` columns of the same name. No shuffle is needed.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive.")
    spark = docs.sparkSession
    definition = read_vocabulary(tokenizer_file)
    get_encoder = broadcast_lazy(
        spark,
        lambda: ChunkedEncoder(load_tokenizer(definition), chunk_chars, overlap_chars),
    )

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), *get_encoder().count(texts)

    return map_rows(
        docs,
        count_batch,
        [text_of(text_column)],
        "n_bytes bigint, n_tokens bigint, n_chunks int",
        keep,
    )


@dataclass(frozen=True)
class _Chunk:
    start: int
    end: int
    encoding: Encoding

    @cached_property
    def ids(self) -> list[int]:
        return self.encoding.ids

    def pre_tokens(self, low: int, high: int) -> dict[tuple, int]:
        """Map each complete pre-token between two text offsets, as (start, end, *ids), to its first token's index."""
        token_indices = range(len(self.encoding))
        get_offsets = self.encoding.token_to_chars
        first, last = (
            bisect_left(token_indices, (bound - self.start,), key=get_offsets)
            for bound in (low, high)
        )
        groups = [
            list(group)
            for _, group in groupby(
                token_indices[first:last], self.encoding.token_to_word
            )
        ]
        first_token_by_key: dict[tuple, int] = {}
        for tokens in groups[1:-1]:
            start = get_offsets(tokens[0])[0] + self.start
            end = get_offsets(tokens[-1])[1] + self.start
            first_token_by_key.setdefault(
                (start, end, *self.ids[tokens[0] : tokens[-1] + 1]), tokens[0]
            )
        return first_token_by_key


class ChunkedEncoder:
    """Encodes a text as one list of token ids per chunk. Concatenated, the lists equal the full text's encoding."""

    def __init__(
        self, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
    ) -> None:
        self.tokenizer = tokenizer
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self.encode_whole = make_cached_encoder(tokenizer)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's tokens and chunks. Single-chunk texts need no splicing and are encoded without offsets."""
        needs_chunking = (
            pc.utf8_length(texts).to_numpy() > self.chunk_chars + self.overlap_chars
        )
        n_tokens = np.zeros(len(texts), np.int64)
        n_chunks = np.ones(len(texts), np.int32)
        n_tokens[~needs_chunking] = pc.list_value_length(
            self.encode_whole(texts.filter(~needs_chunking))
        ).to_numpy()
        for row in np.flatnonzero(needs_chunking).tolist():
            lengths = list(map(len, self.runs(texts[row].as_py())))
            n_tokens[row], n_chunks[row] = sum(lengths), len(lengths)
        return n_tokens, n_chunks

    def runs(self, text: str) -> Iterator[list[int]]:
        """Yield each chunk's token ids in order, holding only two chunks in memory at a time."""
        overlap = self.overlap_chars
        left = self._encode(text, 0, self.chunk_chars + overlap)
        first_token = 0
        boundary = self.chunk_chars
        while left.end < len(text):
            right = self._encode(text, boundary, boundary + self.chunk_chars + overlap)
            if splice := self._splice(left, first_token, right):
                yield left.ids[first_token : splice[0]]
                left = right
                first_token = splice[1]
                overlap = self.overlap_chars
                boundary = left.end - overlap
            else:
                overlap *= 2
                left = self._encode(text, left.start, boundary + overlap)
        yield left.ids[first_token:]

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        return _Chunk(
            start,
            min(end, len(text)),
            self.tokenizer.encode(text[start:end], add_special_tokens=False),
        )

    def _splice(
        self, left: _Chunk, first_token: int, right: _Chunk
    ) -> tuple[int, int] | None:
        """Return each chunk's token index of the earliest stable pre-token at or after ``first_token`` in ``left``."""
        low = right.start + self.margin
        high = left.end - self.margin
        left_map = left.pre_tokens(low, high)
        right_map = right.pre_tokens(low, high)
        return next(
            (
                (i, right_map[key])
                for key, i in left_map.items()
                if i >= first_token and key in right_map
            ),
            None,
        )
