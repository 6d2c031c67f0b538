"""Adapters that apply Hugging Face ``tokenizers`` to Arrow arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from docketry.llm.batches import chunk_ranges
from docketry.llm.stretches import TEXT_START, CachedSegmentEncoder

_BYTES_PER_CALL = 2**12
# If encoding this text whole and word by word gives the same IDs, the tokenizer does not merge across segments.
_PROBE_TEXT = " It's one of the  best, in the U.S. (as well as é 1 000)\n\n to be - or  not\t to be "


def load_tokenizer(serialized_tokenizer: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its saved configuration."""
    tokenizer = Tokenizer.from_buffer(serialized_tokenizer)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_cached_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token IDs, calling the tokenizer only for uncached words."""

    def encode_segments(segments: list[bytes]) -> Iterator[bytes]:
        for chunk_start, chunk_end in chunk_ranges(
            np.array(list(map(len, segments))), _BYTES_PER_CALL
        ):
            words = [
                segment.removeprefix(TEXT_START).decode()
                for segment in segments[chunk_start:chunk_end]
            ]
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(words) + 1)
            )
            yield from (
                packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            )

    word_encoder = CachedSegmentEncoder(encode_segments)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe_text = " ".join(
        [_PROBE_TEXT, *(token.content for token in added_tokens), _PROBE_TEXT]
    )
    encodings_match = (
        word_encoder(pa.array([probe_text]))[0].as_py()
        == tokenizer.encode(probe_text, add_special_tokens=False).ids
    )
    return (
        word_encoder
        if encodings_match
        else CachedSegmentEncoder(encode_segments, whole_texts=True)
    )
