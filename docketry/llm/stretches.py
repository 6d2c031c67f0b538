"""Tokenize text word by word with a cache, so that a repeated word only costs a lookup.

Text is split into segments where whitespace begins, and between a letter and a period or comma. Most tokenizers never
merge across these boundaries, so a text's token ids are the concatenation of its segments' token ids.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import lengths_to_offsets

# Sentinel prepended to the first segment of each text. This byte never occurs in valid UTF-8.
TEXT_START = b"\xff"

_MAX_CACHE_BYTES = 32 * 2**20


class CachedSegmentEncoder:
    """Tokenizes texts using ``encode``, which maps segments to token ids packed as native-endian 32-bit integers.

    Segments are cached up to a fixed memory limit with no eviction. Frequent words appear early, so they get cached.
    For tokenizers that do merge across segment boundaries, set ``whole_texts`` to treat each text as a single segment.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[bytes]],
        whole_texts: bool = False,
    ) -> None:
        self.encode = encode
        self.whole_texts = whole_texts
        self.known = self.known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        segments, text_offsets = split_into_segments(texts, self.whole_texts)
        encoded = segments.dictionary_encode()
        offsets, data = _get_offsets_and_bytes(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return pa.ListArray.from_arrays(offsets[text_offsets] // 4, data.view(np.int32))

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each segment, encoding only the cache misses.

        Looking up the cached segments in the smaller incoming batch avoids keeping a large hash table in memory.
        """
        positions = pc.index_in(self.known, unique_segments)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_segments)), hits)
        new_segments = unique_segments.take(misses)
        new_ids = pa.array(
            list(self.encode(new_segments.to_numpy(zero_copy_only=False).tolist())),
            pa.large_binary(),
        )
        ids = pa.concat_arrays([self.known_ids.filter(positions.is_valid()), new_ids])
        if (
            self.known.nbytes
            + self.known_ids.nbytes
            + new_segments.nbytes
            + new_ids.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self.known = pa.concat_arrays([self.known, new_segments])
            self.known_ids = pa.concat_arrays([self.known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))


def split_into_segments(
    texts: pa.Array, whole_texts: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all segments and each text's offsets into that array."""
    prefix = pa.scalar(TEXT_START, pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    text_offsets, data = _get_offsets_and_bytes(
        pc.binary_join_element_wise(prefix, texts.cast(pa.large_binary()), separator)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    if not whole_texts:
        lead_byte = data[:-2]
        prev_byte = data[1:-1]
        next_byte = data[2:]
        # Characters known not to be whitespace: printable ASCII and U+00C0 to U+07FF.
        is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
            lead_byte <= 0xDF
        )
        is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
        is_boundary[2:-1] = is_visible & (
            (next_byte == ord(" ")) | (next_byte == ord("\n"))
        )
        is_boundary[2:-1] |= is_letter & (
            (next_byte == ord(".")) | (next_byte == ord(","))
        )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, text_offsets)


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the data of a newly built (unsliced) large binary array."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return offsets, np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1])
