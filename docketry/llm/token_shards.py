"""The token shard file format: patched frame-of-reference (PFOR) blocks, plus indexes for locating documents.

File layout, with all numbers little-endian:

- the token id blocks, with the last block padded by repeating the last id;
- the block index: the byte offset of each block and of the end of the last block, 8 bytes each;
- the document index: each document's id (8 bytes), a null flag for that id (1 byte), and its token count (8 bytes);
- the footer: the block count and document count (8 bytes each), and the 8 magic bytes ``PFORIDS1``.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from docketry.llm.batches import lengths_to_offsets, chunk_ranges
from docketry.llm.pfor import BLOCK_VALUES, pack_blocks, unpack_blocks

_MAGIC = b"PFORIDS1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])
_TOKENS_PER_BATCH = 2**19


class ShardWriter:
    """Streams documents to a shard file, buffering only the two indexes and less than one block of token ids."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self.stream, self.percentile = stream, percentile
        self.n_tokens = 0
        self.waiting = np.empty(0, np.uint32)
        self.block_sizes: list[np.ndarray] = []
        self.documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and their concatenated token ids."""
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self.documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        self.n_tokens += len(token_ids)
        self._write_blocks(token_ids)

    def finish(self) -> None:
        """Write the last block, the indexes and the footer."""
        self._write_blocks(self.waiting[-1:].repeat(-len(self.waiting) % BLOCK_VALUES))
        block_sizes = np.concatenate(self.block_sizes)
        documents = np.concatenate(self.documents)
        self.stream.write(
            lengths_to_offsets(block_sizes).astype(_OFFSET_DTYPE).tobytes()
            + documents.tobytes()
        )
        self.stream.write(
            struct.pack(_FOOTER_FORMAT, len(block_sizes), len(documents), _MAGIC)
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        token_ids = np.concatenate([self.waiting, token_ids.astype(np.uint32)])
        full_blocks, self.waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_VALUES]
        )
        data, sizes = pack_blocks(full_blocks, self.percentile)
        self.stream.write(data)
        self.block_sizes.append(sizes)


class ShardReader:
    """Provides random access to the token ids in a shard file, reading only the blocks that cover a requested range."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        footer_start = file.size() - _FOOTER_BYTES
        if footer_start < 0 or not (
            footer := file.read_at(_FOOTER_BYTES, footer_start)
        ).endswith(_MAGIC):
            raise ValueError("The file is not a complete shard of token ids.")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        block_index_size = (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        doc_index_size = n_docs * _DOCUMENT_DTYPE.itemsize
        indexes = file.read_at(
            block_index_size + doc_index_size,
            footer_start - block_index_size - doc_index_size,
        )
        self.block_starts = np.frombuffer(indexes[:block_index_size], _OFFSET_DTYPE)
        self.index = np.frombuffer(indexes[block_index_size:], _DOCUMENT_DTYPE)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.block_starts[start // BLOCK_VALUES : -(-end // BLOCK_VALUES) + 1]
        data = np.frombuffer(
            self.file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0])), np.uint8
        )
        return unpack_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_VALUES :][
            : end - start
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of (document ids, token offsets in the shard, concatenated token ids)."""
        offsets = lengths_to_offsets(self.index["n_tokens"])
        for start, end in chunk_ranges(self.index["n_tokens"], _TOKENS_PER_BATCH):
            entries = self.index[start:end]
            doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["unnamed"].copy())
            yield doc_ids, offsets[start : end + 1], self.ids(
                offsets[start], offsets[end]
            )
