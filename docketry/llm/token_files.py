"""Write and read a corpus as binary files of token ids, ordered by ``doc_id``.

A folder contains ``.pfor`` shards (see ``token_shards``) and a ``manifest`` table listing each shard with the offset of
its first token. Every task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt. Orphaned files from a lost executor are therefore never listed, and a folder without a manifest is incomplete.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from docketry.llm.batches import broadcast_lazy, split_batches, text_of
from docketry.llm.encoders import load_tokenizer, make_cached_encoder
from docketry.llm.prefix_sums import with_prefix_sum
from docketry.llm.token_shards import ShardReader, ShardWriter
from docketry.llm.vocabularies import read_vocabulary
from docketry.sources.folder import Folder, resolve_filesystem

_SHARDS_SCHEMA = (
    "task bigint, number bigint, file_name string, n_tokens bigint, n_bytes bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_file: str | Path = "word_bpe_49k.json",
    *,
    end_id: int = 1,
    percentile: float = 90,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenise each document's ``text``, append ``end_id``, and write the ids to a folder that has no manifest yet.

    Null or empty text is encoded as just ``end_id``, and long texts are not truncated. Null ``doc_id`` values sort
    first, and rows with a duplicate ``doc_id`` are all written, in a deterministic order. Other columns are ignored,
    and empty input produces an empty manifest. A shard rolls over soon after ``shard_tokens`` tokens, always on a
    document boundary. Executors write through pyarrow, so the folder must be on a shared mount, HDFS or an object store
    that pyarrow can open.
    """
    if not 0 < percentile <= 100 or not 0 <= end_id < 2**31:
        raise ValueError(
            "percentile must be above 0 and at most 100, and end_id a non-negative 32-bit integer."
        )
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder.path} already holds token files.")
    folder.create()
    definition = read_vocabulary(tokenizer_file)
    folder_uri = folder.qualified()
    get_encoder = broadcast_lazy(
        docs.sparkSession, lambda: make_cached_encoder(load_tokenizer(definition))
    )

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in split_batches(batches, "text"):
            ids = get_encoder()(batch["text"])
            offsets = ids.offsets.to_numpy()
            yield batch["doc_id"], np.diff(offsets) + 1, np.insert(
                ids.values.to_numpy(), offsets[1:], end_id
            )

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(folder_uri)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = encode_batches(batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            file_name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.pfor"
            with file_system.open_output_stream(f"{root}/{file_name}") as stream:
                writer = ShardWriter(stream, percentile)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.add(*encoded_batch)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
                entry = dict(
                    task=partition_id,
                    number=shard_index,
                    file_name=file_name,
                    n_tokens=writer.n_tokens,
                    n_bytes=stream.tell(),
                )
            yield pa.RecordBatch.from_pylist([entry])

    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{text_of('text')} AS text",
        "xxhash64(text) AS tie",
    )
    sorted_rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    with Folder.temporary(docs.sparkSession, "token-files") as scratch:
        shards = scratch.store(sorted_rows.mapInArrow(write_shards, _SHARDS_SCHEMA))
        manifest = with_prefix_sum(shards, "n_tokens", ["task", "number"], scratch)
        (folder / "manifest").write_table(
            manifest.selectExpr("file_name", "before AS start", "n_tokens", "n_bytes")
        )


def read_token_files(folder: Folder, with_ids: bool = True) -> DataFrame:
    """Decode the shards into one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the total token count of all preceding documents. The checksum covers the document's token ids,
    including the end id, as little-endian unsigned 32-bit integers. If ``with_ids`` is false, the ids are still decoded
    and checksummed but are not returned.
    """
    folder_uri = folder.qualified()

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(folder_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{shard['file_name']}") as file:
                for doc_ids, offsets, ids in ShardReader(file).documents():
                    batch_offsets, ids = offsets - offsets[0], ids.astype("<u4")
                    columns = {
                        "doc_id": doc_ids,
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    columns["ids_crc32"] = [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(batch_offsets.tolist())
                    ]
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(
                            batch_offsets, ids.astype(np.int32)
                        )
                    yield pa.record_batch(columns)

    n_partitions = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (folder / "manifest").read_table().repartition(n_partitions)
    return shards.mapInArrow(
        read_shards,
        f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA,
    )
