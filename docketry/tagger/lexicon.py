"""Task-local word vector lookup, so that neither training nor tagging has to shuffle vectors.

The table is hash-partitioned by word into Arrow batches, each sorted by that hash. A small table is broadcast as a
single partition. For a larger table, tasks write the partitions to shared storage and memory-map them on demand, so
the workers on a machine share one copy and read only the vectors that they look up.
"""

import math
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from docketry.operators.vocabulary import WordVectors
from docketry.sources.folder import Folder, resolve_filesystem

_PART_BYTES = 64 * 2**20


def word_key_sql(word: str) -> str:
    """Return the SQL expression for a word's lexicon lookup key."""
    return f"xxhash64({word})"


@dataclass(frozen=True)
class Lexicon:
    """The sorted keys and vectors of each non-empty partition, by partition ID. ``size`` is the partition count."""

    parts: Mapping[int, tuple[np.ndarray, np.ndarray]]
    size: int
    dimension: int

    def vectors(self, keys: np.ndarray) -> np.ndarray:
        """Look up the vector for each key from ``word_key_sql``. Out-of-vocabulary words get a zero vector."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        unique_vectors = np.zeros((len(unique_keys), self.dimension), np.float32)
        partition_ids = unique_keys % self.size
        for partition_id, (sorted_keys, vectors) in self.parts.items():
            key_indices = np.flatnonzero(partition_ids == partition_id)
            positions = np.minimum(
                np.searchsorted(sorted_keys, unique_keys[key_indices]),
                len(sorted_keys) - 1,
            )
            is_match = sorted_keys[positions] == unique_keys[key_indices]
            unique_vectors[key_indices[is_match]] = vectors[positions[is_match]]
        return unique_vectors[inverse]


def distribute_lexicon(vectors: WordVectors | None) -> Callable[[], Lexicon]:
    """Distribute a vector table to the executors and return a function that opens it inside a task."""
    if vectors is None or not vectors.dimension:
        return lambda: Lexicon({}, 1, 0)
    vectors_df = vectors.lookup.table.selectExpr(
        f"{word_key_sql('token')} AS key", "vector"
    )
    dimension = vectors.dimension
    if vectors.lookup.fits_broadcast:
        broadcast_arrays = vectors_df.sparkSession.sparkContext.broadcast(
            _arrays(_to_sorted_batch(vectors_df.toArrow()))
        )
        return lambda: Lexicon({0: broadcast_arrays.value}, 1, dimension)

    folder = Folder.scratch(vectors_df.sparkSession, "lexicon")
    num_partitions = math.ceil(vectors.lookup.size_bytes / _PART_BYTES)
    file_names = _write_partitions(vectors_df, folder, num_partitions)
    resolve_local_path = _make_local_path_resolver(folder)

    def mmap_partition(file_name: str) -> tuple[np.ndarray, np.ndarray]:
        return _arrays(
            pa.ipc.open_file(
                pa.memory_map(f"{resolve_local_path()}/{file_name}")
            ).get_batch(0)
        )

    return lambda: Lexicon(
        {
            partition_id: mmap_partition(file_name)
            for partition_id, file_name in file_names.items()
        },
        num_partitions,
        dimension,
    )


def _to_sorted_batch(rows: pa.Table) -> pa.RecordBatch:
    return (
        rows.select(["key", "vector"]).sort_by("key").combine_chunks().to_batches()[0]
    )


def _arrays(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return part["key"].to_numpy(), part["vector"].flatten().to_numpy().reshape(
        len(part), -1
    )


def _write_partitions(table: DataFrame, folder: Folder, size: int) -> dict[int, str]:
    """Write each partition in a task and return the file names. Names are unique per attempt, so none is a partial file."""
    folder.create()
    uri = folder.qualified()

    def write_partition(rows: pa.Table) -> pa.Table:
        (file_system, root), file_name, batch = (
            resolve_filesystem(uri),
            f"{uuid.uuid4().hex}.arrow",
            _to_sorted_batch(rows),
        )
        with file_system.open_output_stream(
            f"{root}/{file_name}"
        ) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)
        return pa.table({"part": rows["part"][:1], "name": [file_name]})

    grouped = table.selectExpr("*", f"pmod(key, {size}L) AS part").groupBy("part")
    return dict(
        grouped.applyInArrow(write_partition, "part bigint, name string").collect()
    )


def _make_local_path_resolver(folder: Folder) -> Callable[[], str]:
    """Return a function that resolves a shared folder's local path in a task: its mount path or ``SparkFiles`` copy."""
    uri = folder.qualified()
    if uri.startswith("file:"):
        return lambda: resolve_filesystem(uri)[1]
    folder.spark.sparkContext.addFile(folder.path, recursive=True)
    return lambda: SparkFiles.get(uri.rpartition("/")[2])
