"""Utilities for running vectorized code in Spark tasks on Arrow batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.functions.sql import identifier

SLICE_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Carried:
    """Passthrough columns, temporarily aliased to avoid name collisions with an operator's own columns."""

    names: tuple[str, ...]

    @classmethod
    def beside(cls, keep: Sequence[str], result_columns: Sequence[str]) -> "Carried":
        """Create from the ``keep`` columns, excluding any that a result column of the same name replaces."""
        replaced_names = {name.lower() for name in result_columns}
        return cls(tuple(name for name in keep if name.lower() not in replaced_names))

    @property
    def aliases(self) -> list[str]:
        """The temporary column aliases."""
        return [f"carried_{index}" for index in range(len(self.names))]

    @property
    def hidden(self) -> list[str]:
        """SQL expressions that select the columns under their temporary aliases."""
        return [
            f"{identifier(name)} AS {alias}"
            for name, alias in zip(self.names, self.aliases, strict=True)
        ]

    @property
    def restored(self) -> list[str]:
        """SQL expressions that restore the original column names."""
        return [
            f"{alias} AS {identifier(name)}"
            for name, alias in zip(self.names, self.aliases, strict=True)
        ]


def broadcast_lazy(spark: SparkSession, build: Callable[[], Any]) -> Callable[[], Any]:
    """Broadcast ``build`` and return a getter that calls it lazily and caches the result per Python worker."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = pickle.loads(cache["build"])()
        return cache["result"]

    return get_or_build


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes for actions in this context, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand index ranges in order, returning the range ID and the index of every element."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, (starts - lengths_to_offsets(lengths)[:-1])[
        range_ids
    ] + np.arange(len(range_ids))


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size exceeds ``limit`` by at most one item."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the size of a string or list column, so working memory is independent of the batch size."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        for start, end in chunk_ranges(sizes.fill_null(0).to_numpy(), SLICE_BYTES):
            yield batch[start:end]


def find_group_starts(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return the index of the first row in each run of equal integer keys."""
    key_changed = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.Table]:
    """Regroup batches sorted by integer keys so that no key spans two tables. Each key must have few rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            table = pa.Table.from_batches(buffered)
            if last_group_start := int(find_group_starts(table, keys)[-1]):
                yield table[:last_group_start]
                buffered = table[last_group_start:].to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def text_of(column: str) -> str:
    """Build SQL that sanitizes a text column: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce({identifier(column)}, ''))"


def map_rows(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    input_exprs: Sequence[str],
    result_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply a vectorized function without a shuffle, returning the ``keep`` columns and the result columns.

    ``compute`` receives one Arrow array per SQL expression in ``input_exprs``, sliced by the size of the first, and
    returns one sequence per field in ``result_ddl``. A result column replaces a ``keep`` column of the same name.

    Spark's default 64 MB batches would be held in several off-heap copies, in the JVM and in each worker, so this sets
    a smaller batch size on the session unless one is already configured.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    result_schema = StructType.fromDDL(result_ddl)
    passthrough = Carried.beside(keep, result_schema.names)
    arrow_types = to_arrow_schema(result_schema).types
    num_passthrough = len(passthrough.names)
    output_names = [*passthrough.aliases, *result_schema.names]
    input_df = rows.selectExpr(
        *passthrough.hidden,
        *(f"{expr} AS input_{i}" for i, expr in enumerate(input_exprs)),
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "input_0"):
            typed_results = zip(
                compute(*batch.columns[num_passthrough:]), arrow_types, strict=True
            )
            result_arrays = [
                pa.array(values, arrow_type) for values, arrow_type in typed_results
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:num_passthrough], *result_arrays], output_names
            )

    output_schema = StructType(
        [*input_df.schema.fields[:num_passthrough], *result_schema.fields]
    )
    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough.names, *result_schema.names
    )
