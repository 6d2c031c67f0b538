"""Parameter averaging across any number of shards.

Each weight row is averaged over the shards that updated it. Each task emits one partial sum of its shards' models,
and Spark combines the partial sums with a tree aggregation. Sums use fixed-point arithmetic and are exact, so the
result is bit-for-bit identical regardless of the number of tasks or the order in which they finish.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS_SCHEMA = (
    "feature int, shards bigint, weights array<bigint>, squared_gradient bigint"
)
FAN_IN = 256

# Weights stay in the tens and squared gradients in the millions, so sums over a billion shards fit in 64 bits.
_WEIGHT_UNIT, _GRADIENT_UNIT = 2**-24, 2**-10


class ModelAccumulator:
    """Accumulates the partial sum of shard models within a task."""

    def __init__(self, rows: int, tags: int) -> None:
        self._shards, self._squared_gradient = np.zeros((2, rows), np.int64)
        self._weights = np.zeros((rows, tags), np.int64)

    def add(
        self, rows: np.ndarray, weights: np.ndarray, squared_gradient: np.ndarray
    ) -> None:
        """Add the rows that one shard updated. ``rows`` must not contain duplicates."""
        self._shards[rows] += 1
        scaled_weights = weights * (1 / _WEIGHT_UNIT)
        totals = self._weights.take(rows, axis=0)
        self._weights[rows] = np.add(
            totals,
            np.rint(scaled_weights, out=scaled_weights),
            out=totals,
            dtype=np.int64,
            casting="unsafe",
        )
        self._squared_gradient[rows] += np.rint(
            squared_gradient / _GRADIENT_UNIT
        ).astype(np.int64)

    def as_batch(self) -> pa.RecordBatch:
        """Return the rows updated by any shard, as a record batch matching ``SUMS_SCHEMA``."""
        rows = np.flatnonzero(self._shards).astype(np.int32)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * self._weights.shape[1]
        weights = pa.ListArray.from_arrays(offsets, self._weights[rows].ravel())
        columns = [rows, self._shards[rows], weights, self._squared_gradient[rows]]
        return pa.record_batch(
            columns, ["feature", "shards", "weights", "squared_gradient"]
        )


def average(sums: DataFrame, tasks: int, tags: int) -> DataFrame:
    """Compute the mean ``weights`` and ``squared_gradient`` of each ``feature`` from per-task partial sums.

    Each level of the tree aggregation combines at most ``FAN_IN`` partial sums of a feature per group.
    """
    weight_sums_sql = ", ".join(f"sum(weights[{tag}])" for tag in range(tags))
    sum_exprs = (
        "sum(shards) AS shards",
        f"array({weight_sums_sql}) AS weights",
        "sum(squared_gradient) AS squared_gradient",
    )
    aggregated_df = sums.selectExpr("*", "spark_partition_id() AS branch")
    num_branches = tasks
    while num_branches > 1:
        aggregated_df = aggregated_df.groupBy(
            "feature", F.expr(f"branch div {FAN_IN} AS branch")
        ).agg(*map(F.expr, sum_exprs))
        num_branches = math.ceil(num_branches / FAN_IN)
    return aggregated_df.selectExpr(
        "feature",
        f"transform(weights, total -> float(total / shards * {_WEIGHT_UNIT!r}D)) AS weights",
        f"float(squared_gradient / shards * {_GRADIENT_UNIT!r}D) AS squared_gradient",
    )
