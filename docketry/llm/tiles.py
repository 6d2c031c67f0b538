"""All-pairs comparison within groups of any size, using bounded tiles instead of one row per pair.

Each group is split into blocks, and a tile compares one block with itself or with another block. Members are also
assigned to parts that need no internal comparison, such as documents already known to be connected. The largest part
of a group is never compared with itself, so a huge group of duplicates with a few outliers takes linear time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.llm.batches import find_group_starts, rebatch_by_key
from docketry.sources.folder import Folder

_TILE_KEYS = ["bucket", "low_block", "high_block"]
_MAX_CELLS_PER_BATCH = 2**22


@dataclass(frozen=True)
class Tile:
    """Column arrays for a subset of one group. Members in ``left`` are compared with members in ``right``."""

    columns: dict[str, np.ndarray]
    left: slice
    right: slice

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def open_pairs(self) -> np.ndarray:
        """Return a left-by-right mask of pairs from different parts. Each pair is set in only one tile of its group."""
        left_parts = self["part"][self.left, None]
        right_parts = self["part"][self.right]
        return (
            left_parts < right_parts
            if self.left == self.right
            else left_parts != right_parts
        )

    def ids_of(self, pair_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right ids of the pairs selected by a left-by-right mask."""
        rows, columns = np.nonzero(pair_mask)
        return self["id"][self.left][rows], self["id"][self.right][columns]

    def shared_items(self, member_indices: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Count the items shared by each left and right member, given distinct (member, item) pairs."""
        n_members = len(self["id"])
        _, codes, item_counts = np.unique(
            items, return_inverse=True, return_counts=True
        )
        is_shared = item_counts[codes] > 1
        member_indices = member_indices[is_shared]
        codes = (np.cumsum(item_counts > 1) - 1)[codes[is_shared]]
        counts = np.zeros(
            (len(self["id"][self.left]), len(self["id"][self.right])), np.int32
        )
        n_shared = np.count_nonzero(item_counts > 1)
        batch_size = max(1, _MAX_CELLS_PER_BATCH // n_members)
        for start in range(0, n_shared, batch_size):
            in_batch = (codes >= start) & (codes < start + batch_size)
            incidence = np.zeros(
                (n_members, min(batch_size, n_shared - start)), np.float32
            )
            incidence[member_indices[in_batch], codes[in_batch] - start] = 1
            counts += (incidence[self.left] @ incidence[self.right].T).astype(np.int32)
        return counts


def map_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[Tile], Sequence[np.ndarray] | None],
    output_schema: str,
    block_weight: int,
    scratch: Folder,
    small_groups: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compare`` to every tile and return its output columns, if any, as a DataFrame with ``output_schema``.

    ``members`` has ``bucket`` (the group key), ``id``, ``part`` and ``weight``; ``block_weight`` is the approximate
    maximum weight of a block. ``payloads`` supplies extra columns, joined on ``id`` only for members of groups with
    multiple parts. ``small_groups`` holds the members of additional groups that are known to fit in one block and
    therefore skip the size aggregation.
    """
    column_names = StructType.fromDDL(output_schema).names

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, _TILE_KEYS):
            if results := [
                columns
                for columns in map(compare, _iter_tiles(table))
                if columns is not None
            ]:
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*results, strict=True)],
                    column_names,
                )

    blocks = _assign_blocks(members, block_weight, scratch)
    if small_groups is not None:
        single_blocks = small_groups.selectExpr(
            "bucket", "id", "part", "0L AS settled", "1L AS blocks", "0L AS block"
        )
        blocks = blocks.unionByName(single_blocks)
    joined = blocks.join(payloads, "id")
    exploded = joined.selectExpr(
        "*", "explode(sequence(IF(block < settled, settled, 0), blocks - 1)) AS facing"
    )
    tile_key_exprs = [
        "least(block, facing) AS low_block",
        "greatest(block, facing) AS high_block",
    ]
    tiles = exploded.selectExpr(
        "bucket", *tile_key_exprs, "block", "part", *payloads.columns
    )
    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
        .mapInArrow(compare_partition, output_schema)
    )


def _assign_blocks(members: DataFrame, block_weight: int, scratch: Folder) -> DataFrame:
    """Assign each member to a block. The first ``settled`` blocks of a large group contain only its largest part."""
    parts = members.groupBy("bucket", "part").agg(F.sum("weight").alias("weight"))
    groups = parts.groupBy("bucket").agg(
        F.expr("sum(weight) AS total"), F.expr("max(struct(weight, part)) AS top")
    )
    layouts = groups.where("total > top.weight").selectExpr(
        "bucket",
        "top.part AS top_part",
        f"IF(total <= {block_weight}, 0, ceil(top.weight / {block_weight})) AS settled",
        f"ceil((total - top.weight) / {block_weight}) AS mixed",
    )
    block_expr = "IF(settled > 0 AND part = top_part, pmod(xxhash64(id), settled), settled + pmod(xxhash64(id), mixed))"
    # Materialise the layouts: Spark only splits skewed join keys if neither side comes directly from an aggregate.
    return members.join(scratch.store(layouts), "bucket").selectExpr(
        "bucket",
        "id",
        "part",
        "settled",
        "settled + mixed AS blocks",
        f"{block_expr} AS block",
    )


def _iter_tiles(table: pa.Table) -> Iterator[Tile]:
    columns = {name: table[name].to_numpy() for name in table.column_names}
    low_block, high_block, block = (
        columns.pop(name) for name in ("low_block", "high_block", "block")
    )
    starts = find_group_starts(table, _TILE_KEYS)
    left_sizes = np.add.reduceat(block == low_block, starts).tolist()
    for (start, end), left_size in zip(
        pairwise([*starts.tolist(), len(table)]), left_sizes, strict=True
    ):
        tile_columns = {name: values[start:end] for name, values in columns.items()}
        if low_block[start] == high_block[start]:
            yield Tile(tile_columns, slice(None), slice(None))
        elif 0 < left_size < end - start:
            yield Tile(tile_columns, slice(left_size), slice(left_size, None))
