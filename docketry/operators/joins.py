"""Joins with a lookup table that is usually small but has no guaranteed size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import identifier
from docketry.session import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20
MAX_LISTED_GROUPS = 1000
TABLE_BYTES_EXPR = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its uncompressed size, measured rather than estimated."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def measured(cls, table: DataFrame) -> "Lookup":
        """Measure the size of a table that is cheap to re-read."""
        return cls(table, table.selectExpr(TABLE_BYTES_EXPR).collect()[0][0])

    @classmethod
    def computed(cls, table: DataFrame) -> "Lookup":
        """Checkpoint a derived table so that it is computed only once, then measure its size."""
        return cls.measured(checkpoint_dataframe(table))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def join_to(
        self, rows: DataFrame, key: str, salt_columns: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the table to rows whose keys may be heavily skewed.

        A small table is broadcast, so the rows are not shuffled. A larger one uses a salted join: the table is
        replicated per salt, and rows are salted by a hash of ``salt_columns``. More salts spread a hot key over more
        tasks but increase replication, so the salt count grows with the square root of the core count.
        """
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), key, how)
        num_salts = 4 * math.isqrt(rows.sparkSession.sparkContext.defaultParallelism)
        hash_args = ", ".join(map(identifier, salt_columns))
        salted = rows.selectExpr(
            "*", f"int(pmod(xxhash64({hash_args}), {num_salts})) AS _salt"
        )
        replicated = self.table.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
        )
        return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def repeat_for_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Cross join rows with distinct groups, for reports that list every row in every group.

    Up to ``MAX_LISTED_GROUPS`` groups are collected into an array literal and exploded on each row. Beyond that,
    groups are hashed into blocks of roughly that size and joined on the block ID.
    """
    collected_groups = (
        groups.selectExpr("to_json(struct(*))").limit(MAX_LISTED_GROUPS + 1).collect()
    )
    if len(collected_groups) <= MAX_LISTED_GROUPS:
        groups_json = F.lit(f"[{','.join(group[0] for group in collected_groups)}]")
        return rows.select(
            "*",
            F.inline(
                F.from_json(groups_json, f"array<{groups.schema.simpleString()}>")
            ),
        )
    num_blocks = math.ceil(groups.count() / MAX_LISTED_GROUPS)
    group_lookup = Lookup.computed(
        groups.selectExpr("*", f"int(pmod(xxhash64(*), {num_blocks})) AS _block")
    )
    replicated = rows.selectExpr(
        "*",
        "crc32(to_json(struct(*))) AS _row",
        f"explode(sequence(0, {num_blocks - 1})) AS _block",
    )
    return group_lookup.join_to(replicated, "_block", ["_row"], "inner").drop(
        "_block", "_row"
    )
