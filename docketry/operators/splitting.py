"""Train/test splits.

Rows are assigned by a seeded hash of their ID columns. Splits are therefore pseudorandom but deterministic,
regardless of row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import identifier
from docketry.operators.joins import TABLE_BYTES_EXPR, Lookup
from docketry.schemas import TEST, TRAIN
from docketry.session import checkpoint_dataframe

DEFAULT_TRAIN_PROPORTION = 0.9
MAX_RANKED_ROWS = 2_000_000
SPLIT_KEY_COLUMNS = ("_stratum", "_ticket")

_BUCKET_BITS = 8


def validate_proportion(train_proportion: float | None) -> None:
    """Raise ``ValueError`` if the proportion is None, NaN, or outside the range 0 to 1."""
    if train_proportion is None or not 0 <= train_proportion <= 1:
        raise ValueError(
            f"The train proportion must be from 0 to 1, not {train_proportion}."
        )


def _proportion(train_proportion: float | str) -> str:
    if isinstance(train_proportion, str):
        return identifier(train_proportion)
    validate_proportion(train_proportion)
    return f"{float(train_proportion)!r}D"


def _seeded_hash_sql(id_columns: Sequence[str], seed: int | str) -> str:
    seed_expr = identifier(seed) if isinstance(seed, str) else seed
    return f"xxhash64(bigint({seed_expr}), {', '.join(map(identifier, id_columns))})"


def _build_split_column(is_train: str) -> Column:
    return F.expr(f"if({is_train}, '{TRAIN}', '{TEST}')")


def _train_quota_sql(rows: str) -> str:
    """Return SQL for a stratum's train quota, given the aggregate expression that counts its rows."""
    return f"bigint(rint(_stratum._proportion * {rows} OVER (PARTITION BY _stratum)))"


def _find_boundary_buckets(contenders: DataFrame, bucket_expr: str) -> DataFrame:
    """Return the bucket containing each stratum's train cutoff, with its size and remaining quota (``places_left``)."""
    quota_expr = _train_quota_sql("sum(size)")
    preceding_count_expr = (
        "(sum(size) OVER (PARTITION BY _stratum ORDER BY boundary) - size)"
    )
    return (
        contenders.groupBy(
            "_stratum", "places_left", F.expr(f"{bucket_expr} AS boundary")
        )
        .agg(F.expr("count(*) AS size"))
        .selectExpr(
            "* EXCEPT (places_left)",
            f"coalesce(places_left, {quota_expr}) - {preceding_count_expr} AS places_left",
        )
        .where("places_left BETWEEN 1 AND size")
    )


@dataclass(frozen=True)
class StratifiedSplitter:
    """An exact stratified split in three steps, so that the expensive cutoff search needs only the split keys.

    See ``stratified_split`` for the meaning of the fields.
    """

    strata: Sequence[str]
    train_proportion: float | str = DEFAULT_TRAIN_PROPORTION
    seed: int | str = 0
    id_columns: Sequence[str] = ("doc_id",)

    def draw(self, rows: DataFrame) -> DataFrame:
        """Add the ``SPLIT_KEY_COLUMNS``: each row's stratum and sort key. Deterministic and needs no shuffle."""
        proportion_expr = _proportion(self.train_proportion)
        hash_expr = _seeded_hash_sql(self.id_columns, self.seed)
        stratum_fields = ", ".join(
            [f"{proportion_expr} AS _proportion", *map(identifier, self.strata)]
        )
        sort_key_fields = ", ".join(
            [f"{hash_expr} AS lot", *map(identifier, self.id_columns)]
        )
        return rows.selectExpr(
            "*",
            f"struct({stratum_fields}) AS _stratum",
            f"struct({sort_key_fields}) AS _ticket",
        )

    def cut_offs(self, keyed_rows: DataFrame, max_rows: float = math.inf) -> DataFrame:
        """Return the sort key of each stratum's last train row. Strata with a train quota of zero are omitted.

        Uses radix selection to avoid sorting or collecting a large stratum. Counting hashes by their leading bits finds
        the bucket that contains the cutoff. That bucket is subdivided until it fits in one task, and only then ranked.
        """
        split_keys = keyed_rows.selectExpr(*SPLIT_KEY_COLUMNS)
        candidates = split_keys.selectExpr("*", "bigint(NULL) AS places_left")
        max_bucket_size = max_rows
        shift = 64
        while max_bucket_size > MAX_RANKED_ROWS and (shift := shift - _BUCKET_BITS):
            bucket_expr = f"shiftright(_ticket.lot, {shift})"
            boundaries = checkpoint_dataframe(
                _find_boundary_buckets(candidates, bucket_expr)
            )
            size_bytes, max_bucket_size = boundaries.selectExpr(
                TABLE_BYTES_EXPR, "coalesce(max(size), 0)"
            ).collect()[0]
            with_boundaries = Lookup(boundaries, size_bytes).join_to(
                split_keys, "_stratum", ["_ticket"], "inner"
            )
            candidates = with_boundaries.where(f"{bucket_expr} = boundary")
        rank_expr = "row_number() OVER (PARTITION BY _stratum ORDER BY _ticket)"
        ranked = candidates.selectExpr(
            "*",
            f"{rank_expr} = coalesce(places_left, {_train_quota_sql('count(*)')}) AS is_last",
        )
        return ranked.where("is_last").selectExpr(
            "_stratum", "_ticket AS _last_train_ticket"
        )

    def decide(self, keyed_rows: DataFrame, cut_offs: Lookup) -> DataFrame:
        """Assign ``split`` by comparing each row's sort key to its stratum's cutoff, then drop the split keys."""
        with_cut_offs = cut_offs.join_to(keyed_rows, "_stratum", ["_ticket"])
        with_split = with_cut_offs.withColumn(
            "split", _build_split_column("_ticket <= _last_train_ticket")
        )
        return with_split.drop(*SPLIT_KEY_COLUMNS, "_last_train_ticket")


def stratified_split(
    rows: DataFrame,
    strata: Sequence[str],
    train_proportion: float | str = DEFAULT_TRAIN_PROPORTION,
    seed: int | str = 0,
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign ``split`` so that a stratum of n rows has exactly ``train_proportion`` * n in train, rounded half to even.

    The proportion and seed are either numbers or the names of columns with per-stratum values. Null is a valid
    stratum value, and ``id_columns`` must uniquely identify a row. The full rows are not shuffled.
    """
    splitter = StratifiedSplitter(strata, train_proportion, seed, id_columns)
    keyed_rows = splitter.draw(rows)
    return splitter.decide(keyed_rows, Lookup.computed(splitter.cut_offs(keyed_rows)))


def stable_split(
    rows: DataFrame,
    train_proportion: float | str = DEFAULT_TRAIN_PROPORTION,
    seed: int | str = 0,
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign ``split`` from each row's hash alone, so that adding or removing rows never reassigns the others.

    Per-stratum proportions are only accurate up to sampling noise. Needs no shuffle and supports streaming DataFrames.
    """
    fraction_expr = (
        f"shiftrightunsigned({_seeded_hash_sql(id_columns, seed)}, 11) / {2**53}D"
    )
    return rows.withColumn(
        "split",
        _build_split_column(f"{fraction_expr} < {_proportion(train_proportion)}"),
    )


def get_holdout_rows(
    rows: DataFrame, train: DataFrame, id_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the rows whose IDs are not in ``train``. A duplicate of a train text with another ID is still held out."""
    return rows.join(train, list(id_columns), "anti")
