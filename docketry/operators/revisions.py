"""Operations on versioned rows: deduplication, change detection and incremental counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import Lookup
from docketry.session import checkpoint_dataframe


def get_latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns``. Null versions count as oldest.

    Uses an aggregate instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    latest = F.expr(
        f"max_by(struct(* EXCEPT ({key})), struct({', '.join(version_columns)})) AS latest"
    )
    return df.groupBy(key).agg(latest).selectExpr(key, "latest.*")


def get_changed_rows(
    incoming: DataFrame, existing: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or a newer version, with the superseded row in ``replaced``.

    ``incoming`` must have one row per key. If its keys are small enough to broadcast, the existing rows are filtered
    with a semi join first, which avoids shuffling the whole table.
    """
    incoming = checkpoint_dataframe(incoming)
    incoming_keys = Lookup.measured(incoming.selectExpr(key))
    if incoming_keys.fits_broadcast:
        existing = existing.join(F.broadcast(incoming_keys.table), key, "semi")
    current = get_latest_per_key(existing, key, version_columns).selectExpr(
        key, f"struct(* EXCEPT ({key})) AS replaced"
    )
    is_newer = f"({', '.join(version_columns)}) > ({', '.join(f'replaced.{column}' for column in version_columns)})"
    return incoming.join(current, key, "left").where(f"replaced IS NULL OR {is_newer}")


def moved_counts(
    counts: DataFrame | None, changes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Update ``current_rows`` per group with the output of ``get_changed_rows``, dropping groups that reach zero."""
    deltas = changes.selectExpr(*by, "1L AS current_rows")
    if counts is not None:
        retractions = changes.where("replaced IS NOT NULL").selectExpr(
            *(f"replaced.{column}" for column in by), "-1L"
        )
        deltas = deltas.union(retractions).union(counts)
    return (
        deltas.groupBy(*by)
        .agg(F.expr("sum(current_rows) AS current_rows"))
        .where("current_rows > 0")
    )
