"""A merge-on-read table that holds the latest record for each key."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from docketry.operators.revisions import (
    get_changed_rows,
    get_latest_per_key,
    moved_counts,
)
from docketry.sources.folder import Folder


@dataclass(frozen=True)
class UpsertTable:
    """A table that supports upserts on plain Parquet.

    A merge writes only inserted and updated rows, so write volume scales with the batch rather than the table.
    A full snapshot is also written every ``snapshot_every`` merges to bound read amplification. Merges are atomic
    and idempotent: a failed merge publishes nothing, and replaying a batch changes no rows.

    Row versions are ordered by ``changed_at``, then ``row_id``. Rows with a null key are quarantined. If ``count_by``
    is set, each merge also publishes the current row counts grouped by those columns.
    """

    folder: Folder
    key: str
    changed_at: str
    count_by: tuple[str, ...] = ()
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_per_key(
            self._rows(self._parts()).where("has_key").drop("has_key"),
            self.key,
            self._version,
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated rows that were quarantined for having a null key."""
        return self._rows(self._parts()).where("NOT has_key").drop("has_key")

    def counts(self) -> DataFrame:
        """Return the ``current_rows`` count for each ``count_by`` group."""
        return (self.folder.latest() / "counts").read_table()

    def superseded(self) -> Iterator[Folder]:
        """Yield the tables superseded by the latest snapshot, newest first. A retention job may delete them."""
        snapshot_found = False
        for version in self.folder.versions():
            if snapshot_found:
                yield from filter(
                    Folder.exists,
                    (version / name for name in ("changes", "counts", "snapshot")),
                )
            snapshot_found = snapshot_found or (version / "snapshot").exists()

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch: insert new keys, and update existing keys for which the batch has a newer version."""
        parts = self._parts()
        changes_df = self._latest(
            batch.selectExpr("*", f"{self.key} IS NOT NULL AS has_key")
        )
        if parts:
            existing_df = self._identified(self._rows(parts)).selectExpr(
                "identity", *self._version, *self.count_by
            )
            changes_df = get_changed_rows(
                changes_df, existing_df, "identity", self._version
            )

        with self.folder.publish() as version:
            (version / "changes").write_table(
                changes_df.drop("identity"), partition_by=["has_key"]
            )
            if self.count_by:
                keyed_df = (version / "changes").read_table().where("has_key")
                (version / "counts").write_table(
                    moved_counts(
                        self.counts() if parts else None, keyed_df, self.count_by
                    )
                )
            if len(parts) >= self.snapshot_every:
                snapshot_df = self._latest(self._rows([*parts, version / "changes"]))
                (version / "snapshot").write_table(
                    snapshot_df.drop("identity"), partition_by=["has_key"]
                )

    @property
    def _version(self) -> tuple[str, str]:
        return self.changed_at, "row_id"

    def _parts(self) -> list[Folder]:
        """Return the folders of the latest snapshot and of the changes published after it."""
        parts = []
        for version in self.folder.versions():
            if (version / "snapshot").exists():
                return [*parts, version / "snapshot"]
            parts.append(version / "changes")
        return parts

    def _rows(self, parts: Sequence[Folder]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"Nothing has been merged into {self.folder.path}.")
        return reduce(
            DataFrame.unionByName,
            (part.read_table().drop("replaced") for part in parts),
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        """Add the ``identity`` merge key. Null keys fall back to ``row_id`` to avoid false duplicates and skew."""
        return df.selectExpr(
            "*",
            f"if(has_key, concat({self.key}, ':key'), concat(row_id, ':row')) AS identity",
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(self._identified(df), "identity", self._version)
