"""Folder abstraction for storing tables and small JSON documents on any file system that Spark supports.

Only temporary folders are ever deleted. To replace data, publish a new version: readers switch to it only once it is
complete, and a failed run leaves the previous version active. To free space, delete the tables inside old versions but
keep the version folders, which are needed to locate the latest version.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.functions.sql import identifier
from docketry.session import new_scratch_path

_SCHEMA_FILE = "_schema.json"
_PUBLISHED = "_PUBLISHED"


def encode_path_segment(name: str) -> str:
    """Percent-encode a name as a single path segment that Spark treats as neither a hidden file nor a glob."""
    return (
        re.sub(
            r"^[._]", lambda match: f"%{ord(match.group()):02X}", quote(name, safe="")
        )
        or "%"
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.qualified`` URI to a PyArrow file system and path, for use on executors."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class Folder:
    """A file system path that may not exist yet. Use ``folder / "name"`` to build a child path."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Return a unique scratch folder in the cluster's shared storage."""
        return cls(spark, new_scratch_path(spark, prefix))

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator["Folder"]:
        """Create a temporary folder in shared storage and delete it when the ``with`` block exits."""
        folder = cls.scratch(spark, prefix)
        folder.create()
        try:
            yield folder
        finally:
            file_system, path = folder._hadoop()
            file_system.delete(path, True)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self) -> tuple[Any, Any]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def rename_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        file_system, path = self._hadoop()
        if target.exists() or not file_system.rename(path, target._hadoop()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def qualified(self) -> str:
        """Return the fully qualified URI, for code that does not know Spark's default file system."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under this path."""
        file_system, path = self._hadoop()
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document. Fails if the file exists."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a small JSON document."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_table(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Write a DataFrame and its schema. Fails if the folder exists."""
        df.write.partitionBy(*partition_by).format(file_format).save(self.path)
        self.declare_table(df.schema)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame as a new table under this folder, so it survives executor loss, and read it back."""
        path = (self / uuid.uuid4().hex).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_measuring(self, df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
        """Materialise a DataFrame with ``store`` and compute an aggregate over it in the same job."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, F.expr(agg_expr).alias("value")))
        return stored_df, observation.get["value"]

    def store_all(self, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
        """Materialise any number of DataFrames sequentially into one new table, and read it back."""
        table_folder = self / uuid.uuid4().hex
        table_folder.create()
        for df in dfs:
            df.write.mode("append").parquet(table_folder.path)
        return self.spark.read.schema(schema).parquet(table_folder.path)

    def declare_table(self, schema: StructType) -> None:
        """Write the schema file if it is missing, so the table can be read without inference even when empty."""
        if not self.has_table():
            self.write_json(_SCHEMA_FILE, schema.jsonValue())

    def has_table(self) -> bool:
        """Return whether this folder contains a table."""
        return (self / _SCHEMA_FILE).exists()

    def table_schema(self) -> StructType:
        """Return the schema of the table in this folder."""
        return StructType.fromJson(self.read_json(_SCHEMA_FILE))

    def read_table(self, file_format: str = "parquet") -> DataFrame:
        """Read the table in this folder using its stored schema."""
        schema = self.table_schema()
        df = self.spark.read.schema(schema).format(file_format).load(self.path)
        return (
            df
            if df.columns == schema.names
            else df.select(*map(identifier, schema.names))
        )

    def _last_version_number(self) -> int:
        """Find the last version by exponential search. Numbers are contiguous, so no directory listing is needed."""
        low, high = 0, 1
        while self._version(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._version(mid).exists() else (low, mid)
        return low

    def _version(self, number: int) -> "Folder":
        return self / f"v{number:06d}"

    def versions(self) -> Iterator["Folder"]:
        """Iterate over the published versions, newest first."""
        candidates = map(self._version, range(self._last_version_number(), 0, -1))
        return (version for version in candidates if (version / _PUBLISHED).exists())

    def earliest_or_none(self) -> "Folder | None":
        """Return the earliest published version, or None if there is none."""
        candidates = map(self._version, range(1, self._last_version_number() + 1))
        return next(
            (version for version in candidates if (version / _PUBLISHED).exists()), None
        )

    def latest_or_none(self) -> "Folder | None":
        """Return the latest published version, or None if there is none."""
        return next(self.versions(), None)

    def latest(self) -> "Folder":
        """Return the latest published version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest_or_none()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published under {self.path}.")
        return version

    @contextmanager
    def publish(self) -> Iterator["Folder"]:
        """Yield an empty folder and commit it as the latest version on success. Not safe for concurrent writers."""
        version = self._version(self._last_version_number() + 1)
        version.create()
        yield version
        version.write_json(_PUBLISHED, {})
