"""Distribution of a table that every task needs in full, such as a model, from the driver to the executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from docketry.operators import joins
from docketry.sources.folder import Folder, resolve_filesystem

# Called inside a task to load the distributed table.
TableLoader = Callable[[], pa.Table]


def distribute_table(spark: SparkSession, table: pa.Table) -> TableLoader:
    """Broadcast a table if it is small enough, otherwise write it to shared storage for tasks to read."""
    if table.nbytes > joins.BROADCAST_BYTES:
        return _distribute_via_storage(table, Folder.scratch(spark, "shipped"))
    broadcast_table = spark.sparkContext.broadcast(table)
    return lambda: broadcast_table.value


@contextmanager
def shipped(spark: SparkSession, table: pa.Table) -> Iterator[TableLoader]:
    """Distribute a table like ``distribute_table`` for the actions in a ``with`` block, and clean up on exit."""
    if table.nbytes > joins.BROADCAST_BYTES:
        with Folder.temporary(spark, "shipped") as folder:
            yield _distribute_via_storage(table, folder)
        return
    broadcast_table = spark.sparkContext.broadcast(table)
    try:
        yield lambda: broadcast_table.value
    finally:
        broadcast_table.unpersist()


def _distribute_via_storage(table: pa.Table, folder: Folder) -> TableLoader:
    folder.create()
    location = (folder / "table.arrow").qualified()
    file_system, path = resolve_filesystem(location)
    with file_system.open_output_stream(path) as stream, pa.ipc.new_stream(
        stream, table.schema
    ) as writer:
        writer.write(table)

    def load_table() -> pa.Table:
        file_system, path = resolve_filesystem(location)
        with file_system.open_input_stream(path) as stream:
            return pa.ipc.open_stream(stream).read_all()

    return load_table
