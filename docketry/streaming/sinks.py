"""Exactly-once streaming sinks. Each stores its checkpoint in a hidden subdirectory of its output folder."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docketry.sources.folder import Folder


def _create_stream_writer(
    stream_df: DataFrame, folder: Folder, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", (folder / "_progress").path
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_append_sink(
    stream_df: DataFrame,
    folder: Folder,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to the table read by ``folder.read_table()``. Spark's file sink hides files from uncommitted batches."""
    folder.declare_table(stream_df.schema)
    return (
        _create_stream_writer(stream_df, folder, trigger_interval)
        .partitionBy(*partition_by)
        .format("parquet")
        .start(folder.path)
    )


def start_foreach_batch_sink(
    stream_df: DataFrame,
    folder: Folder,
    trigger_interval: str | None,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its batch number. The callback must be idempotent."""
    return (
        _create_stream_writer(stream_df, folder, trigger_interval)
        .outputMode(output_mode)
        .foreachBatch(write_batch)
        .start()
    )


def _publish_totals_version(
    folder: Folder, totals: DataFrame, batch_number: int
) -> None:
    with folder.publish() as version:
        (version / "totals").write_table(totals)
        version.write_json("batch.json", batch_number)


def publish_totals(
    totals: DataFrame, folder: Folder, trigger_interval: str | None
) -> StreamingQuery:
    """Publish a full snapshot of a small streaming aggregate after each batch, for ``read_current_totals``."""
    return start_foreach_batch_sink(
        totals,
        folder,
        trigger_interval,
        partial(_publish_totals_version, folder),
        "complete",
    )


def add_to_totals(
    folder: Folder,
    increments_df: DataFrame,
    key_columns: Sequence[str],
    batch_number: int,
) -> None:
    """Publish the totals of all earlier batches plus this batch's increments. Retrying a batch is idempotent."""
    previous_version = next(
        (
            version
            for version in folder.versions()
            if version.read_json("batch.json") < batch_number
        ),
        None,
    )
    combined_df = (
        increments_df.union((previous_version / "totals").read_table())
        if previous_version
        else increments_df
    )
    sum_exprs = [
        F.expr(f"sum({column}) AS {column}")
        for column in increments_df.columns
        if column not in key_columns
    ]
    _publish_totals_version(
        folder, combined_df.groupBy(*key_columns).agg(*sum_exprs), batch_number
    )


def read_current_totals(folder: Folder) -> DataFrame:
    """Read the most recently published totals."""
    return (folder.latest() / "totals").read_table()
