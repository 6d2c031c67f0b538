"""Streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from docketry.schemas import TABLE_SCHEMAS
from docketry.sources.folder import Folder
from docketry.sources.tables import (
    read_table,
    get_table_folder,
    estimate_repartition_count,
)


def read_input_stream(
    input_folder: Folder, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of ``table_name``."""
    reader = input_folder.spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_folder.path)


def replay_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Stream a whole input table in about ``num_batches`` micro-batches, to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first repartitioned and staged in shared storage.
    """
    df = read_table(spark, data_dir, table_name)
    input_folder = get_table_folder(spark, data_dir, table_name)
    if num_files := estimate_repartition_count(input_folder, num_batches):
        input_folder = Folder.scratch(spark, f"{table_name}-inbox")
        df.repartition(num_files, df.columns[0]).write.parquet(input_folder.path)
    return read_input_stream(
        input_folder,
        table_name,
        max(1, (num_files or len(df.inputFiles())) // num_batches),
    )
