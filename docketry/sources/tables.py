"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder in a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.schemas import TABLE_SCHEMAS
from docketry.sources.folder import Folder

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 160 * 2**10


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of an input table."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_folder(spark, data_dir, name).path
    )


def estimate_repartition_count(table: Folder, num_batches: int = 1) -> int | None:
    """Estimate a Parquet table's target partition count across all batches, or None if a scan yields about that many.

    A scan has at most one non-empty task per row group, so only a small table can leave most cores idle.
    """
    num_files, total_bytes = table.files_and_bytes()
    num_row_groups = max(1, num_files, total_bytes // _ROW_GROUP_BYTES)
    tasks_per_batch = min(
        table.spark.sparkContext.defaultParallelism,
        total_bytes // num_batches // _MIN_TASK_BYTES,
    )
    num_partitions = num_batches * max(
        1, tasks_per_batch, total_bytes // num_batches // _ROW_GROUP_BYTES
    )
    return (
        num_partitions
        if 2 * num_row_groups <= num_partitions or num_files < num_batches
        else None
    )


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for compute-heavy per-row work, such as matching, parsing or tokenising.

    A table too small to occupy half the cores is repartitioned by its first column, which is its unique ID. A large
    table is never shuffled here.
    """
    df = read_table(spark, data_dir, name)
    num_partitions = estimate_repartition_count(get_table_folder(spark, data_dir, name))
    return df.repartition(num_partitions, df.columns[0]) if num_partitions else df
