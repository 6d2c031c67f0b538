"""Backfill jobs for the tables that are updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.plans import deliveries
from docketry.sources.folder import Folder
from docketry.sources.tables import read_spread, read_table


def merge_task_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all task exports in two batches split by file, and return each task's latest revision."""
    tasks_df = read_table(spark, data_dir, "annotation_tasks")
    folder = Folder.scratch(spark, "tasks")
    in_first_batch = F.xxhash64("file_name") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        deliveries.merge_task_exports(folder, tasks_df.where(batch_filter))
    latest_df = deliveries.get_task_table(folder).read()
    return latest_df.selectExpr(
        "task_id", "row_id", "file_name", "source", "text", "size(spans) AS span_count"
    )


def upsert_sentence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in two batches split at the ``received_at`` midpoint, and return each sentence's current term."""
    midpoint_expr = (
        "string(min(received_at) + (max(received_at) - min(received_at)) / 2)"
    )
    (cutoff,) = (
        read_table(spark, data_dir, "sentence_texts")
        .selectExpr(midpoint_expr)
        .collect()[0]
    )
    feed_df = read_spread(spark, data_dir, "sentence_texts")
    folder = Folder.scratch(spark, "terms")
    in_first_batch = F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz")
    for batch_filter in (in_first_batch, ~in_first_batch):
        deliveries.upsert_sentence_records(folder, feed_df.where(batch_filter))
    return deliveries.get_term_table(folder).read().drop("filed_at")
