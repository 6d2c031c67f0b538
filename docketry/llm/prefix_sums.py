"""Distributed prefix sums over ordered rows, without moving an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.sources.folder import Folder


def with_prefix_sum(
    df: DataFrame,
    value_column: str,
    order_by: Sequence[str],
    scratch: Folder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``before`` column with the exclusive prefix sum of ``value_column`` in each ``within`` group.

    The ``within`` columns must not contain nulls. Rows are range-partitioned, so a large group is spread over many
    tasks. Each partition is summed independently, and only the partition totals are combined per group. The partitioned
    data is materialized because the range boundaries are sampled and could change on recomputation.
    """

    def exclusive_sum(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - F.col(column)

    keys = [*within, "sort_range"]
    partitioned_df = scratch.store(
        df.repartitionByRange(*within, *order_by).withColumn(
            "sort_range", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*keys).agg(
        F.sum(value_column).alias("range_total")
    )
    offsets_df = totals_df.select(
        *keys, exclusive_sum("range_total", within, ["sort_range"]).alias("range_start")
    )
    prefix_sum = F.col("range_start") + exclusive_sum(value_column, keys, order_by)
    return partitioned_df.join(offsets_df, keys).select(
        *df.columns, prefix_sum.alias("before")
    )
