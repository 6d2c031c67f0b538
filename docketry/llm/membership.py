"""Filter wide rows, such as texts or vectors, by a table of ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import Lookup


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``df`` with a materialized id column. ``df`` is shuffled only if ``ids`` is too large to broadcast."""
    return df.join(
        F.broadcast(ids) if Lookup.measured(ids).fits_broadcast else ids,
        ids.columns,
        how,
    )
