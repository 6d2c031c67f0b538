"""Read and write dataset splits as span CSV files, for tools that cannot read Parquet.

The files have the same columns as a span export, so they can also be ingested into a later dataset.
"""

import uuid

from pyspark.sql import DataFrame

from docketry.schemas import VALID_SPLIT_CONDITION, SPANS_TYPE
from docketry.sources.folder import Folder

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, Spark would treat NUL as an escape character and
# drop it. An explicit lineSep stops Spark from rewriting CR and LF inside quoted values.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_split_csv(documents_df: DataFrame, folder: Folder) -> None:
    """Write train and test documents as CSV partitioned by split, one record per document with its spans as JSON."""
    records_df = documents_df.where(VALID_SPLIT_CONDITION).selectExpr(
        "doc_id",
        "source AS Source",
        "text AS Text",
        """to_json(transform(spans, span -> named_struct('start', span.start, 'end', span.end, 'labels', span.labels)),
                   map('ignoreNullFields', 'false')) AS label""",
        "split",
    )
    records_df.write.partitionBy("split").options(**CSV_OPTIONS).csv(folder.path)
    folder.declare_table(records_df.schema)


def read_split_csv(folder: Folder) -> DataFrame:
    """Read the output of ``write_split_csv``. Filtering on ``split`` prunes the other partitions."""
    # Null is written as an empty field and the empty string as "". Spark distinguishes them only if nullValue is a
    # sentinel that matches no real value.
    reader = folder.spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    records_df = reader.schema(folder.table_schema()).csv(folder.path)
    return records_df.selectExpr(
        "doc_id",
        "split",
        "Source AS source",
        "Text AS text",
        f"from_json(label, '{SPANS_TYPE}') AS spans",
    )
