"""Schemas and reader for the corpus tables, each stored as a ``<name>.parquet`` file or folder in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.tables import get_table_folder, estimate_repartition_count

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning by its id column only if it is too small to use half the cores."""
    folder = get_table_folder(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(folder.path)
    num_partitions = estimate_repartition_count(folder)
    return df.repartition(num_partitions, df.columns[0]) if num_partitions else df
