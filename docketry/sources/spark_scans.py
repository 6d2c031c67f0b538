"""Read standard export files with Spark's built-in CSV, JSON and text sources, using explicit schemas."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docketry.session import run_concurrently, create_small_dataframe
from docketry.sources import task_exports
from docketry.sources.export_formats import SOME_CSV, TASK_JSON, TASK_LINES
from docketry.sources.split_csv import CSV_OPTIONS

# The driver holds all paths of a scan in memory, so a folder is read in batches of this many files.
MAX_FILES_PER_SCAN = 20_000

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILES_SCHEMA = (
    "url string, file_name string, part bigint, kind string, places array<int>"
)


def scan_ordinary_files(files_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the records of files that ``file_shapes`` classified as Spark-readable, one DataFrame per batch of files.

    Each record has ``file_name``, ``part`` and ``kind``, plus the requested ``fields`` for CSV or the ``task`` for
    JSON; a malformed JSON line has neither. CSV files with the same column count and line ending share a scan, and each
    file's column order is applied to its records afterwards.
    """
    source_expr = (
        f"if(kind IN ('{TASK_JSON}', '{TASK_LINES}'), kind, '{SOME_CSV}') AS source"
    )
    scan_expr = f"struct({source_expr}, width, line_end, splittable) AS scan"
    listing_df = files_df.selectExpr(
        scan_expr, "url", "file_name", "part", "kind", "places"
    )
    spark = _create_scan_session(files_df.sparkSession)
    for file_batch in batched(
        listing_df.toLocalIterator(prefetchPartitions=True), MAX_FILES_PER_SCAN
    ):
        yield _read_records(spark, file_batch)


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Clone the session with file listing capped at one task per core, leaving the caller's config unchanged.

    By default Spark launches one listing task per path, and each task's reporting overhead on the driver is ten times
    the size of its result.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(
        _LISTING_PARALLELISM_KEY,
        min(
            int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
            spark.sparkContext.defaultParallelism,
        ),
    )
    return session


def _read_records(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    urls_by_scan = defaultdict(list)
    for file in files:
        urls_by_scan[file.scan].append(file.url)
    records_df = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark,
            *(partial(_scan_files, spark, *group) for group in urls_by_scan.items()),
        ),
    )
    metadata_df = create_small_dataframe(
        spark, [file[1:] for file in files], _FILES_SCHEMA
    )
    # Normalise the join key: Spark reports paths percent-encoded and may add extra slashes.
    decoded_path = F.expr("url_decode(replace(file_path, '+', '%2B'))")
    joined_df = records_df.join(
        F.broadcast(metadata_df),
        F.regexp_replace(decoded_path, "/+", "/") == F.regexp_replace("url", "/+", "/"),
    )
    fields_expr = "transform(places, place -> nullif(cells[place], '')) AS fields"
    return joined_df.selectExpr("file_name", "part", "kind", fields_expr, "task")


def _scan_files(spark: SparkSession, scan: Row, urls: Sequence[str]) -> DataFrame:
    """Read the files, returning each record's ``file_path`` with either its CSV ``cells`` or its JSON ``task``."""
    reader = spark.read.option("recursiveFileLookup", True)
    null_cells_expr = "CAST(NULL AS array<string>) AS cells"
    if scan.source == TASK_JSON:
        return task_exports.read_task_arrays(reader, urls).selectExpr(
            "*", null_cells_expr
        )
    if scan.source == TASK_LINES:
        return task_exports.read_task_lines(reader, urls).selectExpr(
            "*", null_cells_expr
        )
    columns = [f"cell_{i}" for i in range(scan.width)]
    csv_options = CSV_OPTIONS | {
        "lineSep": scan.line_end,
        "multiLine": not scan.splittable,
    }
    records_df = reader.options(**csv_options).csv(
        urls, ", ".join(f"{column} string" for column in columns)
    )
    null_task_expr = f"CAST(NULL AS {task_exports.TASK}) AS task"
    return records_df.selectExpr(
        "_metadata.file_path", f"array({', '.join(columns)}) AS cells", null_task_expr
    )
