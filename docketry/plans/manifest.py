"""The dataset manifest: a JSON file that records how a dataset was built and what it contains.

The layout is independent of dataset size. Settings, sizes and per-label statistics are stored inline. The manifest also
references two sidecar tables: ``sources`` (document counts per source and split) and ``files`` (the input files).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from docketry.functions.sql import identifier, string_array
from docketry.operators.documents import CSV, JSON, OFFSET
from docketry.operators.profile import profile_datasets
from docketry.session import run_concurrently
from docketry.sources.folder import Folder

MANIFEST_FILENAME = "manifest.json"
SIZE_FIELDS = ("strata", "kept_spans", "train_size", "test_size")

_SOURCES, _FILES = "sources", "files"
_FILE_LIST_EXTENSIONS = {"csv_filenames": ".csv", "json_filenames": ".json"}
_FILE_COUNT_AGGS = (
    f"count_if(origin IN ('{CSV}', '{OFFSET}')) AS num_csvs",
    f"count_if(origin = '{JSON}') AS num_jsons",
)
_TOTAL_COLUMNS = (
    "spans",
    "rows_with_label",
    "train_spans",
    "test_spans",
    "train_documents",
    "test_documents",
)
_OVERALL_STATISTICS = (
    "train_proportion",
    "num_csvs",
    "num_jsons",
    "train_size",
    "test_size",
    "max_labels_per_row",
    "avg_labels_per_row",
    "med_labels_per_row",
)
_LABEL_STATISTICS = ("rows_with_label", "max_instances_per_row")


def describe(
    split: DataFrame, files: DataFrame, versions: Mapping[str, Folder], scratch: Folder
) -> dict[str, dict[str, Any]]:
    """Write each dataset's sidecar tables to its version folder, and return the manifest content by ``dataset_name``.

    ``split`` has the unfiltered ``_labels`` of each document, so the statistics show what the label filter drops.
    ``files`` has one row per ``file_name``, with the ``origin`` of its documents unless the file was skipped.
    """

    def write_file_report() -> dict[str, int]:
        when_clauses = " ".join(
            f"WHEN endswith(file_name, '{extension}') THEN '{name}'"
            for name, extension in _FILE_LIST_EXTENSIONS.items()
        )
        observed_df = files.observe(
            observation := Observation(), *map(F.expr, _FILE_COUNT_AGGS)
        )
        classified_df = observed_df.selectExpr(
            "*", f"CASE {when_clauses} END AS listed_under"
        )
        exploded_df = classified_df.selectExpr(
            "*", f"explode({string_array(versions)}) AS dataset_name"
        )
        store_in_versions(versions, _FILES, exploded_df, file_format="json")
        return observation.get

    def compute_statistics() -> list[Row]:
        profile_df = scratch.store(profile_datasets(split))
        sources_df = profile_df.where("topic = 'source'")
        sizes_df = sources_df.selectExpr(
            "dataset_name", "key AS source", "train_documents", "test_documents"
        )
        write_sizes = partial(
            store_in_versions, versions, _SOURCES, sizes_df, file_format="json"
        )
        return run_concurrently(
            scratch.spark, _summarize_profile(profile_df).collect, write_sizes
        )[0]

    file_metadata, summary_rows = run_concurrently(
        scratch.spark, write_file_report, compute_statistics
    )
    file_metadata |= {"file_report": _FILES} | {
        name: {"table": _FILES, "listed_under": name} for name in _FILE_LIST_EXTENSIONS
    }
    return {
        name: file_metadata
        | _build_manifest_content(
            [row for row in summary_rows if row.dataset_name == name]
        )
        for name in versions
    }


def store_in_versions(
    versions: Mapping[str, Folder],
    title: str,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    columns: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Write the rows of each ``dataset_name`` to a table named ``title`` in that dataset's version folder.

    Multiple datasets are written to a staging folder in one job, and each partition is then moved into place. In that
    case ``columns`` can select each dataset's columns. By default, all columns except ``dataset_name`` are included.
    """
    if len(versions) == 1:
        (next(iter(versions.values())) / title).write_table(
            rows.drop("dataset_name"), partition_by, file_format
        )
        return
    staging_folder = next(iter(versions.values())) / f"_{title}"
    indexed_df = rows.selectExpr(
        "* EXCEPT (dataset_name)",
        f"array_position({string_array(versions)}, dataset_name) AS _n",
    )
    indexed_df.write.partitionBy("_n", *partition_by).format(file_format).save(
        staging_folder.path
    )
    for index, (name, version) in enumerate(versions.items(), start=1):
        if (partition := staging_folder / f"_n={index}").exists():
            partition.rename_to(version / title)
        projected_df = (
            rows.select(*map(identifier, columns[name]))
            if columns
            else rows.drop("dataset_name")
        )
        (version / title).declare_table(projected_df.schema)


def _summarize_profile(profile_df: DataFrame) -> DataFrame:
    """Aggregate each dataset's profile to one row per label and one row for each other topic."""
    median_sql = "percentile(if(topic = 'spans', max_instances_per_row, NULL), 0.5, rows_with_label) AS median"
    return profile_df.groupBy(
        "dataset_name", "topic", F.expr("if(topic = 'label', key, NULL) AS label")
    ).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        *map(
            F.expr,
            (
                "max(max_instances_per_row) AS max_instances_per_row",
                "count(*) AS key_count",
                median_sql,
            ),
        ),
    )


def _build_manifest_content(summary_rows: list[Row]) -> dict[str, Any]:
    stats_by_topic = defaultdict(
        dict, {row.topic: row.asDict() for row in summary_rows}
    )
    source_stats = stats_by_topic["source"]
    span_stats = stats_by_topic["spans"]
    label_rows = sorted(
        (row for row in summary_rows if row.topic == "label"),
        key=lambda row: (row.label is None, row.label),
    )
    return {
        "documents": span_stats.get("rows_with_label", 0),
        "max_labels_per_row": span_stats.get("max_instances_per_row"),
        "avg_labels_per_row": (
            span_stats["spans"] / span_stats["rows_with_label"] if span_stats else None
        ),
        "med_labels_per_row": span_stats.get("median"),
        "strata": stats_by_topic["stratum"].get("key_count", 0),
        "kept_spans": source_stats.get("spans", 0),
        "train_size": source_stats.get("train_documents", 0),
        "test_size": source_stats.get("test_documents", 0),
        "statistics": {
            "labels": [
                {
                    name: row[name]
                    for name in ("label", "max_instances_per_row", *_TOTAL_COLUMNS)
                }
                for row in label_rows
            ],
            "sources": {"table": _SOURCES},
        },
    }


def read_manifest_statistics(version: Folder) -> DataFrame:
    """Read a manifest's statistics as ``statistic``, ``label`` and ``value`` rows, for comparing datasets in SQL."""

    def build_fields_ddl(names: tuple[str, ...]) -> str:
        return ", ".join(f"{name} double" for name in names)

    def unpivot(df: DataFrame, names: tuple[str, ...], label_sql: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', {label_sql}, double({name})" for name in names
        )
        return df.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (statistic, label, value)"
        )

    labels_type = f"array<struct<label string, {build_fields_ddl(_LABEL_STATISTICS)}>>"
    schema = f"{build_fields_ddl(_OVERALL_STATISTICS)}, statistics struct<labels {labels_type}>"
    manifest_df = version.spark.read.json(
        (version / MANIFEST_FILENAME).path, schema, multiLine=True
    )
    labels_df = manifest_df.selectExpr("inline(statistics.labels)")
    return unpivot(manifest_df, _OVERALL_STATISTICS, "string(NULL)").union(
        unpivot(labels_df, _LABEL_STATISTICS, "label")
    )
