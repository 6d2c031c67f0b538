"""Build and store train/test datasets and their corpora from annotation exports."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import spans as span_functions
from docketry.functions.spans import has_label
from docketry.functions.sql import identifier, literal, string_array
from docketry.operators import profile
from docketry.operators.corpus import build_corpus
from docketry.operators.documents import (
    filter_spans_by_label,
    get_presence_columns,
    rename_labels,
    rename_span_labels_sql,
    rename_spans_sql,
    union_documents,
    with_span_labels,
)
from docketry.operators.joins import TABLE_BYTES_EXPR, Lookup
from docketry.operators.splitting import SPLIT_KEY_COLUMNS, StratifiedSplitter
from docketry.plans.manifest import (
    MANIFEST_FILENAME,
    SIZE_FIELDS,
    describe,
    store_in_versions,
)
from docketry.plans.settings import (
    BY_LABEL,
    BY_SOURCE,
    DEFAULT_DATASET_SETTINGS,
    DatasetSettings,
    validate_requests,
)
from docketry.plans.workspace import Dataset, Workspace
from docketry.schemas import VALID_SPLIT_CONDITION, TRAIN
from docketry.session import run_concurrently, create_small_dataframe
from docketry.sources.folder import Folder

DATASETS_PER_PASS = 16

# Adds a ``split`` column to documents that have the ``SPLIT_INPUT_COLUMNS``.
Splitter = Callable[[DataFrame], DataFrame]

SPLIT_INPUT_COLUMNS = ("dataset_name", "stratum", "train_proportion", "seed")


@dataclass(frozen=True)
class MergedExports:
    """The ``annotated`` documents from several exports, after label renaming, and the ``labels`` to keep."""

    annotated: DataFrame
    labels: tuple[str, ...]

    def documents(self) -> DataFrame:
        """Return all documents with spans filtered by label, and the unfiltered span count as ``spans_before``."""
        return filter_spans_by_label(
            self.annotated.selectExpr("*", "size(spans) AS spans_before"), self.labels
        )

    def span_statistics(self) -> DataFrame:
        """Summarize the span counts per document, before filtering."""
        return profile.summarize_span_counts(self.annotated)

    def label_statistics(self) -> DataFrame:
        """Return span and document counts per label, before filtering."""
        return profile.label_statistics(self.annotated)


def build_dataset(
    exports: Sequence[DataFrame], settings: DatasetSettings = DEFAULT_DATASET_SETTINGS
) -> MergedExports:
    """Union exports of any format, as normalized by ``docketry.operators.documents``. Nothing is written."""
    return MergedExports(
        rename_labels(union_documents(exports), settings.renames_by_origin),
        settings.labels,
    )


def _per_dataset_sql(
    settings: Mapping[str, DatasetSettings], sql_for: Callable[[DatasetSettings], str]
) -> str:
    """Build SQL that selects an expression by ``dataset_name``. Datasets with identical SQL share a CASE branch."""
    names_by_sql = defaultdict(list)
    for name, config in settings.items():
        names_by_sql[sql_for(config)].append(literal(name))
    *branch_sqls, default_sql = names_by_sql
    when_clauses = " ".join(
        f"WHEN dataset_name IN ({', '.join(names_by_sql[sql])}) THEN {sql}"
        for sql in branch_sqls
    )
    return f"CASE {when_clauses} ELSE {default_sql} END" if branch_sqls else default_sql


def _stratum(settings: DatasetSettings) -> str:
    if settings.stratify_column == BY_LABEL:
        return "sort_array(array_distinct(_kept_labels))"
    return f"array({'source' if settings.stratify_column == BY_SOURCE else identifier(settings.stratify_column)})"


def _build_dataset_variants(
    documents: DataFrame, settings: Mapping[str, DatasetSettings]
) -> DataFrame:
    """Replicate documents per dataset in one scan, renaming labels and adding split inputs. Spans are not yet filtered.

    Labels are extracted from the spans once, before the explode. The split metadata needs only the labels.
    """
    per_dataset = partial(_per_dataset_sql, settings)
    kept_labels_sql = per_dataset(
        lambda config: f"filter(_labels, label -> array_contains({string_array(config.labels)}, label))"
    )
    return (
        with_span_labels(documents)
        .selectExpr("*", f"explode({string_array(settings)}) AS dataset_name")
        .withColumn(
            "spans",
            F.expr(
                per_dataset(lambda config: rename_spans_sql(config.renames_by_origin))
            ),
        )
        .withColumn(
            "_labels",
            F.expr(
                per_dataset(
                    lambda config: rename_span_labels_sql(config.renames_by_origin)
                )
            ),
        )
        .selectExpr("*", f"{kept_labels_sql} AS _kept_labels")
        .selectExpr(
            "* EXCEPT (_kept_labels)",
            "size(_kept_labels) AS kept_spans",
            f"{per_dataset(_stratum)} AS stratum",
            f"{per_dataset(lambda config: f'{float(config.train_proportion)!r}D')} AS train_proportion",
            f"{per_dataset(lambda config: f'{int(config.seed)}L')} AS seed",
        )
    )


def _split_exactly(variants: DataFrame, scratch: Folder) -> tuple[DataFrame, DataFrame]:
    """Apply an exact stratified split to every dataset. Return the split metadata and the split documents.

    The metadata holds each document's ID, stratum, random sort key and manifest inputs, but no text, and is
    materialized once. The full documents are only joined to the per-stratum cutoffs as they are written.
    """
    splitter = StratifiedSplitter(
        ["dataset_name", "stratum"], "train_proportion", "seed"
    )
    keyed_df = splitter.draw(variants)
    projected_df = keyed_df.selectExpr(
        *SPLIT_KEY_COLUMNS, "origin", "file_name", "source", "kept_spans", "_labels"
    )
    metadata_df, row_count = scratch.store_measuring(projected_df, "count(*)")
    cutoffs = Lookup(
        *scratch.store_measuring(
            splitter.cut_offs(metadata_df, row_count), TABLE_BYTES_EXPR
        )
    )
    flat_metadata_df = metadata_df.selectExpr(
        "*", "_stratum.dataset_name", "_stratum.stratum"
    )
    return splitter.decide(flat_metadata_df, cutoffs), splitter.decide(
        keyed_df, cutoffs
    )


def _build_presence_flag_exprs(settings: DatasetSettings) -> dict[str, str]:
    """Return the SQL for each label presence flag. Empty unless the dataset is stratified by label."""
    labels = settings.labels if settings.stratify_column == BY_LABEL else ()
    return {
        column: has_label("_labels", [label])
        for label, column in get_presence_columns(labels).items()
    }


def _write_documents(
    versions: Mapping[str, Folder],
    split: DataFrame,
    settings: Mapping[str, DatasetSettings],
) -> None:
    kept_spans_sql = _per_dataset_sql(
        settings, lambda config: span_functions.filter_by_labels("spans", config.labels)
    )
    filtered_df = split.selectExpr("*", "size(spans) AS spans_before").withColumn(
        "spans", F.expr(kept_spans_sql)
    )
    shared_columns = filtered_df.drop(
        "kept_spans", "_labels", *SPLIT_INPUT_COLUMNS
    ).columns
    flags = {
        column: F.expr(
            _per_dataset_sql(
                settings,
                lambda config, column=column: _build_presence_flag_exprs(config).get(
                    column, "NULL"
                ),
            )
        )
        for column in dict.fromkeys(
            column
            for config in settings.values()
            for column in _build_presence_flag_exprs(config)
        )
    }
    documents = (
        filtered_df.select("dataset_name", "_labels", *map(identifier, shared_columns))
        .withColumns(flags)
        .drop("_labels")
    )
    columns = {
        name: [*shared_columns, *_build_presence_flag_exprs(config)]
        for name, config in settings.items()
    }
    store_in_versions(
        versions, "documents", documents, partition_by=["split"], columns=columns
    )


def create_datasets(
    requests: Mapping[Dataset, DatasetSettings],
    exports: Sequence[DataFrame],
    splitter: Splitter | None = None,
    files: DataFrame | None = None,
) -> list[dict[str, Any]]:
    """Create several datasets from the same exports, and return their manifests.

    Regardless of the number of datasets, the exports are scanned twice and never cached: once without the text to
    compute the exact split, and once to write the documents. The output of a custom ``splitter`` is materialized in
    full instead, since it may depend on any column. Documents and manifest are published atomically. ``files`` lists
    the inputs by ``file_name``, with an ``origin`` if they were used; it defaults to the files that produced a document.
    """
    settings = {dataset.name: config for dataset, config in requests.items()}
    unioned_df = union_documents(exports)
    missing_columns = {
        column for config in settings.values() for column in config.extra_columns
    } - set(unioned_df.columns)
    unioned_df = unioned_df.selectExpr(
        "*",
        *(
            f"string(NULL) AS {identifier(column)}"
            for column in sorted(missing_columns)
        ),
    )
    variants = _build_dataset_variants(unioned_df, settings)
    with Folder.temporary(
        unioned_df.sparkSession, "tickets"
    ) as scratch, ExitStack() as publish_stack:
        if splitter:
            metadata_df = split_df = with_span_labels(
                scratch.store(splitter(variants.drop("_labels")))
            )
        else:
            metadata_df, split_df = _split_exactly(variants, scratch)
        versions = {
            dataset.name: publish_stack.enter_context(dataset.versions.publish())
            for dataset in requests
        }
        if files is None:
            first_dataset_df = metadata_df.where(
                f"dataset_name = {literal(next(iter(settings)))}"
            )
            files = first_dataset_df.groupBy("file_name", "origin").agg(
                F.expr("count(*) AS records")
            )
        manifest_contents, _ = run_concurrently(
            unioned_df.sparkSession,
            partial(describe, metadata_df, files, versions, scratch),
            partial(_write_documents, versions, split_df, settings),
        )
        manifests = [
            {
                "dataset_name": name,
                **asdict(config),
                "columns": config.columns,
                **manifest_contents[name],
            }
            for name, config in settings.items()
        ]
        for version, manifest in zip(versions.values(), manifests, strict=True):
            version.write_json(MANIFEST_FILENAME, manifest)
    return manifests


def create_dataset(
    dataset: Dataset,
    exports: Sequence[DataFrame],
    settings: DatasetSettings = DEFAULT_DATASET_SETTINGS,
    splitter: Splitter | None = None,
) -> dict[str, Any]:
    """Union and split the exports, publish the documents with their manifest, and return the manifest."""
    return create_datasets({dataset: settings}, exports, splitter)[0]


def create_requested_datasets(
    workspace: Workspace, exports: Sequence[DataFrame], requests: DataFrame
) -> DataFrame:
    """Create a dataset for each valid row of ``requests``. Nothing is written for invalid requests.

    Returns each request's ``status`` and, for created datasets, the stratum count, kept span count and split sizes.
    """
    report_rows = []
    for batch in batched(
        validate_requests(requests).toLocalIterator(), DATASETS_PER_PASS
    ):
        report_rows += [
            (row.dataset_name, row.problem, *[None] * len(SIZE_FIELDS))
            for row in batch
            if row.problem
        ]
        if valid_rows := [row for row in batch if not row.problem]:
            settings_by_dataset = {
                workspace.dataset(row.dataset_name): DatasetSettings.from_request(row)
                for row in valid_rows
            }
            for manifest in create_datasets(settings_by_dataset, exports):
                report_rows.append(
                    (
                        manifest["dataset_name"],
                        "created",
                        *map(manifest.get, SIZE_FIELDS),
                    )
                )
    schema = f"dataset_name string, status string, {', '.join(f'{field} bigint' for field in SIZE_FIELDS)}"
    return create_small_dataframe(requests.sparkSession, report_rows, schema)


def prepare_corpus(
    dataset: Dataset,
    rows: DataFrame | None = None,
    annotation_format: Callable[[DataFrame], DataFrame] | None = None,
    keep_empty: bool = False,
) -> None:
    """Tokenise and align both splits, and store them as the dataset's corpus.

    ``rows`` defaults to the dataset's documents. Raw export rows require an ``annotation_format``, and are assigned
    to the train split unless they have a ``split`` column.
    """
    documents = dataset.documents() if rows is None else rows
    if annotation_format is not None:
        documents = annotation_format(documents)
    if "split" not in documents.columns:
        documents = documents.selectExpr("*", f"'{TRAIN}' AS split")
    dataset.store_corpus(
        build_corpus(documents.where(VALID_SPLIT_CONDITION), keep_empty)
    )
