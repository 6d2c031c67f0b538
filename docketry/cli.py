"""Command-line interface. Paths may be on any file system that Spark can access."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.labels import CORE_LABELS, LEGACY_RENAMES
from docketry.operators.analysis import Rules, analyze_sentences
from docketry.operators.corpus import explode_entity_texts
from docketry.operators.duration_search import search_durations
from docketry.operators.splitting import DEFAULT_TRAIN_PROPORTION
from docketry.plans import experiments
from docketry.plans.datasets import prepare_corpus
from docketry.plans.file_intake import (
    DEFAULT_KINDS,
    FILE_KINDS,
    SPLIT_KINDS,
    create_dataset_from_folder,
    import_split,
)
from docketry.plans.manifest import SIZE_FIELDS
from docketry.plans.settings import BY_LABEL, BY_SOURCE, DatasetSettings
from docketry.plans.workspace import Workspace
from docketry.schemas import TABLE_SCHEMAS
from docketry.session import build_session
from docketry.sources.drop_folder import check_files
from docketry.sources.folder import Folder
from docketry.sources.listing import list_files
from docketry.tagger.imported import ImportedTagger

_TRAINERS = {
    "fixed": experiments.train_tagger,
    "early-stopping": experiments.train_with_early_stopping,
    "checkpoints": experiments.train_with_step_checkpoints,
    "tuned": experiments.tune_tagger,
}


def _open_workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    return Workspace(Folder(spark, options.workspace))


def _load_word_vectors(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return (
        spark.read.schema(TABLE_SCHEMAS["word_vectors"]).parquet(options.vectors)
        if options.vectors
        else None
    )


def _show_scores(scores_df: DataFrame) -> None:
    scores_df.orderBy("label").show(scores_df.count(), truncate=False)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one structured record for each text in a Parquet table."""
    texts_df = spark.read.parquet(options.texts)
    rules = Rules(compat=options.compat)
    analyze_sentences(
        texts_df, [options.id_column], options.text_column, rules
    ).write.parquet(options.output)


def _durations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the distinct durations found in each text in a Parquet table."""
    texts_df = spark.read.parquet(options.texts)
    rules = Rules(compat=options.compat)
    search_durations(
        texts_df, [options.id_column], options.text_column, rules
    ).write.parquet(options.output)


def _tag_entities(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag the texts in a Parquet table with an experiment's best model and write the entities."""
    tagger = _open_workspace(spark, options).experiment(options.experiment).best_model()
    tagged_df = tagger.tag(spark.read.parquet(options.texts), options.text_column)
    explode_entity_texts(
        tagged_df, [options.id_column], options.text_column
    ).write.parquet(options.output)


def _tag_with_imported_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tag the texts in a Parquet table with an externally trained model and write the entities."""
    tagger = ImportedTagger.load(Folder(spark, options.model))
    tagged_df = tagger.tag(spark.read.parquet(options.texts), options.text_column)
    explode_entity_texts(
        tagged_df, [options.id_column], options.text_column
    ).write.parquet(options.output)


def _check_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the format and record count of every file in a drop folder as JSON."""
    with Folder.temporary(spark, "intake") as scratch:
        check_files(
            list_files(Folder(spark, options.exports), scratch=scratch), scratch
        ).write.json(options.output)


def _create_dataset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a train/test dataset and its corpus from a drop folder of exports."""
    settings = DatasetSettings(
        tuple(options.labels),
        options.train_proportion,
        options.stratify_column,
        options.csv_renames,
        options.json_renames,
        options.seed,
        tuple(options.extra_columns),
    )
    dataset = _open_workspace(spark, options).dataset(options.dataset)
    create_dataset_from_folder(
        dataset, Folder(spark, options.exports), settings, options.kinds, options.files
    )
    prepare_corpus(dataset)
    manifest = dataset.manifest()
    print(json.dumps({field: manifest[field] for field in SIZE_FIELDS}))


def _import_split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import existing train and test CSV files as a dataset and its corpus, preserving the split assignments."""
    dataset = _open_workspace(spark, options).dataset(options.dataset)
    index_column = None if options.fresh_ids else options.index_column
    import_split(
        dataset,
        Folder(spark, options.train),
        Folder(spark, options.test),
        index_column,
        options.kind,
    )


def _export_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a dataset's splits as span CSV files in the dataset's folder."""
    dataset = _open_workspace(spark, options).dataset(options.dataset)
    dataset.store_csv(dataset.documents())


def _run_experiment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and evaluate a tagger on a stored dataset, creating the dataset first if --exports is given."""
    workspace = _open_workspace(spark, options)
    workspace.experiment(options.experiment).check_unused()
    if options.exports:
        _create_dataset(spark, options)
    train_kwargs = {
        "vectors": _load_word_vectors(spark, options),
        "trainer": _TRAINERS[options.training],
    }
    _show_scores(
        experiments.run_experiment(
            workspace, options.experiment, options.dataset, **train_kwargs
        )
    )


def _resume_experiment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume an interrupted experiment that was training with checkpoints, and evaluate it."""
    workspace = _open_workspace(spark, options)
    _show_scores(
        experiments.resume_experiment(
            workspace, options.experiment, _load_word_vectors(spark, options)
        )
    )


def _add_text_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("texts", help="a Parquet table with an id and a text column")
    subparser.add_argument(
        "output", help="the Parquet table to write; it must not exist"
    )
    subparser.add_argument("--id-column", default="id")
    subparser.add_argument("--text-column", default="text")


def _add_dataset_options(
    subparser: argparse.ArgumentParser, exports_required: bool
) -> None:
    subparser.add_argument(
        "--exports", required=exports_required, help="a folder of CSV and JSON exports"
    )
    subparser.add_argument(
        "--files", nargs="+", help="the files of that folder to use; by default all"
    )
    subparser.add_argument(
        "--extra-columns", nargs="+", default=(), help="further CSV columns to keep"
    )
    subparser.add_argument(
        "--kinds", nargs="+", choices=list(FILE_KINDS), default=DEFAULT_KINDS
    )
    subparser.add_argument("--labels", nargs="+", default=CORE_LABELS)
    subparser.add_argument(
        "--train-proportion", type=float, default=DEFAULT_TRAIN_PROPORTION
    )
    subparser.add_argument(
        "--stratify-column",
        default=BY_SOURCE,
        help=f"{BY_SOURCE}, {BY_LABEL} or an extra column",
    )
    subparser.add_argument(
        "--csv-renames",
        type=json.loads,
        default=LEGACY_RENAMES,
        help='such as {"OLD": "NEW"}',
    )
    subparser.add_argument("--json-renames", type=json.loads, default={})
    subparser.add_argument("--seed", type=int, default=0)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docketry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    for subparser in (
        add_command("analyze", _analyze),
        add_command("durations", _durations),
    ):
        _add_text_options(subparser)
        subparser.add_argument(
            "--compat",
            action="store_true",
            help="use the older rules, misreadings included",
        )
    _add_text_options(add_command("tag", _tag_entities, "--workspace", "--experiment"))
    _add_text_options(add_command("tag-imported", _tag_with_imported_model, "--model"))
    add_command("check-files", _check_files, "--exports", "--output")
    _add_dataset_options(
        add_command("create-dataset", _create_dataset, "--workspace", "--dataset"),
        exports_required=True,
    )
    import_parser = add_command(
        "import-split", _import_split, "--workspace", "--dataset", "--train", "--test"
    )
    import_parser.add_argument(
        "--index-column",
        default="",
        help="the column of document ids; by default the unnamed one",
    )
    import_parser.add_argument(
        "--fresh-ids",
        action="store_true",
        help="give new ids instead of reading an index column",
    )
    import_parser.add_argument("--kind", choices=SPLIT_KINDS, default=SPLIT_KINDS[0])
    add_command("export-csv", _export_csv, "--workspace", "--dataset")
    experiment_parser = add_command(
        "run-experiment", _run_experiment, "--workspace", "--experiment", "--dataset"
    )
    _add_dataset_options(experiment_parser, exports_required=False)
    experiment_parser.add_argument(
        "--training", choices=list(_TRAINERS), default="early-stopping"
    )
    for subparser in (
        experiment_parser,
        add_command(
            "resume-experiment", _resume_experiment, "--workspace", "--experiment"
        ),
    ):
        subparser.add_argument("--vectors", help="a Parquet table of word and vector")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(build_session(), options)
