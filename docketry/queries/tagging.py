"""Queries that train, evaluate and apply the entity tagger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.sentence_types import SENTENCE_TYPES
from docketry.operators.analysis import (
    FLAG_COLUMNS,
    with_entity_ranges,
    build_tagged_records,
)
from docketry.operators.corpus import explode_entities, explode_entity_texts
from docketry.operators.scoring import SCORE_COLUMNS, score_corpus
from docketry.plans import experiments
from docketry.plans.deliveries import publish_records
from docketry.plans.workspace import Dataset, Experiment, Workspace
from docketry.queries.corpus import prepare_existing_dataset
from docketry.queries.exports import load_exported_documents
from docketry.queries.rules import RANGE_COLUMNS
from docketry.schemas import SPLITS, TEST, TRAIN
from docketry.sources.folder import Folder
from docketry.sources.tables import read_spread, read_table
from docketry.tagger.imported import ImportedTagger
from docketry.tagger.model import Tagger
from docketry.tagger.training import examples_of, fit
from docketry.tagger.validation import score, cross_validate_by_source


def _create_experiment(
    spark: SparkSession, data_dir: str
) -> tuple[Experiment, Dataset, DataFrame]:
    """Return a new experiment, along with the existing dataset and the word vectors to run it on."""
    workspace = Workspace.scratch(spark)
    vectors_df = read_table(spark, data_dir, "word_vectors")
    return (
        workspace.experiment("tagger"),
        prepare_existing_dataset(workspace, data_dir),
        vectors_df,
    )


def _train_experiment(spark: SparkSession, data_dir: str) -> tuple[Experiment, Dataset]:
    experiment, dataset, vectors_df = _create_experiment(spark, data_dir)
    experiments.train_tagger(experiment, dataset, vectors_df)
    return experiment, dataset


def train_and_reload_tagger(spark: SparkSession, data_dir: str) -> Tagger:
    """Train a tagger on the existing dataset, save it and reload it."""
    experiment, _ = _train_experiment(spark, data_dir)
    return experiment.best_model()


def _select_overall_scores(results_df: DataFrame, *totals_dfs: DataFrame) -> DataFrame:
    """Select the overall scores, preceded by the columns of the single-row ``totals_dfs``."""
    struct_cols = {
        f"totals_{i}": df.selectExpr("struct(*)").scalar()
        for i, df in enumerate(totals_dfs)
    }
    overall_df = results_df.where("label IS NULL").withColumns(struct_cols)
    return overall_df.selectExpr(
        *(f"{name}.*" for name in struct_cols), "gold_entities", *SCORE_COLUMNS
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a dataset, corpus, tagger and test scores from the raw exports, and return a summary row."""
    workspace = Workspace.scratch(spark)
    vectors_df = read_table(spark, data_dir, "word_vectors")
    dataset = workspace.dataset("core_terms")
    exports = load_exported_documents(spark, data_dir)
    results_df = experiments.run_experiment(
        workspace, "tagger", dataset.name, exports, vectors=vectors_df
    )
    return _select_overall_scores(
        results_df,
        dataset.documents().selectExpr(
            *(f"count_if(split = '{split}') AS {split}_size" for split in SPLITS)
        ),
        dataset.corpus().selectExpr(
            "count(*) AS corpus_documents",
            "sum(size(entities.start)) AS corpus_entities",
        ),
    ).drop("gold_entities")


def run_experiment_on_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new experiment on a saved dataset and return a summary row."""
    workspace = Workspace.scratch(spark)
    vectors_df = read_table(spark, data_dir, "word_vectors")
    dataset = prepare_existing_dataset(workspace, data_dir)
    results_df = experiments.run_experiment(
        workspace, "tagger", dataset.name, vectors=vectors_df
    )
    sizes_df = dataset.corpus().selectExpr(
        *(f"count_if(split = '{split}') AS {split}_documents" for split in SPLITS)
    )
    return _select_overall_scores(results_df, sizes_df)


def train_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tagger, and return the reloaded model's predictions on the test split."""
    experiment, dataset = _train_experiment(spark, data_dir)
    tagged_df = (
        experiment.best_model()
        .tag_corpus(dataset.corpus(TEST))
        .selectExpr("doc_id", "predicted AS entities")
    )
    return explode_entities(tagged_df, ["doc_id"]).selectExpr(
        "doc_id", "span_start", "span_end", "label"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a saved and reloaded tagger against the in-memory model, per split. Any F1 below 1 indicates a bug."""
    experiment, dataset, vectors_df = _create_experiment(spark, data_dir)
    with examples_of(dataset.corpus(TRAIN), vectors_df) as examples:
        tagger = fit(examples)
    experiment.store_model(tagger)
    expected_df = tagger.tag_corpus(dataset.corpus()).selectExpr(
        "doc_id", "split", "tokens", "predicted AS entities"
    )
    return score_corpus(experiment.best_model().tag_corpus(expected_df), ["split"])


def evaluate_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saved tagger's precision, recall and F1 on the test corpus, overall and per label."""
    return experiments.evaluate_tagger(*_train_experiment(spark, data_dir))


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train until F1 on the held-out dev set stops improving, keep the best model, and return the scores."""
    return experiments.train_with_early_stopping(*_create_experiment(spark, data_dir))


def train_with_step_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and save a tagger every 200 steps, even mid-epoch, until dev F1 stops improving; one row per checkpoint."""
    return experiments.train_with_step_checkpoints(*_create_experiment(spark, data_dir))


def tune_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune context width and word vector use on the dev set, and score only the selected model on the test split."""
    experiment, dataset, vectors_df = _create_experiment(spark, data_dir)
    candidates_df = experiments.tune_tagger(experiment, dataset, vectors_df)
    test_f1 = score(experiment.best_model(), dataset.corpus(TEST)).ents_f
    return candidates_df.withColumn("test_f", F.when(F.col("selected"), test_f1))


def evaluate_on_unseen_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tagger on unseen courts, using three-fold cross-validation grouped by court."""
    _, dataset, vectors_df = _create_experiment(spark, data_dir)
    return cross_validate_by_source(dataset.corpus(), vectors_df)


def _tag_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = read_spread(spark, data_dir, "sentence_texts").selectExpr(
        "row_id", "sentence_id", "text"
    )
    return train_and_reload_tagger(spark, data_dir).tag(feed_df)


def predict_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the full feed with a saved tagger, write the labelled spans, and read them back."""
    output_folder = Folder.scratch(spark, "entities")
    output_folder.write_table(
        explode_entity_texts(_tag_feed(spark, data_dir), ["row_id"])
    )
    return output_folder.read_table()


def tagger_sentence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract day ranges from the feed with the trained tagger, which assigns each duration to its sentence type."""
    return with_entity_ranges(_tag_feed(spark, data_dir)).selectExpr(
        "row_id", "sentence_id", *RANGE_COLUMNS
    )


def _tag_feed_with_imported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = read_spread(spark, data_dir, "sentence_texts").selectExpr(
        "row_id", "sentence_id AS id", "text"
    )
    return ImportedTagger.from_files(read_table(spark, data_dir, "tagger_model")).tag(
        feed_df
    )


def predict_with_imported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labelled spans for the full feed with an externally trained neural tagger loaded from files."""
    return explode_entity_texts(
        _tag_feed_with_imported_model(spark, data_dir), ["row_id"]
    )


def publish_sentence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed as nested JSON records, taking ranges from the imported tagger and falling back to the rules."""
    records_df = build_tagged_records(
        _tag_feed_with_imported_model(spark, data_dir), ["row_id", "id"]
    )
    aliases = {"min_value": "min_days", "max_value": "max_days", "source": "source"}
    range_exprs = [
        f"{kind}_range_days.{old} AS {kind}_{new}"
        for kind in SENTENCE_TYPES
        for old, new in aliases.items()
    ]
    return publish_records(Folder.scratch(spark, "records"), records_df).selectExpr(
        "row_id",
        "id AS sentence_id",
        "confidence",
        *range_exprs,
        "maximum_terms_of_confinement_days",
        *FLAG_COLUMNS,
    )
