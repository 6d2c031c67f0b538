"""Queries that score external taggers' predictions on the test split and measure inter-annotator agreement."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import agreement, error_analysis, model_selection, scoring
from docketry.plans.workspace import Workspace
from docketry.schemas import TEST
from docketry.sources.tables import read_table


def _load_comparison(spark: SparkSession, data_dir: str) -> scoring.Comparison:
    test_docs_df = read_table(spark, data_dir, "dataset_docs").where(
        f"split = '{TEST}'"
    )
    return scoring.Comparison(
        test_docs_df, read_table(spark, data_dir, "predicted_spans")
    )


def _write_and_reload_scores(scores_df: DataFrame) -> DataFrame:
    workspace = Workspace.scratch(scores_df.sparkSession)
    workspace.store_checkpoint_scores(scores_df)
    return workspace.checkpoint_scores()


def match_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true positives, false positives and false negatives of each checkpoint."""
    return _load_comparison(spark, data_dir).outcomes()


def entity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each checkpoint's precision, recall and F1 as JSON under its experiment, and read them back."""
    return _write_and_reload_scores(scoring.scores(_load_comparison(spark, data_dir)))


def entity_scores_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkpoint's scores per label."""
    return scoring.compute_scores_by_label(_load_comparison(spark, data_dir))


def results_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-label scores as JSON under each experiment, and read them back."""
    return _write_and_reload_scores(entity_scores_by_label(spark, data_dir))


def entity_scores_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkpoint's scores per court, to identify courts where it performs poorly."""
    return scoring.compute_scores_by_source(_load_comparison(spark, data_dir))


def entity_error_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each checkpoint's errors by type: wrong labels, wrong boundaries, spurious entities and missed entities."""
    return error_analysis.count_error_kinds(_load_comparison(spark, data_dir))


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkpoint's confusion matrix of gold and predicted labels."""
    return error_analysis.compute_label_confusion(_load_comparison(spark, data_dir))


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per label, the gold entities that each checkpoint gained or lost relative to the previous one."""
    return error_analysis.compute_checkpoint_changes(_load_comparison(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best checkpoint under early stopping, and flag the best experiment overall."""
    return model_selection.select_best_checkpoints(
        scoring.scores(_load_comparison(spark, data_dir))
    )


def entity_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each checkpoint's F1."""
    return model_selection.bootstrap_f1_intervals(_load_comparison(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise annotator agreement, per label and overall, before annotations are merged for training."""
    return agreement.compute_annotator_agreement(
        read_table(spark, data_dir, "annotation_tasks")
    )
