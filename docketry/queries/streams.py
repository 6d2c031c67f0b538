"""Queries that backfill a streaming job from a full input table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from docketry.plans.workspace import Workspace
from docketry.queries.corpus import corpus_entities
from docketry.queries.tagging import train_and_reload_tagger
from docketry.sources.folder import Folder
from docketry.streaming import annotations, feed
from docketry.streaming.inputs import replay_table_as_stream
from docketry.streaming.sinks import read_current_totals


def stream_analyze_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming sentencing record into one structured record."""
    folder = Folder.scratch(spark, "records")
    feed.append_records(
        replay_table_as_stream(spark, data_dir, "sentence_texts"), folder
    ).awaitTermination()
    return folder.read_table()


def stream_duration_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the duration mentions from each incoming sentencing record."""
    folder = Folder.scratch(spark, "mentions")
    feed.append_mentions(
        replay_table_as_stream(spark, data_dir, "sentence_texts"), folder
    ).awaitTermination()
    return folder.read_table().selectExpr(
        "row_id", "mention_index", "phrase", "days", "pre_text", "post_text"
    )


def stream_daily_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals of imposed days per sentence type from a feed with duplicate and late records."""
    folder = Folder.scratch(spark, "daily-totals")
    feed.keep_daily_totals(
        replay_table_as_stream(spark, data_dir, "sentence_texts"), folder
    ).awaitTermination()
    return read_current_totals(folder)


def stream_current_sentence_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current sentences per court and type, updating the counts as corrections arrive."""
    folder = Folder.scratch(spark, "current-types")
    feed.keep_current_types(
        replay_table_as_stream(spark, data_dir, "sentence_texts"), folder
    ).awaitTermination()
    return (
        feed.get_sentence_type_table(folder)
        .counts()
        .withColumnRenamed("current_rows", "sentences")
    )


def stream_predict_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the entities in each incoming sentencing record with a saved tagger."""
    folder = Folder.scratch(spark, "entities")
    tagger = train_and_reload_tagger(spark, data_dir)
    feed.append_entities(
        replay_table_as_stream(spark, data_dir, "sentence_texts"), folder, tagger
    ).awaitTermination()
    return folder.read_table()


def stream_prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus incrementally from incoming annotated documents and return its entities."""
    dataset = Workspace.scratch(spark).dataset("growing")
    annotations.append_to_corpus(
        replay_table_as_stream(spark, data_dir, "dataset_docs"), dataset
    ).awaitTermination()
    return corpus_entities(dataset)


def stream_label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label statistics, updating them as task exports arrive."""
    folder = Folder.scratch(spark, "label-statistics")
    annotations.keep_label_statistics(
        replay_table_as_stream(spark, data_dir, "annotation_tasks"), folder
    ).awaitTermination()
    return read_current_totals(folder)
