"""Tests that streaming jobs recover after a restart, including one in the middle of a micro-batch."""

from pathlib import Path

import pytest

from docketry.plans.datasets import prepare_corpus
from docketry.plans.workspace import Dataset
from docketry.queries import streams_sql
from docketry.queries.corpus import corpus_entities
from docketry.sources.tables import read_table
from docketry.streaming import annotations, feed
from docketry.streaming.inputs import replay_table_as_stream
from docketry.streaming.sinks import read_current_totals
from tests.brute_force import annotation_results, feed_results
from tests.support import assert_same_rows, run_with_restart


def test_records_are_written_exactly_once(folder, tables):
    output = run_with_restart(folder, tables, "sentence_texts", feed.append_records)
    assert_same_rows(
        output.read_table().collect(), feed_results.analyze_sentences(tables)
    )


def test_mentions_are_written_exactly_once(folder, tables):
    mentions_df = run_with_restart(
        folder, tables, "sentence_texts", feed.append_mentions
    ).read_table()
    columns = "row_id", "mention_index", "phrase", "days", "pre_text", "post_text"
    assert_same_rows(
        mentions_df.select(*columns).collect(),
        feed_results.stream_duration_search(tables),
    )


def test_daily_totals_are_correct_after_restart(folder, tables):
    output = run_with_restart(folder, tables, "sentence_texts", feed.keep_daily_totals)
    assert_same_rows(
        read_current_totals(output).collect(),
        feed_results.stream_daily_term_totals(tables),
    )
    assert "RocksDB" in Path(output.path, "_progress", "offsets", "1").read_text()
    assert (
        folder.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_sentence_type_counts_are_correct_after_restart(folder, tables):
    output = run_with_restart(folder, tables, "sentence_texts", feed.keep_current_types)
    assert_same_rows(
        feed.get_sentence_type_table(output).counts().collect(),
        feed_results.stream_current_sentence_types(tables),
    )


def test_label_statistics_are_correct_after_restart(folder, tables):
    output = run_with_restart(
        folder, tables, "annotation_tasks", annotations.keep_label_statistics
    )
    assert_same_rows(
        read_current_totals(output).collect(),
        tables.run_sql(streams_sql.TASK_LABEL_STATISTICS),
    )
    assert folder.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streamed_documents_are_appended_to_existing_corpus(spark, folder, tables):
    dataset = Dataset("growing", folder / "output")
    prepare_corpus(dataset, read_table(spark, tables.folder, "dataset_docs"))
    run_with_restart(
        folder,
        tables,
        "dataset_docs",
        lambda stream_df, _: annotations.append_to_corpus(stream_df, dataset),
    )
    assert_same_rows(
        corpus_entities(dataset).collect(),
        2 * list(annotation_results.prepare_corpus(tables)),
    )


@pytest.mark.parametrize("files", [1, 7])
def test_replay_produces_multiple_micro_batches(spark, folder, tables, files):
    df = read_table(spark, tables.folder, "offset_rows")
    df.repartition(files).write.parquet((folder / "offset_rows.parquet").path)
    writer = (
        replay_table_as_stream(spark, folder.path, "offset_rows")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", (folder / "progress").path).start()
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == len(tables["offset_rows"])
