"""Tests for the tagger: held-out accuracy, output invariants, training and model persistence."""

from collections import Counter, defaultdict
from itertools import accumulate, chain, pairwise, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql import functions as F

from docketry.operators import joins
from docketry.operators.corpus import build_corpus, explode_entity_texts
from docketry.plans.workspace import Workspace
from docketry.queries import streams, tagging
from docketry.queries.corpus import prepare_existing_dataset
from docketry.sources.tables import read_table
from docketry.streaming.feed import append_entities
from docketry.tagger import lexicon, mixing, training
from docketry.tagger.model import Tagger, TaggerSettings
from docketry.tagger.steps import StepPlan, iter_step_schedule
from docketry.tagger.training import examples_of, fit
from docketry.tagger.validation import score, assign_source_folds
from tests.brute_force import annotation_results, annotations, text_rules
from tests.brute_force.feed_results import compute_day_ranges, group_by_key
from tests.support import (
    assert_same_rows,
    get_query_plan,
    run_with_restart,
    session_setting,
)


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return tagging.train_and_reload_tagger(spark, sample.folder)


@pytest.fixture(scope="module")
def feed_entities(spark, sample):
    return tagging.predict_entities(spark, sample.folder).collect()


@pytest.fixture(scope="module")
def small_dataset(spark, tables):
    return prepare_existing_dataset(Workspace.scratch(spark), tables.folder)


def tag_feed(spark, tables, tagger):
    return explode_entity_texts(
        tagger.tag(read_table(spark, tables.folder, "sentence_texts")), ["row_id"]
    )


def test_held_out_accuracy(spark, sample):
    predicted = {
        tuple(row) for row in tagging.train_tagger(spark, sample.folder).collect()
    }
    documents = [
        (row, entities)
        for row, _, entities in annotation_results.corpus(sample)
        if row["split"] == "test"
    ]
    gold = {
        (row["doc_id"], entity.start, entity.end, entity.label)
        for row, spans in documents
        for entity in spans
    }
    assert 2 * len(predicted & gold) / (len(predicted) + len(gold)) >= 0.85

    labels = {
        entity.label
        for _, _, entities in annotation_results.corpus(sample)
        for entity in entities
    }
    span_sets = gold, predicted & gold, predicted - gold, gold - predicted
    expected = [
        (label, *(sum(entity[3] == label for entity in spans) for spans in span_sets))
        for label in labels
    ]
    expected.append((None, *map(len, span_sets)))
    assert_same_rows(
        (row[:5] for row in tagging.evaluate_tagger(spark, sample.folder).collect()),
        expected,
    )


def test_edge_case_entities_are_disjoint_token_aligned_and_deterministic(
    spark, tables, tagger
):
    entities_by_row = dict(
        group_by_key(
            (row.row_id, row[1:]) for row in tag_feed(spark, tables, tagger).collect()
        )
    )
    entities_by_text = {}
    for row in tables["sentence_texts"]:
        entities, tokens = sorted(
            entities_by_row.get(row["row_id"], [])
        ), annotations.tokens(row["text"])
        starts = {token.start for token in tokens}
        ends = {token.end for token in tokens}
        assert entities_by_text.setdefault(row["text"], entities) == entities
        assert all(
            previous[1] <= current[0] for previous, current in pairwise(entities)
        )
        for start, end, label, entity_text in entities:
            assert start in starts and end in ends and start < end
            assert label in tagger.labels and entity_text == row["text"][start:end]
    text_with_most_entities = max(
        entities_by_text, key=lambda text: len(entities_by_text[text])
    )
    assert (
        entities_by_text[text_with_most_entities][-1][1]
        == len(text_with_most_entities)
        > 8000
    )


def test_tagging_does_not_shuffle(spark, tables, tagger):
    assert "Exchange" not in get_query_plan(tag_feed(spark, tables, tagger))


@pytest.mark.parametrize(
    ("word", "label"), [("jail", "CONFINEMENT"), ("probation", "PROBATION")]
)
def test_feed_keywords_are_tagged(sample, feed_entities, word, label):
    spans_by_row = dict(
        group_by_key(
            (row.row_id, row[1:3]) for row in feed_entities if row.label == label
        )
    )
    is_tagged = [
        any(
            start <= token.start < end
            for start, end in spans_by_row.get(row["row_id"], [])
        )
        for row in sample["sentence_texts"]
        for token in annotations.tokens(row["text"])
        if token.text.lower() == word
    ]
    assert sum(is_tagged) >= 0.9 * len(is_tagged) > 0


def test_streaming_predictions_match_batch(spark, sample, feed_entities):
    assert_same_rows(
        streams.stream_predict_entities(spark, sample.folder).collect(), feed_entities
    )


def test_durations_are_assigned_to_correct_sentence_type(spark, sample, feed_entities):
    spans_by_row = dict(group_by_key((row.row_id, row[1:4]) for row in feed_entities))
    feed = sample["sentence_texts"]
    day_ranges = {
        row["row_id"]: compute_day_ranges(
            row["text"], spans_by_row.get(row["row_id"], [])
        )
        for row in feed
    }
    assert_same_rows(
        tagging.tagger_sentence_records(spark, sample.folder).collect(),
        [
            (row["row_id"], row["sentence_id"], *day_ranges[row["row_id"]])
            for row in feed
        ],
    )
    is_correct = [
        day_ranges[row["row_id"]][range_slice] == [duration.days] * 2
        for row in feed
        for duration in text_rules.finds(row["text"])
        for keyword, range_slice in (("JAIL", slice(2)), ("PROBATION", slice(2, 4)))
        if duration.days and row["text"].upper() == f"{keyword} {duration.phrase}"
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_model_roundtrip_preserves_predictions(spark, tables):
    rows = tagging.model_roundtrip(spark, tables.folder).collect()
    assert {row.split: (row.fp, row.fn, row.ents_f) for row in rows} == {
        "train": (0, 0, 1.0),
        "test": (0, 0, 1.0),
    }


def test_model_above_broadcast_threshold_predicts_same_entities(
    spark, tables, tagger, folder, monkeypatch
):
    tagger.save(folder / "model")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lexicon, "_PART_BYTES", 100_000)
    tagged_df = tag_feed(spark, tables, Tagger.load(folder / "model"))
    assert "Exchange" not in get_query_plan(tagged_df)
    assert_same_rows(tagged_df.collect(), tag_feed(spark, tables, tagger).collect())


def test_tagging_stream_resumes_after_restart(spark, tables, tagger, folder):
    output = run_with_restart(
        folder,
        tables,
        "sentence_texts",
        lambda feed, sink: append_entities(feed, sink, tagger),
    )
    assert_same_rows(
        output.read_table().collect(), tag_feed(spark, tables, tagger).collect()
    )


def test_mixed_weights_are_independent_of_parallelism_and_session_config(
    spark, tables, small_dataset, monkeypatch
):
    def train_weights(corpus, cores, tasks):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with examples_of(
            corpus, read_table(spark, tables.folder, "word_vectors"), shard_documents=25
        ) as examples:
            assert (
                examples.rows.selectExpr("spark_partition_id()").distinct().count()
                == tasks
            )
            model = fit(examples)
        assert model.settings.shard_documents == 25
        return model.weights.sort_by("feature").to_pylist()

    expected = train_weights(small_dataset.corpus("train"), cores=1, tasks=2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert (
            train_weights(
                small_dataset.corpus("train").repartition(5), cores=3, tasks=6
            )
            == expected
        )


def test_training_pass_shuffles_one_model_per_task_regardless_of_shard_count(
    spark, small_dataset, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(mixing, "average", Mock(wraps=mixing.average))
    with examples_of(
        small_dataset.corpus("train"), None, shard_documents=5
    ) as examples:
        fit(examples, TaggerSettings(passes=1))
        counts = (
            mixing.average.call_args.args[0]
            .groupBy("feature")
            .agg(F.count("*"), F.sum("shards"))
            .collect()
        )
    assert max(num_models for _, num_models, _ in counts) == 2
    assert max(num_shards for _, _, num_shards in counts) > 30


def test_weight_rows_are_averaged_over_shards_that_updated_them(spark):
    def sum_shards(*shards):
        accumulator = mixing.ModelAccumulator(rows=4, tags=2)
        for rows, weights in shards:
            accumulator.add(
                np.array(rows),
                np.array(weights, np.float32),
                np.full(len(rows), 3, np.float32),
            )
        return spark.createDataFrame(
            pa.table(accumulator.as_batch()), mixing.SUMS_SCHEMA
        ).coalesce(1)

    sums_df = sum_shards(([0, 1], [[1, 2], [8, -8]]), ([0], [[2, 0.5]])).union(
        sum_shards(([0, 3], [[6, 2], [0, 0]]))
    )
    assert sorted(mixing.average(sums_df, 2, 2).collect()) == [
        (0, [3, 1.5], 3),
        (1, [8, -8], 3),
        (3, [0, 0], 3),
    ]


@given(st.integers(1, 60), st.integers(1, 40), st.integers(1, 50))
def test_schedule_uses_each_document_once_per_pass_for_any_pause_interval(
    size, target_steps, interval
):
    plan = StepPlan.of({size: 1}, target_steps)
    total_steps = 3 * plan.steps_per_pass
    batches = defaultdict(list)
    for start in range(0, total_steps, interval):
        for pass_index, positions, steps in iter_step_schedule(
            size,
            range(start, min(start + interval, total_steps)),
            plan.steps_per_pass,
            0,
        ):
            for position, step in zip(positions, steps, strict=True):
                assert (
                    start <= step < start + interval
                    and step // plan.steps_per_pass == pass_index
                )
                batches[step].append((pass_index, position))
    assert list(batches) == list(range(total_steps))
    assert sorted(chain(*batches.values())) == list(product(range(3), range(size)))
    assert list(accumulate(map(len, batches.values()))) == [
        plan.documents_seen(step + 1) for step in batches
    ]


@pytest.mark.parametrize("documents", [100, 12_000])
def test_default_pass_count_is_independent_of_corpus_size(spark, documents):
    spans_expr = "array(named_struct('start', 0, 'end', 4, 'labels', array('CONFINEMENT'))) AS spans"
    corpus = build_corpus(
        spark.range(documents).selectExpr("id AS doc_id", "'JAIL' AS text", spans_expr)
    )
    with examples_of(corpus, None) as examples:
        assert fit(examples).settings.passes == 2


def test_clearing_cache_between_passes_does_not_change_weights(spark, small_dataset):
    with examples_of(
        small_dataset.corpus("train"), None, shard_documents=50
    ) as examples:
        expected = fit(examples, TaggerSettings(passes=2))
        passes = training.iter_training_passes(examples)
        next(passes)
        spark.catalog.clearCache()
        assert next(passes).weights.sort_by("feature") == expected.weights.sort_by(
            "feature"
        )


def test_tagger_trained_on_empty_corpus_predicts_no_entities(small_dataset, folder):
    with examples_of(small_dataset.corpus("dev"), None) as examples:
        fit(examples).save(folder)
    scores = score(Tagger.load(folder), small_dataset.corpus("test"))
    assert (scores.tp, scores.fp, scores.ents_f) == (0, 0, 0.0)


def test_radius_is_bounded_but_label_count_is_not(spark):
    with pytest.raises(ValueError, match="radius"):
        TaggerSettings(radius=9)
    spans_expr = "array(named_struct('start', 0, 'end', 4, 'labels', array(string(id)))) AS spans"
    corpus = build_corpus(
        spark.range(300).selectExpr("id AS doc_id", "'JAIL' AS text", spans_expr)
    )
    with examples_of(corpus, None) as examples:
        assert len(fit(examples, TaggerSettings(radius=0, passes=1)).labels) == 300


def test_cross_validation_on_unseen_sources(spark, sample):
    entity_counts = [
        (row["source"], len(entities))
        for row, _, entities in annotation_results.corpus(sample)
    ]
    sources = sorted(
        (source, counts)
        for source, counts in group_by_key(entity_counts)
        if source is not None
    )
    rows = tagging.evaluate_on_unseen_sources(spark, sample.folder).collect()
    expected = [
        (source, index % 3, len(counts), sum(counts))
        for index, (source, counts) in enumerate(sources)
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    assert all(row.tp + row.fn == row.gold_entities for row in rows)
    totals = sum(
        (Counter(tp=row.tp, errors=row.fp + row.fn) for row in rows), Counter()
    )
    assert 2 * totals["tp"] / (2 * totals["tp"] + totals["errors"]) >= 0.8


def test_source_folds_are_assigned_round_robin_across_partitions(spark):
    sources_df = spark.range(150_000).selectExpr("sha2(string(id), 256) AS source")
    folds = sorted(assign_source_folds(sources_df, 3).collect())
    assert [row.fold for row in folds] == [index % 3 for index in range(150_000)]
