"""Test end-to-end experiments, model selection and recovery from interruptions."""

from collections import Counter
from functools import partial
from itertools import pairwise
from unittest.mock import Mock

import pytest

from docketry.plans import experiments
from docketry.plans.settings import DatasetSettings
from docketry.queries import tagging
from docketry.queries.corpus import prepare_existing_dataset
from docketry.queries.exports import load_exported_documents
from docketry.sources.tables import read_table
from docketry.tagger.model import TaggerSettings
from docketry.tagger.training import take_steps
from docketry.tagger.validation import score
from tests.brute_force import annotation_results as expected
from tests.brute_force.annotations import resolve_overlapping_spans
from tests.support import read_files


def dev_documents(tables):
    sources = [
        row["source"]
        for row, _, _ in expected.corpus(tables)
        if row["split"] == "train"
    ]
    return len(sources) - expected.train_size(sources)


def test_experiment_from_exports(spark, sample):
    (row,) = tagging.run_experiment(spark, sample.folder).collect()
    documents = list(expected.iter_exported_documents(sample))
    annotated_texts = [(doc.text, expected.kept(doc)) for doc in documents]
    corpus = [
        resolve_overlapping_spans(text, spans)
        for text, spans in annotated_texts
        if text is not None and spans
    ]
    train_size = expected.train_size(doc.source for doc in documents)
    assert row[:4] == (
        train_size,
        len(documents) - train_size,
        len(corpus),
        sum(map(len, corpus)),
    )
    assert row.ents_f == 2 * row.tp / (2 * row.tp + row.fp + row.fn) >= 0.8


def test_experiment_on_existing_dataset(spark, sample):
    (row,) = tagging.run_experiment_on_existing(spark, sample.folder).collect()
    split_sizes = Counter(
        document["split"] for document, _, _ in expected.corpus(sample)
    )
    gold_count = sum(
        len(entities)
        for document, _, entities in expected.corpus(sample)
        if document["split"] == "test"
    )
    assert row[:3] == (split_sizes["train"], split_sizes["test"], gold_count)
    assert row.tp + row.fn == gold_count
    assert row.ents_f >= 0.85


def test_training_stops_early_when_dev_score_stops_improving(spark, sample):
    *improving, last = sorted(
        tagging.train_with_early_stopping(spark, sample.folder).collect()
    )
    assert [row.round_no for row in (*improving, last)] == list(
        range(1, len(improving) + 2)
    )
    assert all(before.dev_f < after.dev_f for before, after in pairwise(improving))
    assert last.dev_f <= improving[-1].dev_f and improving[-1].dev_f >= 0.8
    assert [row for row in (*improving, last) if row.is_best] == improving[-1:]
    assert last.dev_documents == dev_documents(sample)


def test_checkpoints_every_200_steps_including_mid_epoch(spark, sample):
    *improving, last = rows = sorted(
        tagging.train_with_step_checkpoints(spark, sample.folder).collect()
    )
    assert [row.step for row in rows] == [200 * n for n in range(1, len(rows) + 1)]
    assert all(before.dev_f < after.dev_f for before, after in pairwise(improving))
    assert last.dev_f <= improving[-1].dev_f and improving[-1].dev_f >= 0.8
    assert [row for row in rows if row.is_best] == improving[-1:]

    train_size = sum(row["split"] == "train" for row, _, _ in expected.corpus(sample))
    assert {row[1:3] for row in rows} == {
        (train_size - dev_documents(sample), dev_documents(sample))
    }
    assert [row.documents_seen for row in rows] == [
        -(-row.step * row.fit_documents // 500) for row in rows
    ]


def test_run_resumed_mid_epoch_matches_uninterrupted_run(
    spark, tables, workspace, monkeypatch
):
    dataset = prepare_existing_dataset(workspace, tables.folder)
    vectors_df = read_table(spark, tables.folder, "word_vectors")
    checkpointing = experiments.CheckpointSettings(
        every=4, steps_per_pass=10, patience=9, max_steps=11
    )
    trainer = partial(
        experiments.train_with_step_checkpoints, checkpointing=checkpointing
    )
    trainer = partial(trainer, settings=TaggerSettings(shard_documents=80))
    baseline = workspace.experiment("unbroken")
    interrupted = workspace.experiment("stopped")
    assert [row.step for row in trainer(baseline, dataset, vectors_df).collect()] == [
        4,
        8,
        11,
    ]

    def fail_on_third_interval(tagger, examples, steps, steps_per_pass):
        if steps.start == 8:
            raise OSError("stopped")
        return take_steps(tagger, examples, steps, steps_per_pass)

    monkeypatch.setattr(experiments, "take_steps", fail_on_third_interval)
    with pytest.raises(OSError, match="stopped"):
        experiments.run_experiment(
            workspace,
            interrupted.name,
            dataset.name,
            vectors=vectors_df,
            trainer=trainer,
        )
    assert all(
        score(model, dataset.corpus("test")).tp
        for model in (interrupted.latest_model(), interrupted.best_model())
    )
    with pytest.raises(ValueError, match="was begun with"):
        experiments.resume_experiment(workspace, interrupted.name, None, trainer)

    monkeypatch.setattr(experiments, "take_steps", Mock(wraps=take_steps))
    assert (
        experiments.resume_experiment(
            workspace, interrupted.name, vectors_df, trainer
        ).count()
        > 1
    )
    assert [call.args[2] for call in experiments.take_steps.call_args_list] == [
        range(8, 11)
    ]
    assert interrupted.progress() == baseline.progress()
    assert interrupted.latest_model().weights == baseline.latest_model().weights


def test_tied_scores_stop_training_and_select_earliest_checkpoint(
    tables, workspace, monkeypatch
):
    monkeypatch.setattr(
        experiments, "score", Mock(return_value=Mock(documents=1, ents_f=0.0))
    )
    dataset = prepare_existing_dataset(workspace, tables.folder)
    test_only_dataset = workspace.dataset("nothing")
    rows = experiments.train_with_step_checkpoints(
        workspace.experiment("level"), dataset, None
    ).collect()
    assert [(row.step, row.is_best) for row in rows] == [(200, True), (400, False)]
    test_only_dataset.store_corpus(dataset.corpus("test"))
    assert (
        experiments.train_with_step_checkpoints(
            workspace.experiment("idle"), test_only_dataset, None
        ).collect()
        == []
    )
    with pytest.raises(FileNotFoundError, match="not been begun"):
        experiments.resume_experiment(workspace, "unknown")


def test_tuning_evaluates_only_best_candidate_on_test_set(spark, sample):
    rows = sorted(tagging.tune_tagger(spark, sample.folder).collect())
    best = max(rows, key=lambda row: row.dev_f)
    assert [row[:3] for row in rows] == [
        (r, v, dev_documents(sample)) for r in (1, 2) for v in (False, True)
    ]
    assert all(
        row.selected == (row is best) == (row.test_f is not None) for row in rows
    )
    assert best.test_f >= 0.8


def test_dataset_persists_after_failure_and_duplicate_experiment_name_is_rejected(
    spark, tables, workspace
):
    exports = load_exported_documents(spark, tables.folder)
    with pytest.raises(OSError, match="stopped"):
        experiments.run_experiment(
            workspace,
            "first",
            "terms",
            exports,
            trainer=Mock(side_effect=OSError("stopped")),
        )
    dataset_files = read_files(workspace.dataset("terms").folder)

    scores_df = experiments.run_experiment(workspace, "second", "terms")
    assert scores_df.where("label IS NULL AND tp > 0").count() == 1
    assert read_files(workspace.dataset("terms").folder) == dataset_files

    all_files = read_files(workspace.folder)
    with pytest.raises(FileExistsError):
        experiments.run_experiment(workspace, "second", "other", exports)
    assert read_files(workspace.folder) == all_files


def test_missing_corpus_raises_descriptive_error(spark, tables, workspace):
    with pytest.raises(FileNotFoundError, match="has no corpus"):
        experiments.run_experiment(workspace, "run", "unknown")
    exports = load_exported_documents(spark, tables.folder)
    train_only_settings = DatasetSettings(train_proportion=1.0)
    with pytest.raises(ValueError, match="no test corpus"):
        experiments.run_experiment(
            workspace, "run", "terms", exports, train_only_settings
        )
    assert not workspace.experiment("run").folder.exists()


def test_best_model_persists_after_failure(tables, workspace, monkeypatch):
    dev_scores = [
        Mock(documents=1, ents_f=0.5),
        Mock(documents=1, ents_f=0.6),
        OSError("stopped"),
    ]
    monkeypatch.setattr(experiments, "score", Mock(side_effect=dev_scores))
    experiment = workspace.experiment("run")
    with pytest.raises(OSError, match="stopped"):
        experiments.train_with_early_stopping(
            experiment, prepare_existing_dataset(workspace, tables.folder), None
        )
    assert experiment.best_model().settings.passes == 2


def test_test_split_does_not_leak_into_training(tables, workspace):
    full_dataset = prepare_existing_dataset(workspace, tables.folder)
    train_only_dataset = workspace.dataset("train_only")
    train_only_dataset.store_corpus(full_dataset.corpus("train"))
    models = []
    for dataset in (full_dataset, train_only_dataset):
        experiments.train_tagger(workspace.experiment(dataset.name), dataset, None)
        models.append(workspace.experiment(dataset.name).best_model())
    assert models[0].labels == models[1].labels
    assert models[0].weights.sort_by("feature") == models[1].weights.sort_by("feature")
