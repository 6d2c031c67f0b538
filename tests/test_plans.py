"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import Mock

import pytest

from docketry.operators import joins
from docketry.operators.joins import repeat_for_each
from docketry.queries import (
    corpus,
    datasets,
    exports,
    features,
    reports,
    rules,
    scoring,
    tagging,
)
from docketry.sources import tables as table_sources
from tests.brute_force.annotations import extract_document_spans
from tests.support import assert_same_rows, get_query_plan

ROW_LOCAL_JOBS = [
    rules.analyze_sentences,
    rules.duration_search,
    rules.sentence_records_from_spans,
    exports.validate_export_files,
    exports.normalize_spans,
    exports.union_sources,
    datasets.build_dataset,
    datasets.approx_stratified_split,
    datasets.holdout_complement,
    corpus.tokenize,
    corpus.entity_tags,
    corpus.resolve_overlaps,
    features.token_features,
]


@pytest.fixture(autouse=True)
def as_if_tables_were_large(monkeypatch):
    monkeypatch.setattr(table_sources, "_ROW_GROUP_BYTES", 1)


@pytest.mark.parametrize("job", ROW_LOCAL_JOBS)
def test_row_local_jobs_have_no_shuffle_or_python_udf(spark, sample, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(job(spark, sample.folder))
    )


def test_imported_model_has_one_python_operator_and_no_shuffle(spark, sample):
    plan = get_query_plan(tagging.predict_with_imported_model(spark, sample.folder))
    assert "Exchange" not in plan
    assert len(re.findall(r"\(\d+\) (MapInArrow|ArrowEvalPython)", plan)) == 1


@pytest.mark.parametrize(
    ("job", "costly_step"),
    [
        (rules.analyze_sentences, "(?<years>)"),
        (rules.duration_search, "(?<years>)"),
        (reports.approx_term_quantiles, "(?<years>)"),
        (reports.top_duration_phrases, "(?<years>)"),
        (datasets.build_dataset, '_seal":'),
        (corpus.entity_tags, r"\G"),
        (corpus.decode_entity_tags, r"\G"),
    ],
)
def test_optimizer_does_not_duplicate_expensive_expressions(
    spark, sample, job, costly_step
):
    assert get_query_plan(job(spark, sample.folder)).count(costly_step) == 1


@pytest.mark.parametrize(
    "job",
    [
        scoring.match_entities,
        scoring.entity_scores_by_source,
        scoring.label_confusion,
        exports.remap_labels,
    ],
)
def test_grouped_reports_avoid_cartesian_and_nested_loop_joins(spark, sample, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_query_plan(job(spark, sample.folder))
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.label_confusion,
        scoring.compare_checkpoints,
        scoring.entity_scores_by_label,
    ],
)
def test_only_label_totals_are_replicated_per_checkpoint(
    spark, sample, job, monkeypatch
):
    repeat_spy = Mock(wraps=repeat_for_each)
    monkeypatch.setattr("docketry.operators.scoring.repeat_for_each", repeat_spy)
    job(spark, sample.folder)
    spans = (
        span for row in sample["dataset_docs"] for span in extract_document_spans(row)
    )
    assert repeat_spy.call_args.args[0].count() <= len({label for _, _, label in spans})


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    assert "ReadSchema: struct<row_id:bigint,text:string>" in get_query_plan(
        rules.duration_search(spark, sample.folder)
    )
    plan = get_query_plan(scoring.entity_error_kinds(spark, sample.folder))
    assert "EqualTo(split,test)" in plan
    assert "text:string" not in plan


def test_top_phrases_limit_is_applied_before_shuffle(spark, sample):
    assert "row_number(), 25, Partial" in get_query_plan(
        reports.top_duration_phrases(spark, sample.folder)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_groups_are_joined_in_blocks_above_max_listed_groups(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_LISTED_GROUPS", 4)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    replicated_df = repeat_for_each(
        spark.range(3), spark.range(10).selectExpr("nullif(id, 0) AS step")
    )
    assert_same_rows(
        replicated_df.collect(),
        [(row, step or None) for row in range(3) for step in range(10)],
    )
