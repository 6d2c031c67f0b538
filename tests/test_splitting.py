"""Tests for train/test splits: exact sizes, determinism and unbiased sampling."""

import math
from collections import Counter

import pytest

from docketry.operators import joins, splitting
from docketry.operators.splitting import stable_split, stratified_split
from docketry.queries import datasets
from tests.brute_force.annotations import CORE_LABELS, extract_document_spans
from tests.brute_force.feed_results import group_by_key
from tests.support import assert_exact_split, assert_same_rows, get_query_plan


def make_skewed_df(spark, num_rows=90_000):
    """Return a DataFrame where a third of the sources are null, so that stratum's boundary bucket has several rows."""
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, string(int(sqrt(id)))) AS source"
    )


@pytest.mark.parametrize("proportion", [0.0, 0.5, 0.9, 1.0])
def test_split_proportion_is_exact_per_stratum(spark, proportion):
    rows = stratified_split(make_skewed_df(spark), ["source"], proportion).collect()
    assert sorted(row.doc_id for row in rows) == list(range(90_000))
    assert_exact_split(((row.source, row.split) for row in rows), proportion)


def test_split_depends_on_seed_but_not_on_row_order_partitioning_or_id_range(spark):
    df = make_skewed_df(spark, 6000)
    baseline_ids, shuffled_ids, reseeded_ids = (
        {
            row.doc_id
            for row in stratified_split(input_df, ["source"], seed=seed)
            .where("split = 'test'")
            .collect()
        }
        for input_df, seed in (
            (df, 0),
            (df.orderBy(-df.doc_id).repartition(5), 0),
            (df, 1),
        )
    )
    assert baseline_ids == shuffled_ids
    assert len(baseline_ids & reseeded_ids) < 0.2 * len(baseline_ids)
    assert 0.4 < sum(doc_id < 3000 for doc_id in baseline_ids) / len(baseline_ids) < 0.6


def test_split_is_unchanged_when_strata_exceed_broadcast_threshold(spark, monkeypatch):
    df = make_skewed_df(spark, 6000)
    expected = stratified_split(df, ["source"]).collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    salted_df = stratified_split(df, ["source"])
    assert "Broadcast" not in get_query_plan(salted_df)
    assert_same_rows(salted_df.collect(), expected)


def test_split_is_unchanged_when_boundary_bucket_is_subdivided(spark, monkeypatch):
    expected = stratified_split(make_skewed_df(spark), ["source"]).collect()
    monkeypatch.setattr(splitting, "MAX_RANKED_ROWS", 1)
    assert_same_rows(
        stratified_split(make_skewed_df(spark), ["source"]).collect(), expected
    )


def test_empty_strata_list_uses_single_stratum(spark):
    assert (
        Counter(
            row.split
            for row in stratified_split(make_skewed_df(spark, 15), []).collect()
        )["train"]
        == 14
    )


@pytest.mark.parametrize("split", [stratified_split, stable_split])
@pytest.mark.parametrize("proportion", [-0.1, 90, float("nan"), None])
def test_rejects_invalid_proportion(spark, split, proportion):
    kwargs = {"strata": ["source"]} if split is stratified_split else {}
    with pytest.raises(ValueError, match="from 0 to 1"):
        split(make_skewed_df(spark), train_proportion=proportion, **kwargs)


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    existing_rows_df = stable_split(make_skewed_df(spark, 4000)).where("doc_id < 1000")
    assert_same_rows(
        existing_rows_df.collect(), stable_split(make_skewed_df(spark, 1000)).collect()
    )


def test_stable_split_is_within_tolerance_per_source(spark, sample):
    rows = datasets.approx_stratified_split(spark, sample.folder).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        [(row["row_id"], row["source"]) for row in sample["span_rows"]],
    )
    for _, splits in [
        *group_by_key((row.source, row.split) for row in rows),
        ("all", [row.split for row in rows]),
    ]:
        assert abs(splits.count("train") - 0.9 * len(splits)) <= 2 + 1.5 * math.sqrt(
            len(splits)
        )


def test_documents_are_stratified_by_source_and_language(spark, tables):
    rows = datasets.stratified_split(spark, tables.folder).collect()
    expected = [
        (row["doc_id"], row["source"], row["lang"]) for row in tables["documents"]
    ]
    assert_same_rows((row[:3] for row in rows), expected)
    assert_exact_split((row[1:3], row.split) for row in rows)


def test_multilabel_split_restratifies_existing_dataset_by_labels(spark, tables):
    rows = datasets.multilabel_split(spark, tables.folder).collect()
    doc_labels = [
        (row, {label for _, _, label in extract_document_spans(row)})
        for row in tables["dataset_docs"]
    ]
    expected = [
        (row["doc_id"], *(label in labels for label in CORE_LABELS), row["split"])
        for row, labels in doc_labels
    ]
    assert_same_rows((row[:-1] for row in rows), expected)
    assert_exact_split((row[1:5], row.split) for row in rows)
