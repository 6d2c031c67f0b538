"""Precision, recall and F1 of predicted entities. A match requires the same document, offsets and label."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.spans import (
    get_label,
    labels_from_span_keys,
    mark,
    distinct_span_keys,
)
from docketry.operators.joins import repeat_for_each
from docketry.session import checkpoint_dataframe

CHECKPOINT_COLUMNS = ("experiment", "step")
ENTITY_COLUMNS = ("doc_id", "span_start", "span_end", "label")
SCORE_COLUMNS = ("tp", "fp", "fn", "ents_p", "ents_r", "ents_f")

_ENTITY_KEY_EXPR = mark("entity.start", "entity.end", "entity.label")
_MATCHED_ENTITIES_EXPR = f"array_intersect(transform(entities, entity -> {_ENTITY_KEY_EXPR}), transform(predicted, entity -> {_ENTITY_KEY_EXPR}))"


def with_scores(counts: DataFrame) -> DataFrame:
    """Replace the ``matched``, ``predicted`` and ``gold`` entity counts with the ``SCORE_COLUMNS``.

    A score is 0 when its denominator is zero.
    """
    return counts.selectExpr(
        "*",
        "matched AS tp",
        "predicted - matched AS fp",
        "gold - matched AS fn",
        "coalesce(try_divide(matched, predicted), 0D) AS ents_p",
        "coalesce(try_divide(matched, gold), 0D) AS ents_r",
        "coalesce(try_divide(2 * matched, predicted + gold), 0D) AS ents_f",
    ).drop("matched", "predicted", "gold")


def score_corpus(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score a corpus whose rows hold both the gold ``entities`` and the ``predicted`` ones, without a join.

    Returns the ``documents`` count, the ``gold_entities`` count and the ``SCORE_COLUMNS`` for each group.
    """
    counts = corpus.groupBy(*by).agg(
        F.expr("count(*) AS documents"),
        F.expr(f"coalesce(sum(size({_MATCHED_ENTITIES_EXPR})), 0) AS matched"),
        F.expr("coalesce(sum(size(predicted)), 0) AS predicted"),
        F.expr("coalesce(sum(size(entities)), 0) AS gold"),
    )
    return with_scores(counts.selectExpr("*", "gold AS gold_entities"))


def score_corpus_by_label(corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Score a corpus per label, plus an overall row with a null label. All ``labels`` get a row, even if unused."""
    labels_by_side = corpus.selectExpr(
        f"""explode(map('matched', {labels_from_span_keys(_MATCHED_ENTITIES_EXPR)},
                        'predicted', predicted.label,
                        'gold', entities.label)) AS (side, labels)"""
    )
    occurrences = labels_by_side.selectExpr("side", "explode(labels) AS label").union(
        labels.selectExpr("'listed'", "label")
    )
    aggregates = [
        F.expr(f"count_if(side = '{side}') AS {side}")
        for side in ("matched", "predicted", "gold")
    ]
    overall_placeholder = corpus.sparkSession.sql("SELECT 'listed', string(NULL)")
    grouped = (
        occurrences.selectExpr("side", "explode(array(label, NULL)) AS label")
        .union(overall_placeholder)
        .groupBy("label")
    )
    return with_scores(
        grouped.agg(*aggregates).selectExpr("*", "gold AS gold_entities")
    )


@dataclass(frozen=True)
class Comparison:
    """Annotated ``documents`` (``doc_id``, ``source``, ``spans``) and the raw checkpoint predictions to evaluate.

    ``proposals`` holds the raw predictions, with the ``CHECKPOINT_COLUMNS`` and ``ENTITY_COLUMNS``. Duplicates count
    once. Proposals and spans that contain a null are ignored, as are proposals for unknown documents. Every
    checkpoint is evaluated against all gold entities.
    """

    documents: DataFrame
    proposals: DataFrame

    def gold_sizes(self) -> DataFrame:
        """Return each document's ``source`` and its number of ``gold_entities``."""
        return self.documents.selectExpr(
            "doc_id",
            "source",
            f"bigint(size({distinct_span_keys('spans')})) AS gold_entities",
        )

    def gold(self) -> DataFrame:
        """Return one row per gold entity."""
        spans = self.documents.selectExpr("doc_id", "explode(spans) AS span")
        return (
            spans.selectExpr("doc_id", "span.start", "span.end", get_label("span"))
            .toDF(*ENTITY_COLUMNS)
            .dropna()
            .distinct()
        )

    def gold_counts(self) -> DataFrame:
        """Count the ``gold`` entities per ``label``."""
        return self.gold().groupBy("label").agg(F.expr("count(*) AS gold"))

    def _distinct_proposals(self) -> DataFrame:
        """Drop incomplete proposals and deduplicate before any join, so that duplicates cannot skew a task."""
        return (
            self.proposals.dropna(subset=ENTITY_COLUMNS)
            .selectExpr(*CHECKPOINT_COLUMNS, *ENTITY_COLUMNS)
            .distinct()
        )

    def predictions(self) -> DataFrame:
        """Return one row per checkpoint and predicted entity."""
        return self._distinct_proposals().join(self.documents, "doc_id", "semi")

    def judged(self) -> DataFrame:
        """Return ``predictions`` with their document's ``source`` and ``gold_entities``. ``hit`` flags a gold match."""
        flagged = self._distinct_proposals().join(
            self.gold().selectExpr("*", "true AS hit"), list(ENTITY_COLUMNS), "left"
        )
        return flagged.fillna({"hit": False}).join(self.gold_sizes(), "doc_id")

    def outcomes(self) -> DataFrame:
        """Return one row per checkpoint and gold or predicted entity, with an ``outcome`` of tp, fp or fn."""
        predictions = checkpoint_dataframe(self.predictions())
        expected = cross_join_checkpoints(self.gold(), predictions).selectExpr(
            *CHECKPOINT_COLUMNS, *ENTITY_COLUMNS, "true AS is_gold"
        )
        combined = expected.union(
            predictions.selectExpr(*CHECKPOINT_COLUMNS, *ENTITY_COLUMNS, "false")
        )
        outcome_expr = "CASE WHEN every(is_gold) THEN 'fn' WHEN any(is_gold) THEN 'tp' ELSE 'fp' END AS outcome"
        return combined.groupBy(*CHECKPOINT_COLUMNS, *ENTITY_COLUMNS).agg(
            F.expr(outcome_expr)
        )


def cross_join_checkpoints(df: DataFrame, results: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct checkpoints in ``results``, which should already be materialized."""
    return repeat_for_each(df, results.selectExpr(*CHECKPOINT_COLUMNS).distinct())


def _count_predictions(comparison: Comparison, by: Sequence[str]) -> DataFrame:
    grouped = comparison.judged().groupBy(*CHECKPOINT_COLUMNS, *by)
    return grouped.agg(
        F.expr("count_if(hit) AS matched"), F.expr("count(*) AS predicted")
    )


def _compute_scores_by(
    comparison: Comparison, group_column: str, gold_counts: DataFrame
) -> DataFrame:
    """Compute scores per checkpoint and group. Only gold counts are replicated per checkpoint, not the entities."""
    prediction_counts = checkpoint_dataframe(
        _count_predictions(comparison, [group_column])
    )
    counts = cross_join_checkpoints(gold_counts, prediction_counts).unionByName(
        prediction_counts, allowMissingColumns=True
    )
    group_keys = [*CHECKPOINT_COLUMNS, group_column]
    aggregates = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in counts.columns
        if column not in group_keys
    ]
    return with_scores(counts.groupBy(*group_keys).agg(*aggregates))


def scores(comparison: Comparison) -> DataFrame:
    """Compute micro-averaged scores per checkpoint."""
    gold_count = (
        comparison.gold_sizes().selectExpr("coalesce(sum(gold_entities), 0)").scalar()
    )
    return with_scores(
        _count_predictions(comparison, []).withColumn("gold", gold_count)
    )


def compute_scores_by_label(comparison: Comparison) -> DataFrame:
    """Compute scores per checkpoint and label, covering all gold labels and any that the checkpoint predicts."""
    return _compute_scores_by(comparison, "label", comparison.gold_counts())


def compute_scores_by_source(comparison: Comparison) -> DataFrame:
    """Compute scores per checkpoint and source, with the source's number of ``documents``."""
    per_source = comparison.gold_sizes().groupBy("source")
    gold_counts = per_source.agg(
        F.expr("count(*) AS documents"), F.expr("sum(gold_entities) AS gold")
    )
    return _compute_scores_by(comparison, "source", gold_counts)
