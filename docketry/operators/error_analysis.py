"""Error analysis for checkpoints: error kinds, label confusion, and changes since the previous step."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import Lookup
from docketry.operators.scoring import (
    CHECKPOINT_COLUMNS,
    ENTITY_COLUMNS,
    Comparison,
    cross_join_checkpoints,
)
from docketry.session import checkpoint_dataframe

_SAME_OFFSETS_CONDITION = "gold.span_start = span_start AND gold.span_end = span_end"
_OVERLAP_CONDITION = (
    "greatest(gold.span_start, span_start) < least(gold.span_end, span_end)"
)
_MATCH_CONDITION = f"({_SAME_OFFSETS_CONDITION} OR {_OVERLAP_CONDITION})"
_GOLD_STRUCT = "struct(span_start, span_end, label) AS gold"

# Conditions that classify a prediction against an overlapping gold entity, in priority order. The first match wins.
_ERROR_KIND_CONDITIONS = {
    "correct": f"{_SAME_OFFSETS_CONDITION} AND gold.label = label",
    "wrong_label": _SAME_OFFSETS_CONDITION,
    "wrong_boundary": "gold.label = label",
    "wrong_both": "gold IS NOT NULL",
    "spurious": "true",
}

# A document above either threshold is skewed. The first limits comparisons per proposal, the second rows per join key.
_GOLD_SKEW_THRESHOLD = 200
_PROPOSAL_SKEW_THRESHOLD = 10_000

# Bins are 2 ** scale characters wide. An entity's own scale is the smallest that fits its length, so it spans at most two bins.
_BIN_SCALES = (6, 11, 16, 21, 26, 32)
_BIN_SCALE_EXPR = f"CASE {' '.join(f'WHEN bigint(span_end) - span_start <= {2**n} THEN {n}' for n in _BIN_SCALES)} END"


def _join_overlaps_by_bin(
    gold: DataFrame, predictions: DataFrame, document_scales: Lookup
) -> DataFrame:
    """Left join predictions to overlapping ``gold`` entities with a binned range join. May return duplicates.

    Each pair is joined on a bin at the scale of the longer entity. Only nearby entities are compared, regardless of
    how many a document has, and extreme offsets add no cost. ``document_scales`` lists the documents to search,
    with their ``scales``.
    """

    def explode_bins(entities: DataFrame) -> DataFrame:
        scales_expr = f"filter(array{_BIN_SCALES}, scale -> scale >= own_scale AND bit_get(scales, scale) = 1)"
        bins_expr = "sequence(bigint(span_start) >> scale, greatest(span_start, span_end - 1L) >> scale)"
        scaled = document_scales.join_to(
            entities, "doc_id", ENTITY_COLUMNS, "inner"
        ).selectExpr("*", f"{_BIN_SCALE_EXPR} AS own_scale")
        return scaled.selectExpr("*", f"explode({scales_expr}) AS scale").selectExpr(
            "*", f"explode({bins_expr}) AS cell"
        )

    binned_gold = explode_bins(gold).selectExpr(
        "struct(doc_id, scale, cell, scale = own_scale AS gold_is_longer) AS gold_place",
        _GOLD_STRUCT,
    )
    gold_is_longer_expr = "explode(if(scale = own_scale, array(true, false), array(true))) AS gold_is_longer"
    join_condition = f"gold_place = struct(doc_id, scale, cell, gold_is_longer) AND {_MATCH_CONDITION}"
    return (
        explode_bins(predictions)
        .selectExpr("*", gold_is_longer_expr)
        .join(binned_gold, F.expr(join_condition), "left")
    )


def _find_skewed_documents(gold: DataFrame, proposals: DataFrame) -> Lookup:
    """Return the documents with too many entities to compare pairwise, with a bitmask of their entities' ``scales``."""
    entities = gold.selectExpr(*ENTITY_COLUMNS, "true AS is_gold").union(
        proposals.selectExpr(*ENTITY_COLUMNS, "false")
    )
    is_skewed_expr = f"count_if(is_gold) > {_GOLD_SKEW_THRESHOLD} OR count_if(NOT is_gold) > {_PROPOSAL_SKEW_THRESHOLD} AS is_crowded"
    documents = entities.groupBy("doc_id").agg(
        F.expr(f"bit_or(1L << {_BIN_SCALE_EXPR}) AS scales"), F.expr(is_skewed_expr)
    )
    return Lookup.computed(documents.where("is_crowded").drop("is_crowded"))


def _join_overlaps_by_document(gold: DataFrame, comparison: Comparison) -> DataFrame:
    """Left join proposals to overlapping gold entities in non-skewed documents. Keeps duplicates to avoid a shuffle."""
    proposals = comparison.proposals.dropna(subset=ENTITY_COLUMNS).join(
        comparison.documents, "doc_id", "semi"
    )
    keyed_gold = gold.selectExpr("doc_id AS gold_doc_id", _GOLD_STRUCT)
    return proposals.join(
        keyed_gold, F.expr(f"gold_doc_id = doc_id AND {_MATCH_CONDITION}"), "left"
    )


def _compute_best_ranks(overlaps: DataFrame) -> DataFrame:
    """Return each entity's best ``rank`` in ``_ERROR_KIND_CONDITIONS`` per checkpoint, or null if not predicted.

    ``reached`` flags gold entities that a prediction overlaps.
    """
    rank_cases = " ".join(
        f"WHEN {condition} THEN {rank}"
        for rank, condition in enumerate(_ERROR_KIND_CONDITIONS.values())
    )
    unpivot_expr = f"stack(2, span_start, span_end, label, CASE {rank_cases} END, gold.span_start, gold.span_end, gold.label, NULL)"
    entities = overlaps.selectExpr(
        *CHECKPOINT_COLUMNS,
        "doc_id",
        f"{unpivot_expr} AS (span_start, span_end, label, rank)",
    )
    grouped = entities.where("label IS NOT NULL").groupBy(
        *CHECKPOINT_COLUMNS, *ENTITY_COLUMNS
    )
    return grouped.agg(
        F.expr("min(rank) AS rank"), F.expr("any(rank IS NULL) AS reached")
    )


def count_error_kinds(comparison: Comparison) -> DataFrame:
    """Count each checkpoint's predictions by error kind, and the gold entities it ``missed`` entirely.

    Proposals are shuffled once, by document, then compared and counted within each partition. Only proposals for
    skewed documents are split off first and joined by bin, which takes several shuffles.
    """
    gold = checkpoint_dataframe(comparison.gold())
    skewed_documents = _find_skewed_documents(gold, comparison.proposals)

    def filter_by_skew(how: str) -> Comparison:
        return replace(
            comparison,
            proposals=skewed_documents.join_to(
                comparison.proposals, "doc_id", ENTITY_COLUMNS, how
            ),
        )

    non_skewed_ranks = _compute_best_ranks(
        _join_overlaps_by_document(gold, filter_by_skew("anti"))
    )
    skewed_ranks = _compute_best_ranks(
        _join_overlaps_by_bin(
            gold, filter_by_skew("semi").predictions(), skewed_documents
        )
    )
    per_checkpoint = non_skewed_ranks.union(skewed_ranks).groupBy(*CHECKPOINT_COLUMNS)
    counts = per_checkpoint.agg(
        *(
            F.expr(f"count_if(rank = {rank}) AS {kind}")
            for rank, kind in enumerate(_ERROR_KIND_CONDITIONS)
        ),
        F.expr("count_if(reached) AS reached"),
    )
    gold_count = gold.selectExpr("count(*)").scalar()
    return counts.withColumn("gold", gold_count).selectExpr(
        *CHECKPOINT_COLUMNS, *_ERROR_KIND_CONDITIONS, "gold - reached AS missed"
    )


def compute_label_confusion(comparison: Comparison) -> DataFrame:
    """Compute each checkpoint's confusion matrix of gold and predicted labels at identical offsets.

    An entity with no match at its offsets is paired with null. Unmatched gold counts are derived as the label's total
    minus its matched entities, which avoids replicating the gold entities per checkpoint.
    """
    join_keys = ["doc_id", "span_start", "span_end"]
    label_columns = ["gold_label", "predicted_label"]
    predictions = comparison.predictions().withColumnRenamed("label", "predicted_label")
    pairs = predictions.join(
        comparison.gold().withColumnRenamed("label", "gold_label"), join_keys, "left"
    )
    # Each pair adds 1 to its label pair's count, and each matched gold entity subtracts 1 from its unmatched total.
    deltas_expr = "stack(2, predicted_label, 1L, NULL, if(gold_label IS NULL, 0L, -1L)) AS (predicted_label, pairs)"
    deltas = pairs.selectExpr(
        *CHECKPOINT_COLUMNS, *join_keys, "gold_label", deltas_expr
    ).distinct()
    counts = checkpoint_dataframe(
        deltas.groupBy(*CHECKPOINT_COLUMNS, *label_columns).agg(
            F.expr("sum(pairs) AS pairs")
        )
    )
    gold_totals = (
        comparison.gold_counts()
        .selectExpr("label", "string(NULL)", "gold")
        .toDF(*label_columns, "pairs")
    )
    combined = counts.unionByName(cross_join_checkpoints(gold_totals, counts))
    return (
        combined.groupBy(*CHECKPOINT_COLUMNS, *label_columns)
        .agg(F.expr("sum(pairs) AS pairs"))
        .where("pairs > 0")
    )


def compute_checkpoint_changes(comparison: Comparison) -> DataFrame:
    """Count the gold entities gained and lost since the previous checkpoint, per checkpoint and label.

    Each experiment's first checkpoint is omitted. Only predictions are tracked across steps; entities that neither
    step found are derived from the label's total.
    """
    last_seen_expr = f"lag(step) OVER (PARTITION BY experiment, {', '.join(ENTITY_COLUMNS)} ORDER BY step) AS last_seen"
    history = comparison.judged().selectExpr(
        *CHECKPOINT_COLUMNS, "label", "hit", last_seen_expr
    )
    hits = checkpoint_dataframe(
        history.groupBy(*CHECKPOINT_COLUMNS, "label", "last_seen").agg(
            F.expr("count_if(hit) AS hits")
        )
    )

    step_window = "OVER (PARTITION BY experiment, label ORDER BY step)"
    counts = (
        cross_join_checkpoints(comparison.gold_counts(), hits)
        .selectExpr("*", f"lag(step) {step_window} AS previous_step")
        .join(hits, [*CHECKPOINT_COLUMNS, "label"], "left")
        .groupBy(*CHECKPOINT_COLUMNS, "label", "previous_step", "gold")
        .agg(
            F.expr("coalesce(sum(hits), 0) AS found"),
            F.expr("sum(if(last_seen = previous_step, hits, 0)) AS again"),
        )
        .selectExpr("*", f"lag(found) {step_window} AS found_before")
    )
    return counts.where("previous_step IS NOT NULL").selectExpr(
        *CHECKPOINT_COLUMNS,
        "label",
        "previous_step",
        "again AS found_by_both",
        "found - again AS gained",
        "found_before - again AS lost",
        "gold - found - found_before + again AS found_by_neither",
    )
