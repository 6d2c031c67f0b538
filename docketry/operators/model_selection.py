"""Checkpoint selection, and confidence intervals to distinguish real differences from test-set noise."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.scoring import (
    CHECKPOINT_COLUMNS,
    Comparison,
    cross_join_checkpoints,
)
from docketry.session import checkpoint_dataframe

PATIENCE_STEPS = 200
MAX_STEPS = 20_000


def select_best_checkpoints(
    scores: DataFrame, patience: int = PATIENCE_STEPS, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Select each experiment's best checkpoint under early stopping, and flag the best one overall.

    A run stops at the first checkpoint that is ``patience`` steps past the best so far, or at ``max_steps``. Later
    checkpoints are ignored even if they score higher. Ties go to the earliest step, then to the smallest experiment
    name.
    """
    running_best_expr = "max(named_struct('f', ents_f, 'negated_step', -bigint(step))) OVER (PARTITION BY experiment ORDER BY step)"
    progress = scores.selectExpr(
        "experiment",
        "step",
        f"{running_best_expr} AS best",
        "step = max(step) OVER (PARTITION BY experiment) AS is_last",
    )
    stop_candidates = progress.where(
        f"is_last OR step + best.negated_step >= {patience} OR step >= {max_steps}"
    )
    runs = stop_candidates.groupBy("experiment").agg(
        F.expr("int(-min_by(best.negated_step, step)) AS best_step"),
        F.expr("min_by(best.f, step) AS best_f"),
        F.expr("min(step) AS stopped_step"),
    )
    runs = checkpoint_dataframe(runs)
    best_experiment = runs.selectExpr(
        "min(struct(-best_f, experiment)).experiment"
    ).scalar()
    return runs.withColumn("is_winner", F.col("experiment") == best_experiment)


def _build_match_count_histogram(comparison: Comparison) -> DataFrame:
    """Count ``documents`` per checkpoint by their number of ``matches`` and ``entities`` (gold plus predicted).

    The baseline assumes that no document has predictions, and deltas then move those that do to their actual bin.
    This avoids materializing a row per checkpoint and document.
    """
    per_document = comparison.judged().groupBy(
        *CHECKPOINT_COLUMNS, "doc_id", F.expr("gold_entities AS gold")
    )
    document_counts = per_document.agg(
        F.expr("count_if(hit) AS hits"), F.expr("count(*) AS predicted")
    )
    counts = checkpoint_dataframe(
        document_counts.groupBy(
            *CHECKPOINT_COLUMNS, "gold", "hits", "predicted"
        ).count()
    )
    deltas = counts.selectExpr(
        *CHECKPOINT_COLUMNS,
        "stack(2, 0L, gold, -count, hits, gold + predicted, count) AS (matches, entities, documents)",
    )
    gold_only = comparison.gold_sizes().selectExpr(
        "0L AS matches", "gold_entities AS entities"
    )
    baseline = cross_join_checkpoints(
        gold_only.groupBy("matches", "entities").agg(F.expr("count(*) AS documents")),
        counts,
    )
    grouped = baseline.unionByName(deltas).groupBy(
        *CHECKPOINT_COLUMNS, "matches", "entities"
    )
    return grouped.agg(F.expr("sum(documents) AS documents")).where("documents > 0")


def bootstrap_f1_intervals(
    comparison: Comparison,
    confidence: float = 0.95,
    num_resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Compute each checkpoint's exact F1 and a percentile bootstrap confidence interval over documents.

    Each document contributes to F1 only through its match and entity counts. Resampling documents is therefore a
    multinomial draw over the distinct pairs of counts, and its cost is independent of the number of documents.
    """
    tail_probability = (1 - confidence) / 2

    def bootstrap(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values(["matches", "entities"])
        documents, matches, entities = (
            histogram[name].to_numpy() for name in ("documents", "matches", "entities")
        )

        def compute_f1(weights: np.ndarray) -> np.ndarray:
            return 2 * (weights @ matches) / np.maximum(weights @ entities, 1)

        samples = np.random.default_rng(seed).multinomial(
            documents.sum(), documents / documents.sum(), num_resamples
        )
        low, high = np.quantile(
            compute_f1(samples), [tail_probability, 1 - tail_probability]
        )
        return (
            histogram[list(CHECKPOINT_COLUMNS)]
            .head(1)
            .assign(ents_f=compute_f1(documents), f_low=low, f_high=high)
        )

    schema = "experiment string, step int, ents_f double, f_low double, f_high double"
    return (
        _build_match_count_histogram(comparison)
        .groupBy(*CHECKPOINT_COLUMNS)
        .applyInPandas(bootstrap, schema)
    )
