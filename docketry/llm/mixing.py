"""Mixing sources to target weights, with built-in functions only.

Each source gets a budget of tokens. Whole passes over it (epochs) are taken while they fit. For the rest, its documents
are put in the order of a hash, their sizes are summed along that order, and the order is cut where the budget ends.
Only hashes and sizes are sorted; each document then reads its share off its source's cut, so no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import identifier, literal
from docketry.llm.batches import Carried
from docketry.llm.prefix_sums import with_prefix_sum
from docketry.llm.words import WORD_PATTERN
from docketry.operators.joins import Lookup
from docketry.session import checkpoint_dataframe
from docketry.sources.folder import Folder

WORD_COUNT_EXPR = f"regexp_count(text, {literal(WORD_PATTERN)})"

# Structs are equal when their fields are both null, so the null source joins like any other.
_SOURCE_KEY_EXPR = "named_struct('name', source) AS origin"


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources by code points, null last, take the weights of a cycle in turn."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS unnamed", "1 AS one")
    )
    with Folder.temporary(docs.sparkSession, "source-ranks") as scratch:
        ranked = with_prefix_sum(sources, "one", ["unnamed", "source"], scratch)
        weight = F.get(
            F.lit([float(weight) for weight in cycle]),
            (F.col("before") % len(cycle)).cast("int"),
        )
        return checkpoint_dataframe(ranked.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    size: str = WORD_COUNT_EXPR,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The ``keep`` columns of each document, its ``size``, its ``source_size`` and ``target``, and what is ``taken``.

    The sources share ``volume`` times the size of the corpus by their ``weight`` in ``weights``. No target exceeds
    ``max_epochs`` times its source, and the excess is shared among the others in the same way. The tokens taken from
    a source, repeats counted, are exactly its rounded target. ``size`` is SQL for a document's tokens.

    A null or negative size is 0, so nothing is taken from a null or empty text. Null is a source like any other, and
    a source without a positive weight gets nothing. Rows equal in id, source and size are taken alike; where the cut
    falls on them they share it, rounded down. A result replaces a kept column of its name, and no rows give no rows.
    The result depends on the rows and the seed alone.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume may not be negative, and max_epochs must be positive.")
    carried = Carried.beside(keep, ["size", "source_size", "target", "taken"])
    sized = docs.selectExpr(
        *carried.hidden,
        _SOURCE_KEY_EXPR,
        "doc_id",
        f"bigint(greatest({size}, 0)) AS size",
    )
    rows = sized.selectExpr("*", f"xxhash64({int(seed)}, doc_id, size) AS draw")

    with Folder.temporary(docs.sparkSession, "mix") as scratch:
        draws = scratch.store(
            rows.groupBy("origin", "draw", "size").agg(F.sum("size").alias("tokens"))
        )
        sources = scratch.store(_join_source_weights(draws, weights, max_epochs))
        cuts = Lookup.computed(
            _compute_epoch_cutoffs(draws, _allocate_targets(sources, volume), scratch)
        )

    in_last_epoch = """CASE WHEN (draw, size) < (cut_draw, cut_size) THEN size
                            WHEN (draw, size) = (cut_draw, cut_size) THEN cut_tokens ELSE 0 END"""
    return cuts.join_to(rows, "origin", ["draw"]).selectExpr(
        *carried.restored,
        "size",
        "source_size",
        "target",
        f"epochs * size + {in_last_epoch} AS taken",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mix that ``plan_mix`` plans by words: each document, with all its columns, once for every time it is taken.

    The document on which a source's budget ends is cut after the last word that fits. Texts without words are left out.
    """
    carried = Carried.beside(docs.columns, ["text"])
    rows = docs.selectExpr(*carried.hidden, "doc_id", "source", "text")
    plan = plan_mix(
        rows,
        weights,
        volume=volume,
        max_epochs=max_epochs,
        seed=seed,
        keep=[*carried.aliases, "text"],
    )
    copies = plan.selectExpr(
        "*", "explode(IF(taken > 0, sequence(taken, 1, -size), NULL)) AS words_left"
    )
    leading_words = r"concat('^(?:\\s*+\\S++){', words_left, '}+')"
    text = f"IF(words_left >= size, text, regexp_extract(text, {leading_words}, 0)) AS text"
    return copies.selectExpr(*carried.restored, text).select(
        *map(identifier, docs.columns)
    )


def _join_source_weights(
    draws: DataFrame, weights: DataFrame, max_epochs: float
) -> DataFrame:
    sizes = draws.groupBy("origin").agg(F.sum("tokens").alias("source_size"))
    valid = weights.selectExpr(_SOURCE_KEY_EXPR, "double(weight) AS weight").where(
        "weight > 0 AND weight < double('inf')"
    )
    weighted = sizes.join(
        valid.groupBy("origin").agg(F.max("weight").alias("weight")), "origin", "left"
    )
    ceiling = f"IF(weight IS NULL, 0, {float(max_epochs)}D * source_size) AS ceiling"
    return weighted.selectExpr(
        "origin", "source_size", "coalesce(weight, 0) AS weight", ceiling
    )


def _allocate_targets(sources: DataFrame, volume: float) -> DataFrame:
    """Raise the tokens per unit of weight until the sources below their ceilings absorb what the others cannot."""
    level, previous = 0.0, None
    while True:
        full = f"ceiling <= weight * {level}D"
        totals = sources.selectExpr(
            f"count_if({full}) AS full_sources",
            f"{float(volume)}D * sum(source_size) - sum(IF({full}, ceiling, 0)) AS open_tokens",
            f"sum(IF({full}, 0, weight)) AS open_weight",
        ).first()
        if totals.full_sources == previous or not totals.open_weight:
            return sources.selectExpr(
                "origin", "source_size", f"least(ceiling, weight * {level}D) AS target"
            )
        level = max(level, totals.open_tokens / totals.open_weight)
        previous = totals.full_sources


def _compute_epoch_cutoffs(
    draws: DataFrame, targets: DataFrame, scratch: Folder
) -> DataFrame:
    """Each source's whole epochs, and the draw within which the budget of its last, partial epoch ends."""
    budgets = targets.selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    unfinished = draws.join(
        budgets.where("rest > 0").select("origin", "rest"), "origin"
    )
    ordered = with_prefix_sum(
        unfinished, "tokens", ["draw", "size"], scratch, within=["origin"]
    )
    ends = ordered.where("before <= rest AND rest < before + tokens").selectExpr(
        "origin",
        "draw AS cut_draw",
        "size AS cut_size",
        "(rest - before) DIV (tokens DIV size) AS cut_tokens",
    )
    return budgets.drop("rest").join(ends, "origin", "left")
