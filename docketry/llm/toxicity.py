"""Toxicity scoring based on maximal-scoring segments.

Words are scored by their log-odds, and a linear scan finds every maximal segment of a text. In clean text of n words,
the best score exceeds x with the extreme-value probability 1 - exp(-K n exp(-lambda x)) (Karlin and Altschul 1990),
which gives each segment a p-value adjusted for text length. The negative log p-values are summed into the text's
evidence, and a logistic curve maps that evidence to the probability of a toxic label.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import Carried, map_rows, lengths_to_offsets, text_of
from docketry.llm.examples import sample_labelled_documents
from docketry.llm.log_odds import Lexicon, LogOddsSettings, TermCounts
from docketry.llm.membership import filter_by_ids
from docketry.llm.segments import find_maximal_segments
from docketry.llm.text_units import get_unit_char_offsets, split_into_units
from docketry.llm.words import Words, distinct_pairs
from docketry.operators.joins import Lookup
from docketry.operators.shipping import distribute_table
from docketry.sources.folder import Folder

_SEGMENTS_SCHEMA = (
    "n_words bigint, segments array<struct<start: int, end: int, log_odds: double>>"
)
_MINHASH_SHINGLE_WORDS = 5
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ExtremeValueParams:
    """Null distribution for clean text: ``rate`` segments per word (K) and exponential score ``decay`` (lambda)."""

    rate: float
    decay: float

    def surprise_sql(self, segment: str) -> str:
        """Return SQL for a segment's negative log p-value, which stays finite even for tiny p-values."""
        log_expected = (
            f"(ln({self.rate}D * n_words) - {self.decay}D * {segment}.log_odds)"
        )
        return f"IF({log_expected} < -30, -{log_expected}, -ln(-expm1(-exp({log_expected}))))"

    @property
    def evidence_sql(self) -> str:
        """SQL for the combined evidence of a text's ``segments``, on the scale used to fit the logistic curve."""
        return f"log1p(aggregate(segments, 0D, (total, segment) -> total + {self.surprise_sql('segment')}))"


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the segment score distribution in clean text, and the logistic calibration coefficients."""

    lexicon: Lexicon
    extremes: ExtremeValueParams
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: LogOddsSettings = LogOddsSettings(),
    *,
    max_documents: int = 200_000,
    copy_similarity: float = 0.75,
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` documents that have a ``toxic`` label, using all of their terms.

    Exact duplicates count once, as do near-duplicates whose verified five-word shingle similarity is at least
    ``copy_similarity``. Otherwise, rare words in one heavily duplicated text would be learned as toxic. Both
    calibration steps use leave-one-out scores. Unless both classes are present, no word is toxic and every text gets
    the smoothed fraction of toxic labels, which is 0.1 when there are no labels.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_documents)
    with Folder.temporary(docs.sparkSession, "toxicity") as scratch:
        examples = deduplicate_examples(sample, copy_similarity, scratch)
        counts = TermCounts.of(examples, scratch)
        toxic = _find_segments(
            examples.where("label"),
            counts.lexicon(settings, without_toxic=1),
            ["label"],
        )
        clean = _find_segments(
            examples.where("NOT label"),
            counts.lexicon(settings, without_clean=1),
            ["label"],
        )
        leave_one_out = scratch.store(toxic.union(clean))
        null_params = _fit_extreme_value_params(
            leave_one_out.where("NOT label"), settings.min_log_odds
        )
        histogram = (
            leave_one_out.groupBy(
                F.expr(f"round({null_params.evidence_sql}, 2)"), "label"
            )
            .count()
            .collect()
        )
        lexicon = counts.lexicon(settings)
    coefficients = _fit_platt_scaling(np.array(sorted(histogram), float).reshape(-1, 3))
    return ToxicityModel(lexicon, null_params, *coefficients)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    significance: float = 0.01,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, its toxicity ``score`` from 0 to 1, and its toxic ``passages``.

    A passage is a maximal segment with a ``p_value`` of at most ``significance``; ``start`` and ``end`` are code point
    offsets. The score depends only on the text. Null or empty text gets no passages and the model's lowest score, and
    long texts are not truncated. Rows are scored independently, including duplicates, and empty input produces empty
    output. Output columns replace ``keep`` columns of the same name. No shuffle is needed.
    """
    passthrough = Carried.beside(keep, ["score", "passages"])
    null_params = model.extremes
    texts = docs.selectExpr(*passthrough.hidden, f"{text_of(text_column)} AS text")
    passage_expr = f"struct(s.start, s.end, s.log_odds, exp(-{null_params.surprise_sql('s')}) AS p_value)"
    return _find_segments(texts, model.lexicon, passthrough.aliases).selectExpr(
        *passthrough.restored,
        f"1 / (1 + exp(-({model.intercept}D + {model.slope}D * {null_params.evidence_sql}))) AS score",
        f"filter(transform(segments, s -> {passage_expr}), p -> p.p_value <= {float(significance)}D) AS passages",
    )


def deduplicate_examples(
    sample: DataFrame, similarity_threshold: float, scratch: Folder
) -> DataFrame:
    """Return a sample's ``text`` and ``label`` rows with exact duplicates and verified near-duplicates removed.

    Texts are bucketed by MinHash and label, and each is compared with its bucket's representative: the text with the
    lowest hash.
    """
    rows = scratch.store(
        map_rows(
            sample, _compute_minhashes, ["text"], "family bigint", ["text", "label"]
        )
    )
    duplicate_keys = scratch.store(
        rows.groupBy("family", "label").count().where("count > 1").drop("count")
    )
    candidates = (
        filter_by_ids(rows, duplicate_keys, "left_semi")
        .selectExpr("struct(family, label) AS kin", "text")
        .distinct()
    )
    representatives = scratch.store(
        candidates.groupBy("kin").agg(F.expr("min_by(text, xxhash64(text)) AS first"))
    )
    pairs = (
        Lookup.measured(representatives)
        .join_to(candidates, "kin", ["text"])
        .selectExpr("*", "text = first AS is_first")
    )
    scored = map_rows(
        pairs,
        _compute_jaccard_similarities,
        ["text", "first"],
        "similarity double",
        ["kin", "text", "is_first"],
    )
    deduplicated = scored.where(
        f"is_first OR similarity < {float(similarity_threshold)}D"
    ).select("text", "kin.label")
    return (
        filter_by_ids(rows, duplicate_keys, "left_anti")
        .select("text", "label")
        .union(scratch.store(deduplicated))
    )


def _compute_jaccard_similarities(
    texts: pa.Array, others: pa.Array
) -> list[np.ndarray]:
    """Return the shingle Jaccard similarity between each text and the corresponding entry of ``others``."""
    shingles = Words.of(pa.concat_arrays([texts, others])).shingles(
        _MINHASH_SHINGLE_WORDS
    )
    text_indices, shingle_ids = distinct_pairs(shingles.owners, shingles.numbers())
    pair_ids = text_indices % len(texts)
    total, union = (
        np.bincount(ids, minlength=len(texts))
        for ids in (pair_ids, distinct_pairs(pair_ids, shingle_ids)[0])
    )
    return [(total - union) / np.maximum(union, 1)]


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's minimum shingle hash, which duplicates always share and near-duplicates usually share."""
    shingles = Words.of(texts).shingles(_MINHASH_SHINGLE_WORDS)
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, shingles.owners, shingles.hashes().view(np.int64))
    return [minhashes]


def _find_segments(rows: DataFrame, lexicon: Lexicon, keep: Sequence[str]) -> DataFrame:
    load_table = distribute_table(
        rows.sparkSession, pa.table({"term": lexicon.terms, "score": lexicon.scores})
    )
    default_score = lexicon.default

    def scan_batch(texts: pa.Array) -> tuple:
        table, words = load_table(), Words.of(texts)
        units, unit_offsets = split_into_units(words)
        scores = Lexicon(
            table["term"].combine_chunks(), table["score"].to_numpy(), default_score
        ).score(units)
        word_offsets = lengths_to_offsets(words.counts)
        segments_by_row = [[]] * len(texts)
        for row in np.unique(units.owners[scores > 0]).tolist():
            row_offsets = unit_offsets[word_offsets[row] : word_offsets[row + 1] + 1]
            segments = find_maximal_segments(scores[row_offsets[0] : row_offsets[-1]])
            boundary_units = [
                unit for start, end, _ in segments for unit in (start, end - 1)
            ]
            spans = get_unit_char_offsets(
                texts[row].as_py(), row_offsets - row_offsets[0], boundary_units
            )
            segments_by_row[row] = [
                (next(spans)[0], next(spans)[1], score) for _, _, score in segments
            ]
        return units.counts, segments_by_row

    return map_rows(rows, scan_batch, ["text"], _SEGMENTS_SCHEMA, keep)


def _fit_extreme_value_params(
    clean_rows: DataFrame, min_score: float
) -> ExtremeValueParams:
    """Fit a peaks-over-threshold model at the minimum segment score, with a prior of one peak in 1,000 words."""
    n_words, n_segments, total_excess = clean_rows.selectExpr(
        "coalesce(sum(n_words), 0) + 1000",
        "coalesce(sum(size(segments)), 0) + 1",
        f"round(coalesce(sum(aggregate(segments.log_odds, 0D, (total, x) -> total + x - {min_score})), 0) + 1, 3)",
    ).first()
    decay = n_segments / total_excess
    return ExtremeValueParams(n_segments / n_words * math.exp(decay * min_score), decay)


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to (evidence, label, count) rows by Newton's method, with a weak prior on a positive slope."""
    evidence, labels, counts = histogram.T
    features = np.stack([np.ones_like(evidence), evidence])
    prior = np.array([-math.log(9), 1.0])
    l2 = 0.1
    coefficients = prior.copy()
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-coefficients @ features))
        gradient = features @ (counts * (predicted - labels)) + l2 * (
            coefficients - prior
        )
        step = np.linalg.solve(
            features * (counts * predicted * (1 - predicted)) @ features.T
            + l2 * np.eye(2),
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
