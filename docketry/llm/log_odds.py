"""Per-word toxicity scores from log-odds ratios with a Dirichlet prior (Monroe et al. 2008).

Each word, or other unit from ``text_units``, expands into several terms: its lowercase form, its prefixes of eight down
to three characters (two in scripts without spaces), and its suffixes of eight down to five. The most specific term with
conclusive counts determines the score. Unseen inflections and compounds are therefore scored by the toxic term they
contain, while a benign word is not penalized for sharing a prefix with a toxic one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import map_rows, split_batches
from docketry.llm.text_units import (
    UNSPACED_SCRIPT_PATTERN,
    WINDOW_CHARS,
    split_into_units,
)
from docketry.llm.words import Words, distinct_pairs
from docketry.operators.shipping import shipped
from docketry.sources.folder import Folder

_STEM_CHARS = range(WINDOW_CHARS, 1, -1)
_ENDING_CHARS = range(WINDOW_CHARS, 4, -1)
_UNITS_PER_BATCH = 2**16
_MIN_TOXIC_DOCUMENTS = 2
_MIN_CLEAN_OCCURRENCES = 5
_COUNT_COLUMNS = ("toxic_documents", "toxic_uses", "clean_documents", "clean_uses")


@dataclass(frozen=True)
class LogOddsSettings:
    """Parameters for converting term counts to scores.

    ``prior`` is the Dirichlet pseudo-count of each term, split between the classes in proportion to their sizes. A term
    is toxic if its log-odds reach ``min_log_odds`` and its likelihood-ratio statistic reaches ``min_statistic``. All
    other words score ``-gap_cost``, which controls how far apart toxic words can be within one span.
    """

    prior: float = 1.0
    min_log_odds: float = 2.0
    min_statistic: float = 16.0
    gap_cost: float = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Terms with conclusive counts, their scores, and the default score for words that match no term."""

    terms: pa.Array
    scores: np.ndarray
    default: float

    def score(self, words: Words) -> np.ndarray:
        """Score each word by its most specific matching term."""
        term_indices = _places(words.vocabulary, self.terms)
        best_match = np.take_along_axis(
            term_indices, np.argmax(term_indices >= 0, axis=0)[None], axis=0
        )[0]
        return np.append(self.scores, self.default)[best_match][words.codes]


@dataclass(frozen=True)
class TermCounts:
    """Per-class document and occurrence counts for each term, and the fraction of all text that is in toxic documents.

    Words are deduplicated within each document, so a prefix is counted once per distinct word that starts with it.
    """

    table: DataFrame
    toxic_share: float

    @classmethod
    def of(cls, examples: DataFrame, scratch: Folder) -> "TermCounts":
        """Count the terms in rows of ``text`` and ``label``, and write the lexicon candidates to ``scratch``."""
        schema = ", ".join(
            ["term string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        )
        partial_counts = examples.select("text", "label").mapInArrow(
            _count_all_terms, schema
        )
        totals = partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        candidates = totals.where(
            f"toxic_documents >= {_MIN_TOXIC_DOCUMENTS} OR clean_uses >= {_MIN_CLEAN_OCCURRENCES}"
        )
        share_expr = "(coalesce(sum(IF(label, octet_length(text), 0)), 0) + 1) / (coalesce(sum(octet_length(text)), 0) + 2)"
        return cls(
            scratch.store(candidates), examples.selectExpr(share_expr).first()[0]
        )

    def lexicon(
        self, settings: LogOddsSettings, without_toxic: int = 0, without_clean: int = 0
    ) -> Lexicon:
        """Build the lexicon, optionally discounting documents of either class for leave-one-out scoring.

        ``without_toxic`` and ``without_clean`` subtract that many documents' average occurrences from every term. All
        terms are tested in Spark, and only those in the lexicon are collected to the driver.
        """
        scored_df = self._rated(settings.prior, without_toxic, without_clean)
        has_high_odds = F.col("log_odds") >= settings.min_log_odds
        is_significant = (F.col("statistic") >= settings.min_statistic) & (
            F.col("toxic_documents") >= _MIN_TOXIC_DOCUMENTS
        )
        toxic = (
            scored_df.where(has_high_odds & is_significant)
            .select("term", "log_odds")
            .toArrow()
            .sort_by("term")
        )
        toxic_terms = toxic["term"].combine_chunks().cast(pa.string())
        benign_df = scored_df.where(
            ~has_high_odds & (F.col("clean") >= _MIN_CLEAN_OCCURRENCES)
        )
        with shipped(scored_df.sparkSession, toxic.select(["term"])) as load_toxic:

            # A benign term is needed in the lexicon only if it overrides a toxic prefix or suffix of itself.
            def flag_overrides(terms: pa.Array) -> list[np.ndarray]:
                return [
                    (_places(pc.utf8_rtrim(terms, " "), load_toxic()["term"]) >= 0).any(
                        axis=0
                    )
                ]

            overrides = (
                map_rows(
                    benign_df, flag_overrides, ["term"], "overrules boolean", ["term"]
                )
                .where("overrules")
                .toArrow()
            )
        terms = pa.concat_arrays(
            [toxic_terms, overrides["term"].combine_chunks().cast(pa.string()).sort()]
        )
        scores = np.append(
            toxic["log_odds"].to_numpy(), np.full(len(overrides), -settings.gap_cost)
        )
        return Lexicon(terms, scores, -settings.gap_cost)

    def _rated(self, prior: float, without_toxic: int, without_clean: int) -> DataFrame:
        """Return the counts with columns added for ``clean`` occurrences, ``log_odds`` and likelihood-ratio ``statistic``."""
        toxic, clean = (
            F.expr(
                f"{label}_uses * (1 - {num_held_out} / greatest({label}_documents, 1))"
            )
            for label, num_held_out in (
                ("toxic", without_toxic),
                ("clean", without_clean),
            )
        )
        toxic_share = self.toxic_share
        log_odds = F.log(toxic / toxic_share + prior) - F.log(
            clean / (1 - toxic_share) + prior
        )
        total = F.greatest(toxic + clean, F.lit(1))
        classes = (toxic, toxic_share), (clean, 1 - toxic_share)
        statistic = 2 * sum(
            observed * F.log(F.greatest(observed, F.lit(1)) / (total * share))
            for observed, share in classes
        )
        return self.table.withColumns(
            {"clean": clean, "log_odds": log_odds, "statistic": statistic}
        )


def _expand_terms(vocabulary: pa.Array) -> pa.Array:
    """Return all terms by level: whole words with a trailing space, then prefixes and then suffixes, longest first."""
    words = pc.utf8_lower(vocabulary.cast(pa.string()))
    lengths = pc.utf8_length(words)
    null_string = pa.scalar(None, pa.string())
    unspaced_lengths = pc.if_else(
        pc.match_substring_regex(words, UNSPACED_SCRIPT_PATTERN), lengths, 0
    )
    levels = [pc.binary_join_element_wise(words, "", " ")]
    for size in _STEM_CHARS:
        has_prefix = pc.greater_equal(lengths if size > 2 else unspaced_lengths, size)
        levels.append(
            pc.utf8_slice_codeunits(pc.if_else(has_prefix, words, null_string), 0, size)
        )
    for size in _ENDING_CHARS:
        levels.append(
            pc.utf8_slice_codeunits(
                pc.if_else(pc.greater(lengths, size), words, null_string), -size
            )
        )
    return pa.concat_arrays(levels)


def _reshape_by_level(term_indices: pa.Array) -> np.ndarray:
    return (
        term_indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_CHARS) + len(_ENDING_CHARS), -1)
    )


def _places(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Look up each word's terms in ``terms``. Return a (level, word) matrix of indices, with -1 for missing terms."""
    chunks = (
        vocabulary[start : start + _UNITS_PER_BATCH]
        for start in range(0, len(vocabulary) + 1, _UNITS_PER_BATCH)
    )
    return np.hstack(
        [
            _reshape_by_level(pc.index_in(_expand_terms(chunk), terms))
            for chunk in chunks
        ]
    )


def _count_terms(words: Words, term_indices: np.ndarray, num_terms: int) -> np.ndarray:
    doc_ids, codes = distinct_pairs(words.owners, words.codes)
    counts = np.zeros((2, num_terms), np.int64)
    for level in (row[codes] for row in term_indices):
        docs = doc_ids[level >= 0]
        terms = level[level >= 0]
        counts += [
            np.bincount(distinct_pairs(docs, terms)[1], minlength=num_terms),
            np.bincount(terms, minlength=num_terms),
        ]
    return counts


def _count_all_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for label in (True, False):
            words, _ = split_into_units(
                Words.of(batch["text"].filter(pc.equal(batch["label"], label)))
            )
            encoded = _expand_terms(words.vocabulary).dictionary_encode()
            terms = encoded.dictionary
            counts = _count_terms(
                words, _reshape_by_level(encoded.indices), len(encoded.dictionary)
            )
            yield pa.record_batch(
                [terms, *(counts * label), *(counts * (not label))],
                ["term", *_COUNT_COLUMNS],
            )
