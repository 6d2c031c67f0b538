"""Group the spelling variants in a corpus under their more frequent forms.

Two words are neighbors if their edit distance is 1: one inserted, deleted or substituted code point. Neighbors must
match in one half, so blocking the vocabulary into cells by length and half guarantees that they share a cell. Oversized
cells are split recursively on the other half. Each task indexes one shard of complete cells at a time with ``fm_index``
and emits one summary per word instead of pairs. The work therefore scales with the vocabulary size, and no task holds
more than one shard.
"""

import string
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import literal
from docketry.llm.batches import (
    Carried,
    find_group_starts,
    chunk_ranges,
    text_of,
    rebatch_by_key,
)
from docketry.llm.fm_index import VocabularyIndex
from docketry.operators.joins import Lookup
from docketry.sources.folder import Folder

LATIN_WORD_PATTERN = r"[A-Za-z\xC0-\xFF]+"
CELL_WORDS = 10_000

_SHARD_WORDS = 20_000
_SHARD_BYTES = 2**18
_SUMMARY_SCHEMA = "word string, n_near bigint, form string, form_n bigint"


def explode_words(
    docs: DataFrame,
    keep: Iterable[str] = ("doc_id",),
    text_column: str = "text",
    pattern: str = LATIN_WORD_PATTERN,
) -> DataFrame:
    """Return one row per match of ``pattern`` in the full text, with the ``keep`` columns and the match as ``word``.

    Only ASCII letters are lowercased. Null or empty text yields no rows, and duplicate rows yield duplicate words.
    """
    passthrough = Carried.beside(list(keep), ["word"])
    matches_expr = f"explode(regexp_extract_all({text_of(text_column)}, {literal(pattern)}, 0)) AS run"
    # Spark's lower() is much faster, but would also lowercase non-ASCII letters, so it is only used on ASCII words.
    translate_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    lower_expr = f"if(length(run) = octet_length(run), lower(run), {translate_expr})"
    return docs.selectExpr(*passthrough.hidden, matches_expr).selectExpr(
        *passthrough.restored, f"{lower_expr} AS word"
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    word_column: str = "word",
    cell_words: int = CELL_WORDS,
) -> DataFrame:
    """Return one row per word with at least ``min_length`` code points and ``min_count`` occurrences.

    The input has one row per occurrence. ``n`` is the word's frequency and ``n_near`` its number of neighbors in the
    output. ``form`` is the most frequent neighbor, with ties broken by code point order, provided it is at least
    ``dominance`` times as frequent as the word; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the
    chain of forms, or the word itself if it has no form.

    Null and empty words are dropped, and long words are not truncated. Duplicate rows count as additional occurrences.
    Empty input produces empty output, and other columns are ignored. Cells with more than ``cell_words`` words are
    split; this setting does not affect the result.
    """
    if min_length < 1 or dominance < 2:
        raise ValueError(
            "Words need at least one code point, and a form must be at least twice as frequent."
        )
    spark = occurrences.sparkSession
    words = occurrences.selectExpr(f"{text_of(word_column)} AS word")
    # Filter by length after aggregating so that Spark does not evaluate the word expression twice per occurrence.
    counts = words.groupBy("word").agg(
        F.expr(f"if(length(word) >= {min_length}, count(*), NULL) AS n")
    )
    with Folder.temporary(spark, "vocabulary") as scratch:
        vocabulary = scratch.store(counts.where(f"n >= {min_count}"))
        cells = (
            _assign_blocking_cells(vocabulary, cell_words, scratch)
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        by_word = cells.mapInArrow(_search_shards, _SUMMARY_SCHEMA).groupBy("word")
        neighbor_stats = by_word.agg(
            F.sum("n_near").alias("n_near"),
            F.expr("min(struct(-form_n AS rarity, form)) AS best"),
        )
        is_dominant = f"-best.rarity >= {dominance} * n"
        with_forms = vocabulary.join(neighbor_stats, "word", "left").selectExpr(
            "word",
            f"if({is_dominant}, best.form, NULL) AS form",
            "n",
            "coalesce(n_near, 0L) AS n_near",
            f"if({is_dominant}, -best.rarity, NULL) AS form_n",
        )
        materialized = scratch.store(with_forms)
        variants = _resolve_roots(materialized.where("form IS NOT NULL"), scratch)
        grouped = variants.unionByName(
            materialized.where("form IS NULL").selectExpr("*", "word AS root")
        )
        return Folder.scratch(spark, "spelling").store(
            grouped.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _assign_blocking_cells(
    vocabulary: DataFrame, cell_words: int, scratch: Folder
) -> DataFrame:
    """Assign each ``word``, with its count ``n``, to every blocking ``cell`` that could contain a neighbor.

    A cell covers edits at positions ``[first, last)`` in words of length ``size``. It contains the words of length
    ``size`` or ``size - 1`` that share the prefix and suffix around that range. A single-position cell cannot be split
    further, but its size is bounded by the alphabet size.
    """
    with_sizes = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS size"
    )
    entries = _split_into_halves(
        with_sizes.selectExpr("*", "0 AS first", "size AS last")
    )
    finalized = []
    while True:
        cell_sizes = (
            entries.where("last - first > 1")
            .groupBy("cell")
            .agg(F.expr("count(*) AS crowd"))
        )
        oversized_cells = Lookup.measured(
            scratch.store(cell_sizes.where(f"crowd > {cell_words}"))
        )
        if not oversized_cells.size_bytes:
            return reduce(DataFrame.unionByName, finalized, entries)
        flagged = scratch.store(oversized_cells.join_to(entries, "cell", ["word"]))
        finalized.append(flagged.where("crowd IS NULL").drop("crowd"))
        entries = _split_into_halves(flagged.where("crowd IS NOT NULL"))


def _split_into_halves(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(first + last, 1)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, first, {midpoint}, {midpoint}, last) AS (first, last)",
    )
    cell_expr = "xxhash64(size, first, last, left(word, first), right(word, size - last)) AS cell"
    return halves.where("first < last").selectExpr("*", cell_expr)


def _search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split entries sorted by cell into shards and search each one, skipping cells that cannot contain neighbors."""
    for entries in rebatch_by_key(batches, ["cell"], _SHARD_WORDS):
        starts = find_group_starts(entries, ["cell"])
        lengths = pc.utf8_length(entries["word"]).to_numpy()
        cell_sizes = np.diff(starts, append=len(entries))
        is_query = lengths == entries["size"].to_numpy()
        has_candidates = (cell_sizes > 1) & np.logical_or.reduceat(is_query, starts)
        flagged = entries.append_column("searches", [is_query]).append_column(
            "used", [np.repeat(has_candidates, cell_sizes)]
        )
        offsets = np.append(starts, len(entries))
        for start, end in chunk_ranges(
            np.add.reduceat(lengths, starts) * has_candidates, _SHARD_BYTES
        ):
            shard = flagged[offsets[start] : offsets[end]]
            if has_candidates[start:end].any():
                yield _summarize_neighbors(shard.filter(shard["used"]))


def _summarize_neighbors(shard: pa.Table) -> pa.RecordBatch:
    """Return the neighbor count and most frequent neighbor of each word that has neighbors in the shard's cells."""
    ranked = shard.sort_by([("n", "descending"), ("word", "ascending")])
    encoded = ranked["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    is_query = ranked["searches"].to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[codes] = ranked["n"].to_numpy()

    index = VocabularyIndex(words)
    first, last = (ranked[name].to_numpy()[is_query] for name in ("first", "last"))
    word_ids, neighbor_ids = index.one_edit_away(codes[is_query], first, last)
    # Substitutions are found in both directions. Insertions are only found as deletions, so add the reversed pairs.
    is_shorter = index.lengths[neighbor_ids] < index.lengths[word_ids]
    word_ids, neighbor_ids = np.concatenate(
        [word_ids, neighbor_ids[is_shorter]]
    ), np.concatenate([neighbor_ids, word_ids[is_shorter]])

    n_near = np.bincount(word_ids, minlength=len(words))
    best_ids = np.full(len(words), len(words))
    np.minimum.at(best_ids, word_ids, neighbor_ids)
    matched_ids = np.flatnonzero(n_near)
    columns = [
        words.take(matched_ids),
        n_near[matched_ids],
        words.take(best_ids[matched_ids]),
        counts[best_ids[matched_ids]],
    ]
    return pa.record_batch(columns, ["word", "n_near", "form", "form_n"])


def _resolve_roots(variants: DataFrame, scratch: Folder) -> DataFrame:
    """Add ``root`` to words that have a form. Any form that has a form itself must also be a word in ``variants``.

    These intermediate forms are resolved first, recursively. Counts at least double at each step of a chain, so the
    recursion is shallow. Every join key is a form, which has no more variants than neighbors, so even a very large
    group does not create a hot key.
    """
    intermediates = scratch.store(
        variants.select("word", "form").join(
            variants.selectExpr("form AS word"), "word", "semi"
        )
    )
    if intermediates.isEmpty():
        return variants.selectExpr("*", "form AS root")
    roots = _resolve_roots(intermediates, scratch).selectExpr("word AS form", "root")
    return variants.join(roots, "form", "left").withColumn(
        "root", F.coalesce("root", "form")
    )
