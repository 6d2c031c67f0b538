"""Top-k document retrieval with BM25, using integer arithmetic so that rankings are reproducible across clusters.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N be the number
of documents with at least one term, L their total term count, and df a term's document frequency. The term's IDF weight
is floor(1000 ln((2N + 2) / (2 df + 1))). In a document of n terms where it has term frequency tf, its impact is
10^9 tf div (1000 tf + k m), with m = 100 - b + b n N div L. The score is the sum of weight times impact over the
query's distinct terms.

Queries are processed in blocks of bounded size. For each block, a single scan converts the texts to vectors over the
block's terms, and each task sorts its vectors by norm; neither texts nor vectors are shuffled. The first pass searches
the highest-norm vectors in the corpus. Their scores set per-query thresholds, which let ``norm_buckets`` prune most of
the remaining vectors without scoring them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from docketry.functions.sql import identifier
from docketry.llm.batches import (
    map_rows,
    lengths_to_offsets,
    broadcast_lazy,
    small_batches,
    text_of,
)
from docketry.llm.norm_buckets import (
    SCORE_TOLERANCE,
    TopKAccumulator,
    QueryBatch,
    bucket_ranges,
    vector_norms,
)
from docketry.llm.prefix_sums import with_prefix_sum
from docketry.llm.words import Words, distinct_pairs
from docketry.session import run_concurrently
from docketry.sources.folder import Folder

BLOCK_BYTES = 2**21

# Keep non-ASCII bytes and digits, lowercase ASCII letters, and map everything else to a space.
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_FIRST_PASS_FRACTION = 1 / 16
_TASKS_PER_MERGE = 1000


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: ``saturation`` is k1 in tenths, and ``length_share`` is b (length normalization) in percent."""

    saturation: int = 20
    length_share: int = 50

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_share <= 100:
            raise ValueError(
                "The saturation must not be negative, and the length share must be from 0 to 100."
            )

    def impacts(
        self, n_terms: pa.Array, counts: pa.ListArray, documents: int, all_terms: int
    ) -> np.ndarray:
        """Compute the impact of each term frequency. Length normalization uses Python integers to avoid overflow."""
        relative_lengths = (
            n_terms.to_numpy().astype(object)
            * (self.length_share * documents)
            // all_terms
        )
        length_norms = self.saturation * (
            100 - self.length_share + relative_lengths.astype(np.int64)
        )
        term_freqs = counts.flatten().to_numpy().astype(np.int64)
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + np.repeat(length_norms, _list_lengths(counts)))
        )


DEFAULT_BM25_PARAMS = BM25Params()


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 50,
    bm25_params: BM25Params = DEFAULT_BM25_PARAMS,
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's ``top`` documents as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Only positive scores are returned. Ties are broken by ascending id, nulls last. Texts are not truncated; null and
    empty texts have no terms, so they never match, whether as documents or as queries. Every row of ``docs`` counts as
    a document, including duplicates. Queries are deduplicated by id and text. Empty input gives empty output, and other
    columns are ignored. A block holds at most ``block_bytes`` of queries plus one more query; the block size does not
    affect the result.
    """
    if top < 1:
        raise ValueError("At least one document must be asked for.")
    spark = docs.sparkSession
    text_expr = f"{text_of(text_column)} AS text"
    texts_df = docs.selectExpr(f"{identifier(id_column)} AS doc_id", text_expr)
    queries_df = queries.selectExpr(
        f"{identifier(query_id_column)} AS item_id", text_expr
    ).distinct()
    output_dir = Folder.scratch(spark, "rankings")
    output_dir.create()
    with Folder.temporary(spark, "queries") as scratch, small_batches(spark):
        # Add ``top`` to the size, since every task also buffers each query's top-k candidates.
        sized_df = queries_df.selectExpr(
            "*", f"bigint(octet_length(text)) + {top} AS size"
        )
        offsets_df = scratch.store(
            with_prefix_sum(sized_df, "size", ["item_id", "text"], scratch)
        )
        block_starts_df = offsets_df.selectExpr(
            f"before div {block_bytes} * {block_bytes} AS first"
        ).distinct()
        for (start,) in block_starts_df.toLocalIterator():
            block_df = offsets_df.where(
                f"before >= {start} AND before < {start + block_bytes}"
            ).select("item_id", "text")
            with Folder.temporary(spark, "impacts") as block_scratch:
                _rank_block(
                    texts_df, block_df.toArrow(), top, bm25_params, block_scratch
                ).write.mode("append").parquet(output_dir.path)
    item_type = queries_df.schema["item_id"].dataType
    id_type = texts_df.schema["doc_id"].dataType
    schema = f"item_id {item_type.simpleString()}, rank int, doc_id {id_type.simpleString()}, score bigint"
    return spark.read.schema(schema).parquet(output_dir.path)


def split_terms(texts: pa.Array) -> Words:
    """Tokenize each text into terms. ``texts`` must not contain nulls."""
    # Copy first, because a sliced array shares the buffers of its entire batch.
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    normalized = pa.py_buffer(
        (data.to_pybytes() if data else b"").translate(_TERM_TRANSLATION_TABLE)
    )
    return Words.of(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, normalized])
    )


def _rank_block(
    texts_df: DataFrame,
    block: pa.Table,
    top: int,
    bm25_params: BM25Params,
    scratch: Folder,
) -> DataFrame:
    spark = texts_df.sparkSession
    query_terms = split_terms(block["text"].combine_chunks())
    term_counts_df = scratch.store(_count_terms(texts_df, query_terms.vocabulary))
    n_docs, total_terms, weights = _compute_corpus_stats(
        term_counts_df, len(query_terms.vocabulary)
    )
    query_indices, term_ids = distinct_pairs(query_terms.owners, query_terms.codes)
    query_indices = query_indices[weights[term_ids] > 0]
    term_ids = term_ids[weights[term_ids] > 0]
    queries = QueryBatch(
        lengths_to_offsets(np.bincount(query_indices, minlength=len(block))),
        term_ids,
        weights,
    )

    def compute_impacts(n_terms: pa.Array, counts: pa.ListArray) -> np.ndarray:
        return bm25_params.impacts(n_terms, counts, n_docs, total_terms)

    vectors_df = scratch.store(
        _with_norms(term_counts_df, weights, compute_impacts).sortWithinPartitions(
            F.desc("norm")
        )
    )
    norm_cutoff = next(
        iter(
            vectors_df.approxQuantile(
                "norm", [1 - _FIRST_PASS_FRACTION], _FIRST_PASS_FRACTION / 8
            )
        ),
        0.0,
    )
    thresholds = np.ones(len(block), np.int64)
    first_pass_df = scratch.store(
        _best(
            _search_top_k(
                vectors_df.where(F.col("norm") >= norm_cutoff),
                queries,
                top,
                thresholds,
                compute_impacts,
            ),
            top,
        )
    )
    for query_index, score in (
        first_pass_df.where(f"rank = {top}").select("query", "score").collect()
    ):
        thresholds[query_index] = score

    # Filter at scan time any vector whose norm is too small to reach any query's threshold.
    min_norm = np.min(thresholds / np.maximum(queries.norms, SCORE_TOLERANCE)) / (
        1 + SCORE_TOLERANCE
    )
    remaining_df = vectors_df.where(
        (F.col("norm") < norm_cutoff) & (F.col("norm") >= float(min_norm))
    )
    ranked_df = _best(
        _search_top_k(
            remaining_df, queries, top, thresholds, compute_impacts
        ).unionByName(first_pass_df.drop("rank")),
        top,
    )
    item_ids_df = spark.createDataFrame(
        pa.table({"query": np.arange(len(block)), "item_id": block["item_id"]})
    )
    return ranked_df.join(F.broadcast(item_ids_df), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _count_terms(texts_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``n_terms``, plus the indices (``terms``) and ``counts`` of its in-vocabulary terms."""
    broadcast_vocab = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> tuple:
        words = split_terms(texts)
        batch_codes = pc.index_in(broadcast_vocab.value, words.vocabulary)
        code_to_term_id = np.full(len(words.vocabulary), -1)
        code_to_term_id[batch_codes.drop_null().to_numpy()] = np.flatnonzero(
            batch_codes.is_valid()
        )
        term_ids = code_to_term_id[words.codes]
        pairs, counts = np.unique(
            (words.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        list_columns = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (pairs & 0xFFFFFFFF, counts)
        ]
        return words.counts, *list_columns

    output_schema = "n_terms bigint, terms array<int>, counts array<int>"
    return map_rows(texts_df, count_batch, ["text"], output_schema, ["doc_id"]).where(
        "n_terms > 0"
    )


def _compute_corpus_stats(
    term_counts_df: DataFrame, vocab_size: int
) -> tuple[int, int, np.ndarray]:
    """Return the document count, total term count and each vocabulary term's IDF weight (0 if in no document)."""
    totals_df = term_counts_df.selectExpr("count(*)", "coalesce(sum(n_terms), 0)")
    doc_freqs_df = (
        term_counts_df.selectExpr("explode(terms) AS term").groupBy("term").count()
    )
    (n_docs, total_terms), doc_freqs = run_concurrently(
        term_counts_df.sparkSession, totals_df.first, doc_freqs_df.toArrow
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[doc_freqs["term"].to_numpy()] = np.floor(
        1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs["count"].to_numpy() + 1))
    )
    return n_docs, total_terms, weights


def _with_norms(
    term_counts_df: DataFrame, weights: np.ndarray, compute_impacts: Callable
) -> DataFrame:
    broadcast_weights = term_counts_df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def compute_norm(n_terms: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        term_weights = broadcast_weights.value[terms.flatten().to_numpy()]
        return pa.array(
            vector_norms(
                _list_lengths(terms), term_weights, compute_impacts(n_terms, counts)
            )
        )

    return term_counts_df.where("size(terms) > 0").withColumn(
        "norm", compute_norm("n_terms", "terms", "counts")
    )


def _search_top_k(
    vectors_df: DataFrame,
    queries: QueryBatch,
    top: int,
    thresholds: np.ndarray,
    compute_impacts: Callable,
) -> DataFrame:
    """Return each partition's ``top`` documents per query, among those that meet the query's score threshold."""
    get_state = broadcast_lazy(vectors_df.sparkSession, lambda: (queries, thresholds))
    id_type = vectors_df.schema["doc_id"].dataType

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = TopKAccumulator(
            get_state()[0], top, get_state()[1], to_arrow_type(id_type)
        )
        for batch in batches:
            for start, end in bucket_ranges(
                batch["norm"].to_numpy(), _list_lengths(batch["terms"])
            ):
                ids, norms, n_terms, terms, counts = batch[start:end].columns
                impacts = compute_impacts(n_terms, counts)
                accumulator.offer(
                    ids,
                    norms.to_numpy(),
                    _list_lengths(terms),
                    terms.flatten().to_numpy(),
                    impacts,
                )
        yield from accumulator.best.to_batches()

    sorted_df = vectors_df.select(
        "doc_id", "norm", "n_terms", "terms", "counts"
    ).sortWithinPartitions(F.desc("norm"))
    return sorted_df.mapInArrow(
        search_partition, f"query bigint, doc_id {id_type.simpleString()}, score bigint"
    )


def _best(candidates_df: DataFrame, top: int) -> DataFrame:
    """Return each query's ``top`` rows with their ``rank``. A two-level merge limits a task's rows per query."""
    ranked_df = candidates_df.selectExpr(
        "*", f"spark_partition_id() div {_TASKS_PER_MERGE} AS branch"
    )
    for partition_keys in ("query, branch", "query"):
        rank = F.expr(
            f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, doc_id NULLS LAST)"
        )
        ranked_df = ranked_df.withColumn("rank", rank).where(f"rank <= {top}")
    return ranked_df.drop("branch")


def _list_lengths(list_array: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(list_array).to_numpy()
