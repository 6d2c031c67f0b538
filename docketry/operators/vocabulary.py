"""Static word vectors and vocabulary coverage statistics for a feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import tokens
from docketry.operators.joins import Lookup
from docketry.operators.profile import rollup_by_source
from docketry.operators.token_features import (
    explode_token_texts,
    count_token_occurrences,
)

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class WordVectors:
    """A lookup table from unique, case-sensitive ``word`` to ``vector``, with its estimated size."""

    lookup: Lookup
    dimension: int

    @classmethod
    def measure(cls, vectors: DataFrame) -> "WordVectors":
        """Estimate the table size and pad vectors to the maximum length. Null or missing elements become 0."""
        dimension_sql = "coalesce(max(size(vector)), 0)"
        size_bytes_sql = f"coalesce(sum(octet_length(word)), 0) + count(*) * (4 * {dimension_sql} + {_BYTES_PER_ROW})"
        dimension, size_bytes = vectors.selectExpr(
            dimension_sql, size_bytes_sql
        ).collect()[0]
        padded_sql = f"transform(array_repeat(0F, {dimension}), (zero, place) -> coalesce(float(get(vector, place)), zero))"
        return cls(
            Lookup(
                vectors.selectExpr("word AS token", f"{padded_sql} AS vector"),
                size_bytes,
            ),
            dimension,
        )

    def attach(self, token_rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Join on ``token`` to add ``known`` and ``vector``. Out-of-vocabulary tokens get a zero vector."""
        return self.lookup.join_to(token_rows, "token", id_columns).selectExpr(
            "* EXCEPT (vector)",
            "vector IS NOT NULL AS known",
            f"coalesce(vector, array_repeat(0F, {self.dimension})) AS vector",
        )


def compute_vector_coverage(texts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return total, distinct and out-of-vocabulary token counts per source, and the fraction of tokens with a vector."""
    counts_df = count_token_occurrences(texts, ["source"])
    joined_df = counts_df.join(
        vectors.selectExpr("word AS token", "true AS known"), "token", "left"
    )
    totals_df = joined_df.groupBy("source").agg(
        F.expr("sum(occurrences) AS tokens"),
        F.expr("sum(if(known, 0, occurrences)) AS unknown_tokens"),
        F.expr("count(*) AS distinct_tokens"),
        F.expr("count_if(known IS NULL) AS distinct_unknown_tokens"),
    )
    return totals_df.selectExpr("*", "(tokens - unknown_tokens) / tokens AS coverage")


def find_frequent_unknown_words(
    texts: DataFrame, vectors: DataFrame, min_share: float
) -> DataFrame:
    """Return the out-of-vocabulary (OOV) words that each account for at least ``min_share`` of all OOV occurrences.

    Each task shuffles only one partial count per distinct word, so exact counts are affordable.
    """
    grouped_words = texts.selectExpr(
        f"explode({tokens.words('text')}) AS word"
    ).groupBy("word")
    unknown_df = grouped_words.agg(F.expr("count(*) AS occurrences")).join(
        vectors.select("word"), "word", "anti"
    )
    threshold = unknown_df.selectExpr(
        f"{float(min_share)!r}D * sum(occurrences)"
    ).scalar()
    return unknown_df.where(F.col("occurrences") >= threshold)


def estimate_vocabulary_sizes(texts: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return the token count and the approximate distinct count of lowercased tokens, per source and overall.

    Only one HyperLogLog sketch per source and task is shuffled. At 14 bits its standard error is 0.8%.
    """
    sketches_df = (
        explode_token_texts(texts, ["source"])
        .groupBy("source")
        .agg(
            F.expr("count(*) AS tokens"),
            F.expr(f"hll_sketch_agg(xxhash64(lower(token)), {sketch_bits}) AS forms"),
        )
    )
    return rollup_by_source(
        sketches_df,
        "coalesce(sum(tokens), 0) AS tokens",
        "hll_sketch_estimate(hll_union_agg(forms)) AS vocabulary_size",
    )
