"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import identifier
from docketry.llm.batches import text_of

MAX_EXAMPLES = 2_000_000


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by hash, returning ``doc_id``, ``text`` and a boolean ``label``.

    Labels other than 0 and 1, labels for unknown documents, and documents with conflicting labels are dropped.
    Only the sampled IDs and their labels are broadcast, so no text is shuffled.
    """
    if not 0 < limit <= MAX_EXAMPLES:
        raise ValueError(
            f"A sample holds between 1 and {MAX_EXAMPLES} documents, not {limit}."
        )
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", f"{text_of('text')} AS text"
    )
    valid_labels_df = labels_df.selectExpr(
        "doc_id", f"try_cast({identifier(label_column)} AS int) AS mark"
    ).where("mark IN (0, 1)")
    consistent_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
        .where("low = high")
    )
    matched_df = consistent_df.join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Each task would emit its own top-k rows, so first filter out hash values far too high to be sampled.
    sample_key = F.expr(f"xxhash64(doc_id) / {2**64}D + 0.5")
    fraction = (2 * limit + 100) / max(matched_df.count(), 1)
    sampled_df = (
        matched_df.where(sample_key <= fraction)
        .selectExpr("doc_id", "low = 1 AS label")
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    return texts_df.join(F.broadcast(sampled_df), "doc_id")
