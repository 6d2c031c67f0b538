"""Corpus pipeline: quality filtering, near-deduplication, secret redaction, source mixing and SentencePiece encoding.

Each stage takes the Spark session, the output of the previous stage and the data directory. All but the last return
their input columns. Empty input produces empty output, and the first stage drops null or blank texts.

No stage truncates its input, regardless of text length. Extra columns pass through the first four stages unchanged,
even if their names collide with a stage's own result columns; only ``text`` and ``n_chars`` are ever overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.mixing import assign_round_robin_weights, mix_documents
from docketry.llm.near_duplicates import drop_near_duplicates
from docketry.llm.pieces import encode_pieces
from docketry.llm.quality import drop_low_quality, fit_line_model
from docketry.llm.queries import SOURCE_WEIGHTS
from docketry.llm.secret_scan import redact_secrets
from docketry.llm.tables import read_table
from docketry.sources.folder import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate, using a line model fitted on ``labels``.

    All lines of a long text are scored, duplicate rows get the same result, and a ratio equal to the threshold passes.
    """
    return drop_low_quality(
        docs, fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster and per duplicated id. Texts with no words are all retained.

    Long texts are compared on all their shingles, and the document with the smallest id in each cluster is kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets. No rows are dropped, and texts without secrets, including nulls, are unchanged.

    Long texts are scanned in full. ``n_chars`` is set to the length of the redacted text, and added if missing.
    """
    return _add_char_count(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the source weights, preserving their ids. Texts with no words are never sampled.

    Only the text that exhausts a source's budget is truncated, whatever its length. ``n_chars`` is recomputed or added.
    """
    return _add_char_count(
        mix_documents(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, and check that it round-trips. A null text produces no pieces.

    All token ids of a long text stay in one row. Only the ``doc_id``, ``lang`` and ``source`` input columns are kept.
    """
    return encode_pieces(docs, keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_folder = Folder.scratch(spark, "corpus")
    *preprocessing_stages, (_, final_stage) = STAGES
    with Folder.temporary(spark, "corpus-stages") as staging_folder:
        for _, stage in preprocessing_stages:
            docs = staging_folder.store(stage(spark, docs, sf_dir))
        return output_folder.store(final_stage(spark, docs, sf_dir))


def _add_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
