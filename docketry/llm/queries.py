"""Jobs that run each corpus operator over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.llm.main_text import extract_main_text
from docketry.llm.mixing import assign_round_robin_weights, plan_mix
from docketry.llm.near_duplicates import group_near_duplicates
from docketry.llm.packing import pack_documents
from docketry.llm.pieces import encode_pieces
from docketry.llm.quality import assess_quality, fit_line_model
from docketry.llm.ranked_search import rank_documents
from docketry.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets
from docketry.llm.similar_vectors import group_similar_vectors
from docketry.llm.spelling import group_spelling_variants, explode_words
from docketry.llm.tables import read_table
from docketry.llm.token_counts import count_tokens
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.toxicity import fit_toxicity_model, score_toxicity
from docketry.sources.folder import Folder

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"
TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a model trained without the 25% holdout set's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_CONDITION})")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "size(passages) AS n_passages",
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in shared storage and read back each one's location, length and checksum."""
    folder = Folder.scratch(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents"), folder)
    return read_token_files(folder, with_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.75 on five-word shingles) and flag the one to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its content share, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    assessed_df = assess_quality(
        docs, fit_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    return assessed_df.selectExpr(
        "* EXCEPT (boilerplate_lines)", "size(boilerplate_lines) AS n_boilerplate_lines"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those exceeding a 1,024-token context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, counts by kind, and a hash of the pattern matches."""

    def count_expr(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    def format_spans_expr(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_matches_expr = f"filter(secrets, s -> s.kind != '{RANDOM_KIND}')"
    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_expr, PATTERNS),
        f"sha2({format_spans_expr(pattern_matches_expr)}, 256) AS base_sha256",
        f"{format_spans_expr('secrets')} AS spans",
        count_expr(RANDOM_KIND),
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count at cosine similarity >= 0.95, its group, and whether it is kept."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document for a mix of 150% of the corpus, with at most two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by integer BM25 score."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word of at least five letters to the more common spelling it is a variant of, if any."""
    return group_spelling_variants(
        explode_words(read_table(spark, data_dir, "documents"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens in shared storage and list each piece with a checksum."""
    packed = pack_documents(
        read_table(spark, data_dir, "documents"), Folder.scratch(spark, "sequences")
    )
    return packed.pieces(ids_crc32="crc32(token_ids)")
