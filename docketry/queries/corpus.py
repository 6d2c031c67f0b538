"""Queries for tokenisation, span alignment and corpus preparation."""

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.spans import slice_text
from docketry.operators import corpus
from docketry.operators.documents import from_offset_rows, from_tasks
from docketry.plans import datasets
from docketry.plans.workspace import Dataset, Workspace
from docketry.schemas import VALID_SPLIT_CONDITION
from docketry.sources.tables import read_spread, read_table


def prepare_existing_dataset(workspace: Workspace, data_dir: str) -> Dataset:
    """Build and store a corpus from the pre-split ``dataset_docs`` table."""
    dataset = workspace.dataset("existing")
    datasets.prepare_corpus(
        dataset, read_spread(workspace.folder.spark, data_dir, "dataset_docs")
    )
    return dataset


def corpus_entities(dataset: Dataset) -> DataFrame:
    """Return one row per entity in a stored corpus; documents without entities keep one row."""
    corpus_df = dataset.corpus().selectExpr(
        "doc_id", "split", "size(tokens.start) AS token_count", "entities"
    )
    entities_df = corpus.explode_entities(
        corpus_df, ["doc_id", "split", "token_count"], keep_empty=True
    )
    return entities_df.selectExpr(
        "doc_id", "entity_index", "* EXCEPT (doc_id, entity_index)"
    )


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both splits as tokenised documents with non-overlapping entities, and read the entities back."""
    return corpus_entities(prepare_existing_dataset(Workspace.scratch(spark), data_dir))


def prepare_offset_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the legacy single-span annotations as a corpus, and return each document with its entity, if any."""
    dataset = Workspace.scratch(spark).dataset("offsets")
    datasets.prepare_corpus(
        dataset, read_spread(spark, data_dir, "offset_rows"), from_offset_rows
    )
    corpus_df = dataset.corpus().selectExpr(
        "row_id", "text", "size(tokens.start) AS token_count", "entities"
    )
    return corpus.explode_entities(
        corpus_df, ["row_id", "token_count", "text"], keep_empty=True
    ).selectExpr(
        "* EXCEPT (text, entity_index, label)",
        f"{slice_text('text', 'span_start', 'span_end')} AS entity_text",
        "label",
    )


def corpus_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus, and compute each split's size using only the stored files."""
    return corpus.compute_corpus_sizes(
        prepare_existing_dataset(Workspace.scratch(spark), data_dir).corpus()
    )


def trainable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents are trainable, and why documents or spans are dropped during corpus preparation."""
    return corpus.count_dropped_spans(read_spread(spark, data_dir, "dataset_docs"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the sentence feed with its character offsets."""
    return corpus.explode_tokens(
        read_spread(spark, data_dir, "sentence_texts"), ["row_id"]
    )


def align_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every valid annotated span to the boundaries of the tokens it overlaps."""
    return corpus.explode_aligned_spans(
        read_spread(spark, data_dir, "dataset_docs"), ["doc_id"]
    )


def resolve_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate and overlapping spans are kept for each task, preferring the longest."""
    return corpus.explode_overlap_decisions(
        from_tasks(read_spread(spark, data_dir, "annotation_tasks")), ["row_id"]
    )


def entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagger's training targets: one BIO tag per corpus token."""
    return corpus.explode_tags(
        corpus.build_corpus(
            read_spread(spark, data_dir, "dataset_docs").where(VALID_SPLIT_CONDITION)
        )
    )


def decode_entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode external taggers' raw tags into labelled spans, repairing invalid tag sequences."""
    predictions_df = (
        read_table(spark, data_dir, "predicted_tags")
        .where("tags IS NOT NULL")
        .distinct()
    )
    texts_df = read_table(spark, data_dir, "dataset_docs").selectExpr("doc_id", "text")
    decoded_df = corpus.with_decoded_entities(predictions_df.join(texts_df, "doc_id"))
    return corpus.explode_entity_texts(decoded_df, ["experiment", "doc_id"]).distinct()
