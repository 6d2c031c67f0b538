"""Queries for token features, word vectors and vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import token_features as features
from docketry.operators import vocabulary
from docketry.sources.tables import read_spread, read_table


def token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the form, prefix, suffix, shape and neighbours of every token in the dataset."""
    return features.extract_token_features(
        read_spread(spark, data_dir, "dataset_docs"), ["doc_id"]
    )


def hash_token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature value's hash bucket in the tagger's fixed-size tables, and how many values share it."""
    return features.compute_bucket_usage(read_spread(spark, data_dir, "dataset_docs"))


def attach_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the dataset with the first element and L2 norm of its word vector."""
    vectors = vocabulary.WordVectors.measure(
        read_table(spark, data_dir, "word_vectors")
    )
    tokens_df = features.explode_token_texts(
        read_spread(spark, data_dir, "dataset_docs"), ["doc_id"]
    )
    return vectors.attach(tokens_df, ["doc_id", "token_index"]).selectExpr(
        "doc_id",
        "token_index",
        "token",
        "known",
        "coalesce(double(get(vector, 0)), 0D) AS first_value",
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * double(value))) AS vector_norm",
    )


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of feed tokens that have a word vector, per court."""
    feed_df = read_spread(spark, data_dir, "sentence_texts")
    return vocabulary.compute_vector_coverage(
        feed_df, read_table(spark, data_dir, "word_vectors")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct token forms per court and overall, to size the feature tables."""
    return vocabulary.estimate_vocabulary_sizes(
        read_spread(spark, data_dir, "sentence_texts")
    )


def approx_frequent_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary words that each account for at least 0.4% of the feed's unknown words."""
    feed_df = read_spread(spark, data_dir, "sentence_texts")
    return vocabulary.find_frequent_unknown_words(
        feed_df, read_table(spark, data_dir, "word_vectors"), min_share=0.004
    )
