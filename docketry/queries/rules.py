"""Queries for rule-based parsing of the sentence feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import durations
from docketry.functions.number_words import words_to_digits
from docketry.operators import analysis
from docketry.operators import duration_search as search
from docketry.operators.duration_search import COUNT_COLUMNS
from docketry.sources.tables import read_spread

_ID_COLUMNS = ("row_id", "sentence_id")
RANGE_COLUMNS = (
    "confinement_min_days",
    "confinement_max_days",
    "probation_min_days",
    "probation_max_days",
)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "sentence_texts")


def analyze_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each text in the feed into a structured record of confinement, probation or suspension days."""
    return analysis.analyze_sentences(_read_feed(spark, data_dir), _ID_COLUMNS)


def analyze_sentences_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed with the legacy rules, for backward compatibility with earlier results."""
    return analysis.analyze_sentences(
        _read_feed(spark, data_dir), _ID_COLUMNS, rules=analysis.COMPAT_RULES
    )


def sentence_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each parsed record as JSON with nested day ranges, for downstream systems."""
    records_df = analysis.nest_ranges(
        analyze_sentences(spark, data_dir)
    ).withColumnRenamed("sentence_id", "id")
    json_expr = "to_json(struct(* EXCEPT (row_id)), map('ignoreNullFields', 'false'))"
    return records_df.selectExpr("row_id", f"{json_expr} AS record")


def classify_sentence_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's sentence type, the keyword that determined it, and the number of types mentioned."""
    return analysis.classify(_read_feed(spark, data_dir)).selectExpr(
        "row_id", "keyword", "sentence_type", "types_found"
    )


def normalize_number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the English number words in each text to digits."""
    return _read_feed(spark, data_dir).selectExpr(
        "row_id", f"{words_to_digits('text')} AS converted_text"
    )


def duration_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct durations in each text, with their unit counts, total days and surrounding words."""
    mentions_df = search.search_durations(_read_feed(spark, data_dir), ["row_id"])
    return mentions_df.selectExpr(
        "row_id",
        "mention_index",
        "phrase",
        *COUNT_COLUMNS,
        "days",
        "pre_text",
        "post_text",
    )


def duration_search_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct durations with the legacy rules, preserving their known parsing errors."""
    mentions_df = search.search_phrases(
        _read_feed(spark, data_dir), ["row_id"], rules=analysis.COMPAT_RULES
    )
    return mentions_df.selectExpr("row_id", "mention_index", "phrase", "days")


def extract_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every chain of years, months, weeks, days and hours, with the count of each unit."""
    chains_df = search.find_chains(_read_feed(spark, data_dir), ["row_id"])
    return chains_df.selectExpr("row_id", "chain_index", "phrase", *COUNT_COLUMNS)


def extract_shorthand_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract court shorthand such as 11/29, excluding monetary amounts and parts of dates."""
    terms_df = search.find_shorthands(_read_feed(spark, data_dir), ["row_id"])
    return terms_df.selectExpr(
        "row_id", "term_index", "phrase", "n_months", "n_days", "days"
    )


def duration_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words immediately before and after each duration, which indicate what it refers to."""
    matches_df = search.find_durations(_read_feed(spark, data_dir), ["row_id"])
    return matches_df.selectExpr(
        "row_id", "find_index", "phrase", "pre_text", "post_text"
    )


def primary_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrase that determines each text's term, and its days, to trace a record back to its source text."""
    first_phrase_df = _read_feed(spark, data_dir).selectExpr(
        "row_id", f"{durations.extract_first_phrase('text')} AS phrase"
    )
    return search.with_unit_counts(first_phrase_df).selectExpr(
        "row_id", "nullif(phrase, '') AS phrase", "days"
    )


def distinct_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct duration phrases in each text, to detect duplicated clauses."""
    phrases_df = _read_feed(spark, data_dir).selectExpr(
        "row_id", f"coalesce({durations.extract_phrases('text')}, array()) AS phrases"
    )
    return phrases_df.selectExpr(
        "row_id", "size(phrases) AS finds", "size(array_distinct(phrases)) AS mentions"
    )


def duration_to_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of unit counts in the feed, with its total days and number of mentions."""
    mentions_df = _read_feed(spark, data_dir).selectExpr(
        f"explode({durations.mention_phrases('text')}) AS phrase"
    )
    phrases_df = search.with_unit_counts(
        mentions_df.groupBy("phrase").agg(F.expr("count(*) AS mentions"))
    )
    return phrases_df.groupBy(*COUNT_COLUMNS, "days").agg(
        F.expr("sum(mentions) AS mentions")
    )


def sentence_records_from_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum confinement and probation days for each annotated document."""
    return analysis.with_span_ranges(
        read_spread(spark, data_dir, "dataset_docs")
    ).selectExpr("doc_id", *RANGE_COLUMNS)
