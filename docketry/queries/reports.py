"""Sentence length reports and audits of the extraction rules."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import rule_audit, term_reports
from docketry.operators.analysis import with_type_and_term
from docketry.operators.revisions import get_latest_per_key
from docketry.plans.deliveries import write_review_records
from docketry.sources.folder import Folder
from docketry.sources.tables import read_spread

_COURT_AND_TYPE_COLUMNS = ("source", "sentence_type")


def _load_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_type_and_term(read_spread(spark, data_dir, "sentence_texts"))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min, max, mean and exact median of sentence lengths per court and type."""
    return term_reports.compute_term_statistics(
        _load_terms(spark, data_dir), _COURT_AND_TYPE_COLUMNS
    )


def approx_term_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sentence length per court and type."""
    classified_df = _load_terms(spark, data_dir).where("sentence_type IS NOT NULL")
    return term_reports.compute_approx_quantiles(classified_df, _COURT_AND_TYPE_COLUMNS)


def monthly_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentence count and median length per month and type, using each sentence's latest version."""
    versions_df = (
        _load_terms(spark, data_dir)
        .where("sentence_id IS NOT NULL AND filed_at IS NOT NULL")
        .selectExpr("sentence_id", "filed_at", "row_id", "sentence_type", "term_days")
    )
    return term_reports.compute_monthly_trends(
        get_latest_per_key(versions_df, "sentence_id", ["filed_at", "row_id"])
    )


def top_duration_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent duration phrases per sentence type, with their parsed length in days."""
    return term_reports.get_top_phrases(
        read_spread(spark, data_dir, "sentence_texts"), limit=25
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the rules fully parse per court, and store the rest for review."""
    return write_review_records(
        Folder.scratch(spark, "review"), read_spread(spark, data_dir, "sentence_texts")
    )


def compare_rule_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that differ between the default and legacy rules, per court."""
    return rule_audit.compare_rules(read_spread(spark, data_dir, "sentence_texts"))


def rules_against_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the rule-based type and term agree with the manual annotations of the same texts."""
    return rule_audit.compute_annotation_agreement(
        read_spread(spark, data_dir, "dataset_docs")
    )
