"""Audits of the extraction rules: coverage, differences between modes, and agreement with annotations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import durations
from docketry.functions.spans import has_label, get_labels
from docketry.labels import DURATION_LABELS, TYPE_LABELS
from docketry.operators.analysis import (
    COMPAT_RULES,
    DEFAULT_RULES,
    Rules,
    with_span_ranges,
    with_type_and_term,
)

COMPLETE = "complete"
OUTCOMES = (COMPLETE, "type_only", "term_only", "neither")


def with_outcome(texts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each text's extraction ``outcome`` (one of ``OUTCOMES``) and its number of duration ``mentions``."""
    with_phrases = texts.selectExpr(
        "*", f"{durations.mention_phrases('text', rules.compat)} AS _phrases"
    )
    flagged = with_phrases.selectExpr(
        "* EXCEPT (_phrases)",
        "coalesce(array_size(_phrases), 0) AS mentions",
        f"{rules.sentence_type('text')} IS NOT NULL AS _has_type",
        f"{durations.phrase_to_days('get(_phrases, 0)', rules.days_per_unit)} IS NOT NULL AS _has_term",
    )
    return flagged.selectExpr(
        "* EXCEPT (_has_type, _has_term)",
        f"""CASE WHEN _has_type AND _has_term THEN '{COMPLETE}'
                 WHEN _has_type THEN 'type_only'
                 WHEN _has_term THEN 'term_only'
                 ELSE 'neither' END AS outcome""",
    )


def compute_coverage_by_source(outcomes: DataFrame) -> DataFrame:
    """Compute each source's record counts by outcome and its rule coverage.

    ``several_durations`` counts complete records with multiple durations, where using the first may be wrong.
    """
    counts = outcomes.groupBy("source").agg(
        F.expr("count(*) AS records"),
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in OUTCOMES
        ),
        F.expr(
            f"count_if(outcome = '{COMPLETE}' AND mentions > 1) AS several_durations"
        ),
    )
    return counts.selectExpr("*", f"{COMPLETE} / records AS coverage")


def compare_rules(
    texts: DataFrame, old_rules: Rules = COMPAT_RULES, new_rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the records per source whose type or term changes when ``new_rules`` replace ``old_rules``."""
    extracted = texts.selectExpr(
        "source",
        f"NOT ({old_rules.sentence_type('text')} <=> {new_rules.sentence_type('text')}) AS type_changed",
        f"{old_rules.term_days('text')} AS old_days",
        f"{new_rules.term_days('text')} AS new_days",
    )
    return extracted.groupBy("source").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(type_changed) AS type_changed"),
        F.expr("count_if(old_days IS NULL AND new_days IS NOT NULL) AS term_gained"),
        F.expr("count_if(old_days IS NOT NULL AND new_days IS NULL) AS term_lost"),
        F.expr("count_if(new_days > old_days) AS term_longer"),
        F.expr("count_if(new_days < old_days) AS term_shorter"),
    )


def compute_annotation_agreement(
    documents: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count documents per annotated type and rule type, and how many have an extracted term in the annotated range."""
    type_cases = " ".join(
        f"""WHEN {has_label(get_labels("spans"), [label, DURATION_LABELS[name]])}
            THEN named_struct('type', '{name}', 'least', {name}_min_days, 'most', {name}_max_days)"""
        for name, label in TYPE_LABELS.items()
    )
    extracted = with_type_and_term(
        with_span_ranges(documents.select("text", "spans"), rules=rules), rules=rules
    )
    paired = extracted.selectExpr(
        "sentence_type", "term_days", f"CASE {type_cases} END AS annotated"
    )
    group_exprs = (
        "coalesce(annotated.type, 'none') AS annotated_type",
        "coalesce(sentence_type, 'none') AS rule_type",
    )
    return paired.groupBy(*map(F.expr, group_exprs)).agg(
        F.expr("count(*) AS documents"),
        F.expr("count(term_days, annotated.least) AS comparable"),
        F.expr(
            "count_if(term_days BETWEEN annotated.least AND annotated.most) AS term_in_range"
        ),
    )
