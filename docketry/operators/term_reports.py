"""Reports on sentence lengths, over rows that have ``sentence_type`` and ``term_days``.

Exact medians are computed from a histogram of ``term_days``. Terms have low cardinality, so each group holds only
its distinct terms, regardless of how many rows a court has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import durations
from docketry.operators.analysis import DEFAULT_RULES, Rules


def compute_term_statistics(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's record count and the count, sum, min, max, mean and exact median of its terms."""
    histogram = terms.groupBy(*by, "term_days").agg(F.expr("count(*) AS records"))
    totals = histogram.groupBy(*by).agg(
        F.expr("sum(records) AS records"),
        F.expr("sum(if(term_days IS NULL, 0, records)) AS records_with_term"),
        F.expr("sum(term_days * records) AS total_days"),
        F.expr("min(term_days) AS min_days"),
        F.expr("max(term_days) AS max_days"),
        F.expr("percentile(term_days, 0.5, records) AS median_days"),
    )
    return totals.selectExpr(
        "* EXCEPT (median_days)",
        "try_divide(total_days, records_with_term) AS mean_days",
        "median_days",
    )


def compute_approx_quantiles(
    terms: DataFrame, by: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Compute each group's term count and approximate 50th, 90th and 99th percentiles.

    The relative rank error is at most 1/``accuracy``. Groups with no terms are omitted.
    """
    quantiles = terms.groupBy(*by).agg(
        F.expr("count(term_days) AS records"),
        F.expr(
            f"percentile_approx(term_days, array(0.5, 0.9, 0.99), {accuracy}) AS days"
        ),
    )
    return quantiles.where("records > 0").selectExpr(
        *by,
        "records",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )


def compute_monthly_trends(terms: DataFrame) -> DataFrame:
    """Compute the sentence count, median term and its month-over-month change per ``filed_at`` month and type."""
    with_month = terms.selectExpr(
        "trunc(date(filed_at), 'month') AS month_start", "sentence_type", "term_days"
    )
    monthly_stats = compute_term_statistics(
        with_month.where("sentence_type IS NOT NULL"), ["month_start", "sentence_type"]
    )
    month_window = "OVER (PARTITION BY sentence_type ORDER BY month_start)"
    return monthly_stats.selectExpr(
        "month_start",
        "sentence_type",
        "records AS sentences",
        "median_days",
        f"""if(lag(month_start) {month_window} = add_months(month_start, -1),
               median_days - lag(median_days) {month_window}, NULL) AS median_change""",
    )


def daily_totals(terms: DataFrame) -> DataFrame:
    """Count records, records with a term, and total days imposed per ``filed_at`` date and sentence type."""
    return terms.groupBy(F.expr("date(filed_at) AS filed_date"), "sentence_type").agg(
        F.expr("count(*) AS records"),
        F.expr("count(term_days) AS records_with_term"),
        F.expr("coalesce(sum(term_days), 0) AS total_days"),
    )


def get_top_phrases(
    texts: DataFrame, limit: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``limit`` duration phrases mentioned in the most texts per sentence type, with their parsed days."""
    mentions = texts.selectExpr(
        "text", f"{rules.sentence_type('text')} AS sentence_type"
    ).selectExpr(
        "sentence_type",
        f"explode({durations.mention_phrases('text', rules.compat)}) AS phrase",
    )
    typed_mentions = mentions.where("sentence_type IS NOT NULL")
    phrase_counts = typed_mentions.groupBy("sentence_type", "phrase").agg(
        F.expr("count(*) AS records")
    )
    # Spark pushes the row_number limit below the shuffle, so no single task receives all of a type's phrases.
    ranked = phrase_counts.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY sentence_type ORDER BY records DESC, phrase) AS phrase_rank",
    )
    days_expr = durations.phrase_to_days("phrase", rules.days_per_unit)
    return ranked.where(f"phrase_rank <= {limit}").selectExpr(
        "sentence_type", "phrase_rank", "phrase", f"{days_expr} AS days", "records"
    )
