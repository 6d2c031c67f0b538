"""Map each built-in job with an exact result to an independent reference: a SQL query or a brute-force function."""

from docketry.queries import (
    corpus,
    datasets,
    datasets_sql,
    deliveries,
    deliveries_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    reports,
    rules,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.brute_force import annotation_results, feed_results

SQL_REFERENCES = {
    exports.task_lines_roundtrip: exports_sql.TASK_EXPORT_SPANS,
    datasets.span_count_summary: datasets_sql.SPAN_COUNT_SUMMARY,
    datasets.label_statistics: datasets_sql.LABEL_STATISTICS,
    datasets.split_profile: datasets_sql.LABEL_STATISTICS_BY_SPLIT_AND_SOURCE,
    datasets.split_source_counts: datasets_sql.SPLIT_SOURCE_COUNTS,
    datasets.split_label_counts: datasets_sql.SPLIT_LABEL_COUNTS,
    datasets.split_roundtrip: datasets_sql.SPLIT_SPANS,
    datasets.filter_labels: datasets_sql.CORE_SPANS,
    datasets.label_presence: datasets_sql.LABEL_PRESENCE,
    datasets.holdout_complement: datasets_sql.HOLDOUT_DOCUMENTS,
    deliveries.merge_task_exports: deliveries_sql.LATEST_TASKS,
    features.attach_word_vectors: features_sql.TOKEN_VECTORS,
    features.vector_coverage: features_sql.VECTOR_COVERAGE,
    scoring.match_entities: scoring_sql.ENTITY_OUTCOMES,
    scoring.entity_scores: scoring_sql.CHECKPOINT_SCORES,
    scoring.entity_scores_by_label: scoring_sql.SCORES_BY_LABEL,
    scoring.results_roundtrip: scoring_sql.SCORES_BY_LABEL,
    scoring.entity_scores_by_source: scoring_sql.SCORES_BY_SOURCE,
    scoring.entity_error_kinds: scoring_sql.ERROR_KINDS,
    scoring.label_confusion: scoring_sql.LABEL_CONFUSION,
    scoring.compare_checkpoints: scoring_sql.CHECKPOINT_CHANGES,
    scoring.select_best_model: scoring_sql.BEST_CHECKPOINTS,
    scoring.annotator_agreement: scoring_sql.ANNOTATOR_AGREEMENT,
    streams.stream_label_statistics: streams_sql.TASK_LABEL_STATISTICS,
}


def _pair_jobs_by_name(reference_module, *job_modules):
    """Pair each job with the brute-force function of the same name."""
    jobs = (
        job for module in job_modules for job in vars(module).values() if callable(job)
    )
    return {
        job: getattr(reference_module, job.__name__)
        for job in jobs
        if job.__module__.startswith("docketry.queries")
        and hasattr(reference_module, job.__name__)
    }


BRUTE_FORCE_REFERENCES = {
    **_pair_jobs_by_name(feed_results, rules, reports, deliveries, streams),
    **_pair_jobs_by_name(annotation_results, exports, datasets, corpus, features),
    streams.stream_analyze_sentences: feed_results.analyze_sentences,
    streams.stream_prepare_corpus: annotation_results.prepare_corpus,
}
