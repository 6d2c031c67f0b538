"""Incremental jobs that run on each batch of sentence records or annotation tasks."""

from pyspark.sql import DataFrame

from docketry.operators.analysis import (
    DEFAULT_RULES,
    Rules,
    nest_ranges,
    with_type_and_term,
)
from docketry.operators.documents import task_spans_sql
from docketry.operators.rule_audit import (
    COMPLETE,
    compute_coverage_by_source,
    with_outcome,
)
from docketry.plans.current_table import UpsertTable
from docketry.sources.folder import Folder


def get_task_table(folder: Folder) -> UpsertTable:
    """Return the table that holds the latest revision of each annotation task."""
    return UpsertTable(folder, key="task_id", changed_at="updated_at")


def merge_task_exports(folder: Folder, tasks: DataFrame) -> None:
    """Upsert newly exported tasks into the task table. Late-arriving older revisions never overwrite newer ones."""
    flattened_df = tasks.selectExpr(
        "task_id",
        "updated_at",
        "row_id",
        "file_name",
        "data.source",
        "data.data AS text",
        f"{task_spans_sql('annotations')} AS spans",
    )
    get_task_table(folder).merge(flattened_df)


def get_term_table(folder: Folder) -> UpsertTable:
    """Return the table that holds the current type and term of each sentence."""
    return UpsertTable(folder, key="sentence_id", changed_at="filed_at")


def upsert_sentence_records(
    folder: Folder, batch: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Analyse one batch and upsert it into the term table, without reprocessing existing records."""
    analysed_df = with_type_and_term(batch, rules=rules)
    get_term_table(folder).merge(
        analysed_df.selectExpr(
            "sentence_id", "filed_at", "row_id", "source", "sentence_type", "term_days"
        )
    )


def write_review_records(
    folder: Folder, texts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the records that the rules cannot fully parse, and return the rule coverage per source.

    The rules are evaluated once. Complete records are written to a separate partition, without text, for counting.
    """
    outcomes_df = with_outcome(texts, rules).selectExpr(
        "row_id",
        "sentence_id",
        "source",
        f"if(outcome = '{COMPLETE}', NULL, text) AS text",
        "mentions",
        "outcome",
    )
    with folder.publish() as version:
        flagged_df = outcomes_df.selectExpr(
            "*", f"outcome != '{COMPLETE}' AS needs_review"
        )
        (version / "outcomes").write_table(flagged_df, partition_by=["needs_review"])
    return compute_coverage_by_source((version / "outcomes").read_table())


def read_review_records(folder: Folder) -> DataFrame:
    """Read the records flagged for review in the latest version, each with its ``reason``."""
    outcomes_df = (folder.latest() / "outcomes").read_table()
    return outcomes_df.where("needs_review").selectExpr(
        "row_id", "sentence_id", "source", "text", "outcome AS reason"
    )


def publish_records(folder: Folder, records: DataFrame) -> DataFrame:
    """Write any analyzer's standard records as nested JSON, including null fields, and return the written table."""
    nested_df = nest_ranges(records)
    with folder.publish() as version:
        nested_df.write.json((version / "records").path, ignoreNullFields=False)
        (version / "records").declare_table(nested_df.schema)
    return (version / "records").read_table("json")
