"""Streaming jobs on the feed of sentencing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.analysis import (
    DEFAULT_RULES,
    Rules,
    analyze_sentences,
    with_type_and_term,
)
from docketry.operators.corpus import explode_entity_texts
from docketry.operators.duration_search import search_durations
from docketry.operators.term_reports import daily_totals
from docketry.plans.current_table import UpsertTable
from docketry.sources.folder import Folder
from docketry.streaming.sinks import (
    add_to_totals,
    start_append_sink,
    start_foreach_batch_sink,
)
from docketry.streaming.state import use_rocksdb_state_store
from docketry.tagger.imported import ImportedTagger
from docketry.tagger.model import Tagger


def append_records(
    feed: DataFrame,
    folder: Folder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append one structured record per input row."""
    return start_append_sink(
        analyze_sentences(feed, ["row_id", "sentence_id"], rules=rules), folder, every
    )


def append_mentions(
    feed: DataFrame,
    folder: Folder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append the duration mentions found in each input row."""
    return start_append_sink(
        search_durations(feed, ["row_id"], rules=rules), folder, every
    )


def append_entities(
    feed: DataFrame,
    folder: Folder,
    tagger: Tagger | ImportedTagger,
    every: str | None = None,
) -> StreamingQuery:
    """Append the entities that a trained tagger finds in each input row."""
    return start_append_sink(
        explode_entity_texts(tagger.tag(feed.selectExpr("row_id", "text")), ["row_id"]),
        folder,
        every,
    )


def keep_daily_totals(
    feed: DataFrame,
    folder: Folder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the total days imposed per filing date and sentence type, deduplicating resent rows.

    Records and duplicates can arrive arbitrarily late, so there is no watermark and the state holds a digest of every
    record. Deduplication uses an aggregation rather than ``dropDuplicates``, because only an aggregation collapses
    large numbers of duplicates before the shuffle. A record is new if its first and last batch timestamps are equal.
    """
    terms_df = with_type_and_term(
        feed.where("filed_at IS NOT NULL"), rules=rules
    ).selectExpr(
        "unhex(sha2(to_json(struct(sentence_id, source, text)), 256)) AS digest",
        "filed_at",
        "sentence_type",
        "term_days",
    )
    grouped = terms_df.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
        *terms_df.columns
    )
    deduplicated_df = grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))

    def add_new_records(batch_df: DataFrame, batch_number: int) -> None:
        add_to_totals(
            folder,
            daily_totals(batch_df.where("is_new")),
            ["filed_date", "sentence_type"],
            batch_number,
        )

    with use_rocksdb_state_store(feed.sparkSession):
        return start_foreach_batch_sink(
            deduplicated_df, folder, every, add_new_records, "update"
        )


def get_sentence_type_table(folder: Folder) -> UpsertTable:
    """Return the upsert table of each sentence's current type, with counts per source and type."""
    return UpsertTable(
        folder,
        key="sentence_id",
        changed_at="filed_at",
        count_by=("source", "sentence_type"),
    )


def keep_current_types(
    feed: DataFrame,
    folder: Folder,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into the sentence type table. A correction updates both the old and new counts in the same commit."""
    types_df = feed.where("sentence_id IS NOT NULL").selectExpr(
        "sentence_id",
        "filed_at",
        "row_id",
        "source",
        f"{rules.sentence_type('text')} AS sentence_type",
    )
    return start_foreach_batch_sink(
        types_df,
        folder,
        every,
        lambda batch_df, _batch_number: get_sentence_type_table(folder).merge(batch_df),
    )
