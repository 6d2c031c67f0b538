"""Streaming jobs that process incoming annotations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.corpus import build_corpus
from docketry.operators.documents import from_tasks
from docketry.operators.profile import label_statistics
from docketry.plans.workspace import Dataset
from docketry.schemas import VALID_SPLIT_CONDITION
from docketry.sources.folder import Folder
from docketry.streaming.sinks import start_append_sink, publish_totals
from docketry.streaming.state import use_small_state_conf


def append_to_corpus(
    documents_df: DataFrame, dataset: Dataset, every: str | None = None
) -> StreamingQuery:
    """Tokenise and align incoming documents, and append them to the dataset's corpus, partitioned by split."""
    return start_append_sink(
        build_corpus(documents_df.where(VALID_SPLIT_CONDITION)),
        dataset.corpus_arrivals(),
        every,
        ["split"],
    )


def keep_label_statistics(
    tasks: DataFrame, folder: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain running per-label statistics over all tasks received. The state store holds one row per label."""
    with use_small_state_conf(tasks.sparkSession):
        return publish_totals(label_statistics(from_tasks(tasks)), folder, every)
