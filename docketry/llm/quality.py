"""Document quality filtering based on two fixed rules and the share of text that a line classifier labels content."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import (
    find_group_starts,
    map_rows,
    lengths_to_offsets,
    broadcast_lazy,
    split_batches,
    text_of,
)
from docketry.llm.examples import sample_labelled_documents
from docketry.llm.line_crf import LineModel, Observations
from docketry.llm.line_features import PRIOR_WEIGHTS, WORD_BUCKETS, Lines
from docketry.llm.words import hash_strings
from docketry.operators.joins import TABLE_BYTES_EXPR, Lookup
from docketry.sources.folder import Folder

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
UNTRAINED_MODEL = LineModel(tuple(PRIOR_WEIGHTS.values()), ((0.0, -1.0), (-1.0, 0.0)))

_QUALITY_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
              base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""
_SAMPLED_LINES_SCHEMA = """doc bigint, good boolean, line bigint, content bigint, chars double, repeats boolean,
                    features array<double>, buckets array<int>"""
_RUN_LINES = 16


def assess_quality(
    docs: DataFrame,
    model: LineModel = UNTRAINED_MODEL,
    *,
    min_content_share: float | None = None,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns with its quality metrics, a ``kept`` flag and its boilerplate line numbers.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in 5-grams that occur at least twice). ``base_failed`` flags texts with fewer than ten
    words or more than 20% repeated words. Any other text is kept if its ``content_share``, measured in word characters,
    is at least ``min_content_share``, which defaults to the model's threshold. ``boilerplate_lines`` are zero-based;
    blank lines are not labelled, and ties are resolved as content.

    Null and blank texts have zero counts and a share of 0, and are not kept. Long texts are not truncated. Rows are
    assessed independently, duplicates included, and empty input gives empty output. An output column replaces a
    ``keep`` column of the same name. No shuffle is required.
    """
    get_model = broadcast_lazy(docs.sparkSession, lambda: model)
    threshold = (
        model.min_content_share if min_content_share is None else min_content_share
    )

    def assess(texts: pa.Array) -> tuple:
        lines, line_model = Lines.of(texts), get_model()
        counts = lines.counts
        emissions = line_model.emissions(
            Observations(lines.features, lines.sizes, lines.buckets)
        ).tolist()
        doc_offsets = lengths_to_offsets(
            np.bincount(lines.owners, minlength=len(texts))
        ).tolist()
        labels = chain.from_iterable(
            line_model.viterbi(emissions[start:end])
            for start, end in pairwise(doc_offsets)
        )
        is_boilerplate = np.fromiter(labels, bool, len(emissions))
        content_share = np.bincount(
            lines.owners, lines.chars * ~is_boilerplate, len(texts)
        ) / np.maximum(counts["word_chars"], 1)
        offsets = lengths_to_offsets(
            np.bincount(lines.owners[is_boilerplate], minlength=len(texts))
        )
        boilerplate_lines = pa.ListArray.from_arrays(
            offsets, lines.numbers[is_boilerplate]
        )
        base_failed = _fails_base_rules(lines)
        return (
            *counts.values(),
            base_failed,
            ~base_failed & (content_share >= threshold),
            content_share,
            boilerplate_lines,
        )

    return map_rows(docs, assess, [text_of(text_column)], _QUALITY_SCHEMA, keep)


def drop_low_quality(
    docs: DataFrame,
    model: LineModel = UNTRAINED_MODEL,
    min_content_share: float | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns unchanged."""
    nested_df = docs.selectExpr("struct(*) AS document", "text")
    assessed_df = assess_quality(
        nested_df, model, min_content_share=min_content_share, keep=["document"]
    )
    return assessed_df.where("kept").select("document.*")


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5_000,
    max_lines: int = 30_000,
    min_doc_freq: int = 3,
) -> LineModel:
    """Fit the line classifier on up to ``max_lines`` lines from up to ``max_documents`` documents with a ``quality``.

    Labels are per document, so they serve as weak line labels: boilerplate for a bad document (0) and content for a
    good one (1). Regardless of that label, a line is boilerplate if it is repeated within its document or appears in at
    least ``min_doc_freq`` documents made up mostly of unique lines; copies of a text do not count towards that. This
    lets the model learn corpus-specific boilerplate.

    The model is trained on runs of consecutive lines in their original order. Its content share threshold is then tuned
    to best separate good documents from bad ones. Documents that fail the base rules are excluded from training.
    Returns ``UNTRAINED_MODEL`` unless both labels occur in the remaining documents.
    """
    with Folder.temporary(docs.sparkSession, "lines") as scratch:
        sample_df = scratch.store(
            sample_labelled_documents(docs, labels, "quality", max_documents)
            .drop("doc_id")
            .distinct()
        )
        lines_df = _with_line_labels(
            scratch.store(
                sample_df.mapInArrow(_extract_line_features, _SAMPLED_LINES_SCHEMA)
            ),
            min_doc_freq,
            scratch,
        )
        runs_df = lines_df.selectExpr(
            "*", f"xxhash64(doc, good, line DIV {_RUN_LINES}) AS run"
        )
        table = (
            runs_df.orderBy("run", "line").limit(max_lines).toArrow().combine_chunks()
        )
        if len(pc.unique(table["good"])) < 2:
            return UNTRAINED_MODEL
        features, buckets = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "buckets")
        )
        sizes = pc.list_value_length(table["buckets"]).to_numpy()
        observations = Observations(features.reshape(len(table), -1), sizes, buckets)
        run_lengths = np.diff(find_group_starts(table, ["run"]), append=len(table))
        model = UNTRAINED_MODEL.fitted(
            observations, table["boilerplate"].to_numpy(), run_lengths, WORD_BUCKETS
        )
        return replace(
            model,
            min_content_share=_tune_min_content_share(
                assess_quality(sample_df, model, keep=["label"])
            ),
        )


def _extract_line_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        lines = Lines.of(batch["text"])
        features = pa.FixedSizeListArray.from_arrays(
            lines.features.ravel(), len(PRIOR_WEIGHTS)
        )
        columns = {
            "doc": hash_strings(batch["text"]).view(np.int64)[lines.owners],
            "good": batch["label"].take(lines.owners),
            "line": lines.numbers,
            "content": hash_strings(lines.contents).view(np.int64),
            "chars": lines.chars.astype(np.float64),
            "repeats": lines.feature("repeated_line") > 0,
            "features": features.cast(pa.list_(pa.float64())),
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets(lines.sizes), lines.buckets
            ),
        }
        yield pa.record_batch(columns).filter(~_fails_base_rules(lines)[lines.owners])


def _with_line_labels(
    lines_df: DataFrame, min_doc_freq: int, scratch: Folder
) -> DataFrame:
    def flag_shared_lines(
        df: DataFrame, reference_df: DataFrame, min_count: int
    ) -> DataFrame:
        shared_df = (
            reference_df.groupBy("content")
            .count()
            .where(f"count >= {min_count}")
            .selectExpr("content", "true AS is_shared")
        )
        return Lookup(*scratch.store_measuring(shared_df, TABLE_BYTES_EXPR)).join_to(
            df, "content", ["doc"]
        )

    doc_lines_df = lines_df.where("NOT repeats").select("doc", "content", "chars")
    is_original = F.expr(
        "2 * sum(if(is_shared, chars, 0)) <= sum(chars) AS is_original"
    )
    original_docs_df = (
        flag_shared_lines(doc_lines_df, doc_lines_df, 2)
        .groupBy("doc")
        .agg(is_original)
        .where("is_original")
    )
    flagged_df = flag_shared_lines(
        lines_df, doc_lines_df.join(original_docs_df, "doc"), min_doc_freq
    )
    return flagged_df.selectExpr(
        "*", "NOT good OR repeats OR is_shared IS TRUE AS boilerplate"
    )


def _tune_min_content_share(assessed_df: DataFrame) -> float:
    """Return the threshold, in steps of 0.01, with the fewest misclassifications. Ties go to the one closest to 0.5."""
    eligible_df = assessed_df.where("NOT base_failed")
    histogram = (
        eligible_df.groupBy(F.expr("floor(100 * content_share)"), "label")
        .count()
        .collect()
    )

    def count_errors(threshold: int) -> int:
        return sum(
            count
            for percent, is_good, count in histogram
            if is_good != (percent >= threshold)
        )

    return (
        min(
            range(1, 100),
            key=lambda threshold: (count_errors(threshold), abs(threshold - 50)),
        )
        / 100
    )


def _fails_base_rules(lines: Lines) -> np.ndarray:
    n_words = lines.counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * lines.counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
