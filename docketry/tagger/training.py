"""Distributed training by iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).

The corpus is hash-partitioned into shards once, by document ID. Each shard then trains its own copy of the model, and
``mixing`` averages the copies. A task trains many shards sequentially and emits a single partial sum, so shuffle size
scales with the cluster rather than the corpus. Feature hashing bounds the model size at about 100,000 rows by two tags
per label. A failed task is simply retried on the same shards.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.tags import encode_tag_numbers, tag_names
from docketry.operators.shipping import shipped
from docketry.operators.vocabulary import WordVectors
from docketry.session import cached, run_concurrently
from docketry.tagger import linear, mixing
from docketry.tagger.encoding import Encoder
from docketry.tagger.lexicon import Lexicon
from docketry.tagger.model import DEFAULT_SETTINGS, Tagger, TaggerSettings
from docketry.tagger.steps import StepPlan, iter_step_schedule

MAX_SHARDS_PER_TASK = 1000

_TASKS_PER_CORE = 2
_RATE_DECAY_PER_PASS = 0.6


@dataclass(frozen=True)
class Examples:
    """An encoded, tagged and cached corpus, sharded across ``tasks`` partitions and reusable across training runs."""

    rows: DataFrame
    shard_documents: int
    tasks: int
    labels: tuple[str, ...]
    encoder: Encoder

    def where(self, condition: str) -> "Examples":
        """Filter the examples by a SQL condition, preserving their shard assignment."""
        return replace(self, rows=self.rows.where(condition))

    def step_plan(self, steps_per_pass: int) -> StepPlan:
        """Return a plan that splits a pass over these examples into at most ``steps_per_pass`` steps."""
        size_counts_df = (
            self.rows.groupBy("shard")
            .agg(F.expr("count(*) AS documents"))
            .groupBy("documents")
            .count()
        )
        return StepPlan.of(dict(size_counts_df.collect()), steps_per_pass)


def _get_corpus_size_and_labels(corpus: DataFrame) -> tuple[int, tuple[str, ...]]:
    """Return the document count and sorted labels. A null label is appended to each document to count the total."""
    labels_df = corpus.selectExpr(
        "explode(array_append(array_distinct(entities.label), string(NULL))) AS label"
    )
    doc_counts = dict(labels_df.groupBy("label").count().collect())
    return doc_counts.pop(None, 0), tuple(sorted(doc_counts))


@contextmanager
def examples_of(
    corpus: DataFrame,
    vectors: DataFrame | None,
    shard_documents: int = DEFAULT_SETTINGS.shard_documents,
    scored: str = "true",
) -> Iterator[Examples]:
    """Prepare a corpus for training, with an optional embedding table of ``word`` and ``vector`` columns.

    Only documents matching the SQL condition ``scored`` keep their ``tokens`` and ``entities``. Training does not need
    these columns, and they would take up most of the cache.
    """
    spark = corpus.sparkSession
    (num_docs, labels), encoder = run_concurrently(
        spark,
        lambda: _get_corpus_size_and_labels(corpus),
        lambda: Encoder.using(
            None if vectors is None else WordVectors.measure(vectors)
        ),
    )
    num_shards = max(1, math.ceil(num_docs / shard_documents))
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        num_shards,
        max(_TASKS_PER_CORE * num_cores, math.ceil(num_shards / MAX_SHARDS_PER_TASK)),
    )
    sharded_df = corpus.drop("text").withColumn(
        "shard", F.expr(f"pmod(hash(doc_id), {num_shards})")
    )
    partitioned_df = sharded_df.repartitionById(
        num_tasks, "shard"
    ).sortWithinPartitions("shard", F.xxhash64("doc_id"), "doc_id")
    tagged_df = encoder.encode(partitioned_df).selectExpr(
        "*", f"{encode_tag_numbers('tokens', 'entities', labels)} AS tags"
    )
    scoring_columns = {
        name: F.expr(f"if({scored}, {name}, NULL)") for name in ("tokens", "entities")
    }
    with cached(tagged_df.withColumns(scoring_columns)) as cached_df:
        yield Examples(cached_df, shard_documents, num_tasks, labels, encoder)


def init_tagger(
    examples: Examples, settings: TaggerSettings = DEFAULT_SETTINGS
) -> Tagger:
    """Create an untrained tagger for the given examples."""
    settings = replace(settings, shard_documents=examples.shard_documents)
    return Tagger(
        settings,
        examples.labels,
        examples.encoder if settings.use_vectors else Encoder.using(None),
    )


def take_steps(
    tagger: Tagger, examples: Examples, steps: range, steps_per_pass: int
) -> Tagger:
    """Train for the given steps in a single job, average the parameters once at the end, and return the new tagger.

    Steps are numbered from 0 across passes. In each step, every shard trains on its next mini-batch of documents.
    """
    layout = tagger.layout
    settings = tagger.settings
    load_lexicon = tagger.encoder.lexicon
    tag_id_map = np.array(
        [layout.tags.index(name) for name in tag_names(examples.labels)]
    )
    with shipped(examples.rows.sparkSession, tagger.weights) as load_weights:

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights_table = load_weights()
            lexicon = load_lexicon()
            initial_weights = linear.Weights(layout, weights_table)
            weights = linear.Weights(layout, weights_table)
            accumulator = mixing.ModelAccumulator(layout.rows, len(layout.tags))
            for shard in _shards(batches):
                for pass_index, indices, doc_steps in iter_step_schedule(
                    len(shard), steps, steps_per_pass, settings.seed
                ):
                    learning_rate = (
                        settings.learning_rate * _RATE_DECAY_PER_PASS**pass_index
                    )
                    rng = np.random.default_rng(
                        [settings.seed, pass_index, steps.start]
                    )
                    _train_on_documents(
                        weights,
                        shard.take(indices),
                        doc_steps,
                        tag_id_map,
                        lexicon,
                        learning_rate,
                        rng,
                    )
                accumulator.add(*weights.changes())
                weights.return_to(initial_weights)
            yield accumulator.as_batch()

        sums_df = examples.rows.select("shard", "encoded", "tags").mapInArrow(
            train_partition, mixing.SUMS_SCHEMA
        )
        updates = mixing.average(sums_df, examples.tasks, len(layout.tags)).toArrow()
    passes = math.ceil(steps.stop / steps_per_pass)
    return replace(
        tagger,
        weights=linear.upsert_weights(tagger.weights, updates),
        settings=replace(settings, passes=passes),
    )


def iter_training_passes(
    examples: Examples, settings: TaggerSettings = DEFAULT_SETTINGS
) -> Iterator[Tagger]:
    """Train indefinitely, yielding the tagger after each pass over the examples."""
    tagger = init_tagger(examples, settings)
    for pass_index in count():
        tagger = take_steps(
            tagger, examples, range(pass_index, pass_index + 1), steps_per_pass=1
        )
        yield tagger


def fit(examples: Examples, settings: TaggerSettings = DEFAULT_SETTINGS) -> Tagger:
    """Train a tagger for ``settings.passes`` passes."""
    return next(
        islice(iter_training_passes(examples, settings), settings.passes - 1, None)
    )


def _find_run_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, stop) indices of each run of equal values. Values must be non-negative."""
    return pairwise(np.flatnonzero(np.diff(values, prepend=-1, append=-1)).tolist())


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a task's batches into one table per shard, so that Arrow batch boundaries do not affect training."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in _find_run_ranges(batch["shard"].to_numpy())
    )
    return (
        pa.Table.from_batches(list(group))
        for _, group in groupby(slices, lambda batch: batch["shard"][0])
    )


def _train_on_documents(
    weights: linear.Weights,
    documents: pa.Table,
    steps: np.ndarray,
    tag_id_map: np.ndarray,
    lexicon: Lexicon,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Train on documents in step order, shuffling the tokens within each step.

    ``tag_id_map`` maps the documents' tag IDs to the model's tag IDs.
    """
    encoded = documents["encoded"].combine_chunks()
    doc_tag_ids = documents["tags"].combine_chunks()
    for chunk in linear.iter_chunks(encoded):
        features = linear.unpack_features(encoded[chunk], weights.layout, lexicon)
        tags = tag_id_map[pc.list_flatten(doc_tag_ids[chunk]).to_numpy()]
        order, offsets, runs = (
            np.arange(len(tags)),
            features.offsets.tolist(),
            list(_find_run_ranges(steps[chunk])),
        )
        for start, stop in runs:
            rng.shuffle(order[offsets[start] : offsets[stop]])
        weights.learn(
            features, tags, learning_rate, order, [offsets[start] for start, _ in runs]
        )
