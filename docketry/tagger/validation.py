"""Evaluate taggers on held-out documents."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from docketry.operators.joins import Lookup
from docketry.operators.scoring import score_corpus
from docketry.operators.splitting import stratified_split
from docketry.schemas import TRAIN
from docketry.session import checkpoint_dataframe, run_concurrently
from docketry.tagger.model import DEFAULT_SETTINGS, Tagger, TaggerSettings
from docketry.tagger.training import Examples, examples_of, fit

FIT_PROPORTION = 0.9

# A separate seed keeps dev sampling independent of the sampling that produced the train split.
_DEV_SEED = -1


def score(tagger: Tagger, corpus: DataFrame) -> Row:
    """Return a tagger's overall evaluation metrics on a corpus."""
    return score_corpus(tagger.tag_corpus(corpus)).collect()[0]


@contextmanager
def fit_and_dev(
    train_corpus: DataFrame,
    vectors: DataFrame | None,
    shard_documents: int = DEFAULT_SETTINGS.shard_documents,
) -> Iterator[tuple[Examples, DataFrame]]:
    """Hold out 10% of each source's training documents as a dev set, so model selection never uses the test split."""
    split_df = stratified_split(train_corpus, ["source"], FIT_PROPORTION, _DEV_SEED)
    flagged_df = split_df.selectExpr(
        "* EXCEPT (split)", f"split != '{TRAIN}' AS is_dev"
    )
    with examples_of(flagged_df, vectors, shard_documents, scored="is_dev") as examples:
        yield examples.where("NOT is_dev"), examples.where("is_dev").rows


def assign_source_folds(corpus: DataFrame, num_folds: int) -> DataFrame:
    """Assign each non-null ``source`` a ``fold``: its index in code-point order, modulo ``num_folds``.

    Sources are numbered within range partitions and then offset by the sizes of the preceding partitions, which
    avoids a single-partition window.
    """
    sources_df = corpus.where("source IS NOT NULL").select("source").distinct()
    partitioned_df = checkpoint_dataframe(
        sources_df.repartitionByRange("source").selectExpr(
            "source", "spark_partition_id() AS part"
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("part").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    index_sql = f"array({', '.join(map(str, offsets))})[part] + row_number() OVER (PARTITION BY part ORDER BY source) - 1"
    return partitioned_df.selectExpr(
        "source", f"int(({index_sql}) % {num_folds}) AS fold"
    )


def cross_validate_by_source(
    corpus: DataFrame,
    vectors: DataFrame | None,
    num_folds: int = 3,
    settings: TaggerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run grouped k-fold cross-validation, scoring each source with a tagger trained only on the other folds."""
    with_folds_df = Lookup.computed(assign_source_folds(corpus, num_folds)).join_to(
        corpus, "source", ["doc_id"], "inner"
    )
    with examples_of(with_folds_df, vectors, settings.shard_documents) as examples:

        def tag_fold(fold: int) -> DataFrame:
            return fit(examples.where(f"fold != {fold}"), settings).tag_corpus(
                examples.where(f"fold = {fold}").rows
            )

        tagged_dfs = run_concurrently(
            corpus.sparkSession, *(partial(tag_fold, fold) for fold in range(num_folds))
        )
        return checkpoint_dataframe(
            score_corpus(reduce(DataFrame.union, tagged_dfs), ["source", "fold"])
        )
