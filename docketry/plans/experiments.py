"""Experiments: train a tagger on a stored dataset, save the best model, and evaluate it on the test split.

The four training functions take the same leading arguments, so any of them can be passed to ``run_experiment``.
None of them reads the test split.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row

from docketry.operators.scoring import score_corpus_by_label
from docketry.plans.datasets import create_dataset, prepare_corpus
from docketry.plans.settings import DEFAULT_DATASET_SETTINGS, DatasetSettings
from docketry.plans.workspace import Dataset, Experiment, Workspace
from docketry.schemas import SPLITS, TEST, TRAIN
from docketry.session import run_concurrently, create_small_dataframe
from docketry.tagger.model import DEFAULT_SETTINGS, Tagger, TaggerSettings
from docketry.tagger.training import (
    examples_of,
    fit,
    take_steps,
    iter_training_passes,
    init_tagger,
)
from docketry.tagger.validation import fit_and_dev, score

MAX_PASSES = 100

# Hyperparameter grid, ordered simplest first because ties are resolved in favour of the earlier candidate.
CANDIDATE_SETTINGS = tuple(
    TaggerSettings(radius, use_vectors)
    for radius in (1, 2)
    for use_vectors in (False, True)
)

Trainer = Callable[[Experiment, Dataset, DataFrame | None], object]


@dataclass(frozen=True)
class CheckpointSettings:
    """Checkpointing and early stopping settings.

    ``every`` is the checkpoint interval in steps. An epoch has ``steps_per_pass`` steps, or fewer on a tiny corpus.
    Training stops after ``patience`` consecutive checkpoints without improvement, or at ``max_steps``.
    """

    every: int = 200
    steps_per_pass: int = 500
    patience: int = 1
    max_steps: int = 20_000

    def __post_init__(self) -> None:
        if min(asdict(self).values()) < 1:
            raise ValueError(f"All of {self} must be positive.")


DEFAULT_CHECKPOINT_SETTINGS = CheckpointSettings()


def train_tagger(
    experiment: Experiment,
    dataset: Dataset,
    vectors: DataFrame | None,
    settings: TaggerSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit one tagger on the full training corpus and save it."""
    with examples_of(
        dataset.corpus(TRAIN), vectors, settings.shard_documents, scored="false"
    ) as examples:
        experiment.store_model(fit(examples, settings))


def train_with_early_stopping(
    experiment: Experiment,
    dataset: Dataset,
    vectors: DataFrame | None,
    settings: TaggerSettings = DEFAULT_SETTINGS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Train until the dev F1 stops improving, and return the score of each epoch.

    The model is saved after every improvement, so the best model so far survives an interruption.
    """
    history, best_f1, best_epoch = [], -1.0, 0
    with fit_and_dev(dataset.corpus(TRAIN), vectors, settings.shard_documents) as (
        examples,
        dev_df,
    ):
        for epoch, tagger in enumerate(
            islice(iter_training_passes(examples, settings), max_passes), start=1
        ):
            dev_scores = score(tagger, dev_df)
            history.append((epoch, dev_scores.documents, dev_scores.ents_f))
            if dev_scores.ents_f <= best_f1:
                break
            best_f1, best_epoch = dev_scores.ents_f, epoch
            experiment.store_model(tagger)
    rows = [
        (epoch, document_count, dev_f1, epoch == best_epoch)
        for epoch, document_count, dev_f1 in history
    ]
    return create_small_dataframe(
        dev_df.sparkSession,
        rows,
        "round_no int, dev_documents bigint, dev_f double, is_best boolean",
    )


def train_with_step_checkpoints(
    experiment: Experiment,
    dataset: Dataset,
    vectors: DataFrame | None,
    settings: TaggerSettings = DEFAULT_SETTINGS,
    checkpointing: CheckpointSettings = DEFAULT_CHECKPOINT_SETTINGS,
) -> DataFrame:
    """Train with dev evaluation and a checkpoint at a fixed step interval, even mid-epoch, and return the checkpoints.

    The best and latest models are saved before training continues. After an interruption, calling this again resumes
    from the latest checkpoint and produces the same models as an uninterrupted run. No checkpoint is written if there
    are no training documents.
    """
    with fit_and_dev(dataset.corpus(TRAIN), vectors, settings.shard_documents) as (
        examples,
        dev_df,
    ):
        plan, tagger = examples.step_plan(checkpointing.steps_per_pass), init_tagger(
            examples, settings
        )
        run_config = asdict(settings) | {
            "labels": list(tagger.labels),
            "dimension": tagger.encoder.dimension,
        }
        run_config |= {
            "fit_documents": plan.documents,
            "steps_per_pass": plan.steps_per_pass,
        }
        history = []
        if progress := experiment.progress():
            if progress["run"] != run_config:
                raise ValueError(
                    f"Experiment {experiment.name!r} was begun with {progress['run']}, not with {run_config}."
                )
            history, tagger = progress["history"], experiment.latest_model()

        while plan.documents and (steps := _get_next_steps(history, checkpointing)):
            tagger = take_steps(tagger, examples, steps, plan.steps_per_pass)
            dev_scores = score(tagger, dev_df)
            history.append(
                {
                    "step": steps.stop,
                    "dev_documents": dev_scores.documents,
                    "dev_f": dev_scores.ents_f,
                }
            )
            # Save the best model first, so that a checkpoint never references a best model that was not saved.
            if _get_best_checkpoint(history) is history[-1]:
                experiment.store_model(tagger)
            experiment.store_checkpoint(tagger, {"run": run_config, "history": history})

    def to_row(checkpoint: dict) -> tuple:
        document_counts = (
            plan.documents,
            checkpoint["dev_documents"],
            plan.documents_seen(checkpoint["step"]),
        )
        return (
            checkpoint["step"],
            *document_counts,
            checkpoint["dev_f"],
            checkpoint is _get_best_checkpoint(history),
        )

    count_fields = "fit_documents bigint, dev_documents bigint, documents_seen bigint"
    schema = f"step int, {count_fields}, dev_f double, is_best boolean"
    return create_small_dataframe(
        dev_df.sparkSession, list(map(to_row, history)), schema
    )


def _get_best_checkpoint(history: list[dict]) -> dict:
    """Return the checkpoint with the highest dev F1, choosing the earliest on a tie."""
    return max(history, key=lambda checkpoint: checkpoint["dev_f"])


def _get_next_steps(history: list[dict], checkpointing: CheckpointSettings) -> range:
    """Return the steps up to the next checkpoint, or an empty range if training is finished."""
    if (
        history
        and _get_best_checkpoint(history) not in history[-checkpointing.patience :]
    ):
        return range(0)
    completed_steps = history[-1]["step"] if history else 0
    return range(
        completed_steps,
        min(completed_steps + checkpointing.every, checkpointing.max_steps),
    )


def tune_tagger(
    experiment: Experiment,
    dataset: Dataset,
    vectors: DataFrame | None,
    candidates: Sequence[TaggerSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Fit every candidate using the first one's shard size, save the best model by dev F1, and return all scores."""
    with fit_and_dev(dataset.corpus(TRAIN), vectors, candidates[0].shard_documents) as (
        examples,
        dev_df,
    ):

        def run_trial(settings: TaggerSettings) -> tuple[Tagger, Row]:
            tagger = fit(examples, settings)
            return tagger, score(tagger, dev_df)

        trials = run_concurrently(
            dev_df.sparkSession,
            *(partial(run_trial, settings) for settings in candidates),
        )
    best_tagger, _ = max(trials, key=lambda trial: trial[1].ents_f)
    experiment.store_model(best_tagger)
    rows = [
        (
            tagger.settings.radius,
            tagger.settings.use_vectors,
            scores.documents,
            scores.ents_f,
            tagger is best_tagger,
        )
        for tagger, scores in trials
    ]
    schema = "radius int, use_vectors boolean, dev_documents bigint, dev_f double, selected boolean"
    return create_small_dataframe(dev_df.sparkSession, rows, schema)


def evaluate_tagger(experiment: Experiment, dataset: Dataset) -> DataFrame:
    """Evaluate the best saved model on the stored test corpus, write the scores, and return the written table.

    The result has one row per label in the corpus, plus an overall row with a null label.
    """
    corpus = dataset.corpus()
    predictions_df = experiment.best_model().tag_corpus(
        corpus.where(f"split = '{TEST}'")
    )
    experiment.store_results(
        score_corpus_by_label(
            predictions_df, corpus.selectExpr("explode(entities.label) AS label")
        )
    )
    return experiment.results()


def run_experiment(
    workspace: Workspace,
    experiment_name: str,
    dataset_name: str,
    exports: Sequence[DataFrame] = (),
    settings: DatasetSettings = DEFAULT_DATASET_SETTINGS,
    vectors: DataFrame | None = None,
    trainer: Trainer = train_tagger,
) -> DataFrame:
    """Build a dataset and corpus from annotation exports, train and evaluate a tagger, and return the test scores.

    Without ``exports``, the dataset must already exist and is left unchanged. The dataset and corpus are published
    before training starts, so after an interruption they can be reused under a new experiment name.
    """
    experiment = workspace.experiment(experiment_name)
    dataset = workspace.dataset(dataset_name)
    experiment.check_unused()
    if exports:
        create_dataset(dataset, exports, settings)
        prepare_corpus(dataset)
    corpus = dataset.corpus()
    for split in SPLITS:
        if corpus.where(f"split = '{split}'").isEmpty():
            raise ValueError(f"Dataset {dataset_name!r} has no {split} corpus.")
    corpus_paths = [table.path for table in dataset.corpus_tables()]
    experiment.begin(
        {
            "experiment_name": experiment_name,
            "dataset_name": dataset_name,
            "corpus": corpus_paths,
        }
    )
    trainer(experiment, dataset, vectors)
    return evaluate_tagger(experiment, dataset)


def resume_experiment(
    workspace: Workspace,
    experiment_name: str,
    vectors: DataFrame | None = None,
    trainer: Trainer = train_with_step_checkpoints,
) -> DataFrame:
    """Resume an interrupted experiment from its last checkpoint, and return its test scores.

    The dataset's corpus must not have been replaced since the experiment started.
    """
    experiment = workspace.experiment(experiment_name)
    metadata = experiment.description()
    dataset = workspace.dataset(metadata["dataset_name"])
    if [table.path for table in dataset.corpus_tables()] != metadata["corpus"]:
        raise ValueError(
            f"The corpus of dataset {dataset.name!r} has been replaced since the experiment began."
        )
    trainer(experiment, dataset, vectors)
    return evaluate_tagger(experiment, dataset)
