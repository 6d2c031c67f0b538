"""Storage layout for datasets and experiments.

::

    datasets/<name>/versions/v*/documents     train and test documents, partitioned by split
                               /manifest.json the manifest, with its ``files`` and ``sources`` tables
                               /corpus/v*     the corpus prepared from these documents
                   /csv                       the current CSV export, for external tools
                   /csv_history               previous CSV exports
    experiments/<name>/experiment.json
                      /model/v*               the latest version is the best model so far
                      /checkpoints/v*         the latest model and progress of a step-based run; the earliest
                                              version holds the word vectors shared by all checkpoints
                      /results/v*             scores as JSON
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.sql import literal
from docketry.operators.documents import union_documents
from docketry.plans.manifest import MANIFEST_FILENAME
from docketry.sources.folder import Folder, encode_path_segment
from docketry.sources.split_csv import read_split_csv, write_split_csv
from docketry.tagger.model import Tagger

_DESCRIPTION = "experiment.json"
_PROGRESS = "progress.json"


def _filter_by_split(df: DataFrame, split: str | None) -> DataFrame:
    return df if split is None else df.where(f"split = {literal(split)}")


@dataclass(frozen=True)
class Dataset:
    """A named dataset. Loading one split reads only that split's files."""

    name: str
    folder: Folder

    @property
    def versions(self) -> Folder:
        """The versioned folder that holds the documents and their manifest."""
        return self.folder / "versions"

    @property
    def csv_folder(self) -> Folder:
        """The folder that holds only the current CSV export."""
        return self.folder / "csv"

    def documents(self, split: str | None = None) -> DataFrame:
        """Read the stored documents with their spans."""
        return _filter_by_split(
            (self.versions.latest() / "documents").read_table(), split
        )

    def manifest(self) -> dict[str, Any]:
        """Read the manifest, which records the provenance and statistics of the stored documents."""
        return self.versions.latest().read_json(MANIFEST_FILENAME)

    def files(self) -> DataFrame:
        """Read the manifest's input file report, where ``listed_under`` gives each file's category."""
        return (self.versions.latest() / self.manifest()["file_report"]).read_table(
            "json"
        )

    def source_sizes(self) -> DataFrame:
        """Read the train and test document counts per source from the table referenced by the manifest."""
        return (
            self.versions.latest() / self.manifest()["statistics"]["sources"]["table"]
        ).read_table("json")

    def _corpus_versions(self) -> Folder:
        """Return the corpus folder, nested under the dataset version so that new documents invalidate the corpus."""
        return (self.versions.latest_or_none() or self.folder) / "corpus"

    def store_corpus(self, corpus: DataFrame) -> None:
        """Publish a new version of the corpus."""
        with self._corpus_versions().publish() as version:
            (version / "prepared").write_table(corpus, partition_by=["split"])

    def corpus_arrivals(self) -> Folder:
        """Return the table folder for streaming appends to the corpus, publishing an empty version if none exists."""
        versions = self._corpus_versions()
        if versions.latest_or_none() is None:
            with versions.publish():
                pass
        return versions.latest() / "arrivals"

    def corpus_tables(self) -> list[Folder]:
        """Return the table folders that make up the current corpus."""
        version = self._corpus_versions().latest_or_none()
        tables = [
            version / table
            for table in ("prepared", "arrivals")
            if version and (version / table).has_table()
        ]
        if not tables:
            raise FileNotFoundError(
                f"Dataset {self.name!r} has no corpus. Prepare it first."
            )
        return tables

    def corpus(self, split: str | None = None) -> DataFrame:
        """Read the stored corpus: text, tokens and entities."""
        return _filter_by_split(
            union_documents([table.read_table() for table in self.corpus_tables()]),
            split,
        )

    def store_csv(self, documents: DataFrame) -> None:
        """Replace the CSV export by writing to a staging folder and swapping it in once the write completes."""
        with (self.folder / "csv_history").publish() as version:
            write_split_csv(documents, version / "incoming")
            if self.csv_folder.exists():
                self.csv_folder.rename_to(version / "replaced")
            (version / "incoming").rename_to(self.csv_folder)

    def csv_documents(self, split: str | None = None) -> DataFrame:
        """Read the documents from the CSV export."""
        return _filter_by_split(read_split_csv(self.csv_folder), split)


@dataclass(frozen=True)
class Experiment:
    """A named experiment."""

    name: str
    folder: Folder

    def check_unused(self) -> None:
        """Raise ``FileExistsError`` if an experiment with this name already exists."""
        if self.folder.exists():
            raise FileExistsError(
                f"Experiment {self.name!r} exists already. Choose another name."
            )

    def begin(self, description: dict[str, Any]) -> None:
        """Create the experiment under an unused name and write the description of its inputs."""
        self.check_unused()
        self.folder.write_json(_DESCRIPTION, description)

    def description(self) -> dict[str, Any]:
        """Read the description written when the experiment was created."""
        if not (self.folder / _DESCRIPTION).exists():
            raise FileNotFoundError(f"Experiment {self.name!r} has not been begun.")
        return self.folder.read_json(_DESCRIPTION)

    def store_model(self, tagger: Tagger) -> None:
        """Publish a tagger as the best model. The previous model stays current until the write succeeds."""
        with (self.folder / "model").publish() as version:
            tagger.save(version)

    def best_model(self) -> Tagger:
        """Load the best model."""
        return Tagger.load((self.folder / "model").latest())

    def store_checkpoint(self, tagger: Tagger, progress: dict[str, Any]) -> None:
        """Checkpoint a tagger and its progress. The previous checkpoint stays current until both are written."""
        checkpoints = self.folder / "checkpoints"
        with checkpoints.publish() as version:
            tagger.save(version, with_vectors=checkpoints.earliest_or_none() is None)
            version.write_json(_PROGRESS, progress)

    def latest_model(self) -> Tagger:
        """Load the model from the latest checkpoint."""
        checkpoints = self.folder / "checkpoints"
        return Tagger.load(
            checkpoints.latest(), vectors_from=checkpoints.earliest_or_none()
        )

    def progress(self) -> dict[str, Any] | None:
        """Return the training progress from the latest checkpoint, or None if there is no checkpoint."""
        version = (self.folder / "checkpoints").latest_or_none()
        return version and version.read_json(_PROGRESS)

    def store_results(self, scores: DataFrame) -> None:
        """Publish a new version of the scores."""
        with (self.folder / "results").publish() as version:
            (version / "scores").write_table(scores, file_format="json")

    def results(self) -> DataFrame:
        """Read the stored scores."""
        return ((self.folder / "results").latest() / "scores").read_table("json")


@dataclass(frozen=True)
class Workspace:
    """A shared folder of datasets and experiments. Names may be arbitrary strings."""

    folder: Folder

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared storage."""
        return cls(Folder.scratch(spark, "workspace"))

    def dataset(self, name: str) -> Dataset:
        """Return a handle to the named dataset, which may not exist yet."""
        return Dataset(name, self.folder / "datasets" / encode_path_segment(name))

    def experiment(self, name: str) -> Experiment:
        """Return a handle to the named experiment, which may not exist yet."""
        return Experiment(name, self.folder / "experiments" / encode_path_segment(name))

    def store_checkpoint_scores(self, scores: DataFrame) -> None:
        """Replace the scores of external taggers, writing JSON partitioned by experiment in a single job."""
        with (self.folder / "checkpoint_scores").publish() as version:
            # Partition by a copy of the column, since partition paths cannot distinguish an empty string from null.
            scores_with_name = scores.selectExpr("*", "experiment AS name")
            (version / "scores").write_table(
                scores_with_name, partition_by=["name"], file_format="json"
            )

    def checkpoint_scores(self) -> DataFrame:
        """Read the stored scores of external taggers."""
        return (
            ((self.folder / "checkpoint_scores").latest() / "scores")
            .read_table("json")
            .drop("name")
        )
