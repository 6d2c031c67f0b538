"""The tagger model: inference, saving and loading."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.alignment import entity
from docketry.functions.sql import identifier
from docketry.functions.tags import tag_names
from docketry.functions.tokens import TABLE_SIZES
from docketry.operators.joins import Lookup
from docketry.operators.shipping import distribute_table
from docketry.operators.vocabulary import WordVectors
from docketry.session import run_concurrently
from docketry.sources.folder import Folder
from docketry.tagger import linear
from docketry.tagger.encoding import (
    Encoder,
    encode_tokenized_batch,
    build_window_features,
)
from docketry.tagger.reading import ENTITIES_TYPE, split_text_sql, read

MAX_RADIUS = 8

_TOKEN_RANGES_TYPE = "array<struct<token_start: int, token_end: int, label: string>>"


@dataclass(frozen=True)
class TaggerSettings:
    """Feature and training hyperparameters for a tagger.

    ``radius`` is the number of context tokens on each side. Training runs ``passes`` epochs over shards of about
    ``shard_documents`` documents and averages their models; larger shards learn more per epoch, smaller ones use more
    cores. The weights depend only on these settings and the corpus, not on the cluster or the session.
    """

    radius: int = 5
    use_vectors: bool = True
    passes: int = 2
    learning_rate: float = 1.5
    seed: int = 0
    shard_documents: int = 1500

    def __post_init__(self) -> None:
        if not 0 <= self.radius <= MAX_RADIUS:
            raise ValueError(
                f"The radius must be from 0 to {MAX_RADIUS}, not {self.radius}."
            )
        if self.passes < 1 or self.shard_documents < 1:
            raise ValueError(
                "Training needs at least one pass, and a shard at least one document."
            )


DEFAULT_SETTINGS = TaggerSettings()


@dataclass(frozen=True)
class Tagger:
    """A linear model over hashed token attributes and word vectors. ``weights`` is empty until it is trained."""

    settings: TaggerSettings
    labels: tuple[str, ...]
    encoder: Encoder
    weights: pa.Table = field(default_factory=lambda: linear.EMPTY_WEIGHTS)

    @property
    def layout(self) -> linear.FeatureLayout:
        """The model's features and tags."""
        return linear.FeatureLayout(
            build_window_features(self.settings.radius),
            self.encoder.dimension,
            tag_names(self.labels),
        )

    def tag(self, texts: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the non-overlapping, token-aligned ``entities`` found in each full text. Supports streaming DataFrames."""
        layout = self.layout
        labels = self.labels
        open_lexicon = self.encoder.lexicon
        open_weights = distribute_table(texts.sparkSession, self.weights)

        @F.arrow_udf(ENTITIES_TYPE)
        def find_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = linear.Weights(layout, open_weights())
            lexicon = open_lexicon()
            for batch in batches:
                for tokenized in read(batch):
                    scores = weights.scores(
                        encode_tokenized_batch(tokenized, layout, lexicon)
                    )
                    yield tokenized.entities(
                        linear.viterbi_decode(scores, tokenized.offsets), labels
                    )

        return texts.select(
            "*",
            find_entities(F.expr(split_text_sql(identifier(text_column)))).alias(
                "entities"
            ),
        )

    def tag_corpus(self, corpus_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` entities to documents that have ``tokens``, reusing the ``encoded`` column if present."""
        layout = self.layout
        labels = self.labels
        open_lexicon = self.encoder.lexicon
        open_weights = distribute_table(corpus_df.sparkSession, self.weights)

        @F.arrow_udf(_TOKEN_RANGES_TYPE)
        def find_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = linear.Weights(layout, open_weights())
            lexicon = open_lexicon()
            for batch in batches:
                for chunk in linear.iter_chunks(batch):
                    features = linear.unpack_features(batch[chunk], layout, lexicon)
                    tags = linear.viterbi_decode(
                        weights.scores(features), features.offsets
                    )
                    yield linear.tags_to_token_ranges(tags, features.offsets, labels)

        encoded_df = (
            corpus_df
            if "encoded" in corpus_df.columns
            else self.encoder.encode(corpus_df)
        )
        entity_sql = entity(
            "tokens", "found.token_start", "found.token_end", "found.label"
        )
        return encoded_df.withColumn("_ranges", find_ranges("encoded")).selectExpr(
            "* EXCEPT (encoded, _ranges)",
            f"transform(_ranges, found -> {entity_sql}) AS predicted",
        )

    def save(self, folder: Folder, with_vectors: bool = True) -> None:
        """Save the settings, labels, weights and word vectors. Disable ``with_vectors`` if those are saved elsewhere."""
        vectors = self.encoder.vectors
        weights_df = folder.spark.createDataFrame(
            self.weights, linear.WEIGHTS_SCHEMA
        ).coalesce(1)
        run_concurrently(
            folder.spark,
            lambda: (folder / "weights").write_table(weights_df),
            lambda: vectors
            and with_vectors
            and (folder / "vectors").write_table(vectors.lookup.table),
        )
        metadata = {
            "settings": asdict(self.settings),
            "labels": self.labels,
            "table_sizes": TABLE_SIZES,
            "vectors": vectors
            and {
                "dimension": vectors.dimension,
                "size_bytes": vectors.lookup.size_bytes,
            },
        }
        folder.write_json("tagger.json", metadata)

    @classmethod
    def load(cls, folder: Folder, vectors_from: Folder | None = None) -> "Tagger":
        """Load a tagger written by ``save``, reading the word vectors from the tagger in ``vectors_from`` if given."""
        metadata = folder.read_json("tagger.json")
        if metadata["table_sizes"] != TABLE_SIZES:
            raise ValueError(
                f"The tagger in {folder.path} was trained with other feature tables."
            )
        vectors = None
        if vector_metadata := metadata["vectors"]:
            vectors_df = ((vectors_from or folder) / "vectors").read_table()
            vectors = WordVectors(
                Lookup(vectors_df, vector_metadata["size_bytes"]),
                vector_metadata["dimension"],
            )
        encoder, weights = run_concurrently(
            folder.spark,
            lambda: Encoder.using(vectors),
            (folder / "weights").read_table().toArrow,
        )
        return cls(
            TaggerSettings(**metadata["settings"]),
            tuple(metadata["labels"]),
            encoder,
            weights,
        )
