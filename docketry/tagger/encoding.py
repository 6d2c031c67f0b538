"""Token feature encoding. Corpora are encoded in SQL and raw texts inside tasks, with identical results."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from docketry.functions import tokens
from docketry.operators.vocabulary import WordVectors
from docketry.tagger import linear
from docketry.tagger.lexicon import Lexicon, distribute_lexicon, word_key_sql
from docketry.tagger.reading import TokenizedBatch

_SPARK_HASH_SEED = 42


def build_window_features(radius: int) -> tuple[tuple[int, int, int], ...]:
    """Return the window features: all attributes of the token, norm and shape of adjacent tokens, norm of the rest."""
    attributes_by_distance = {0: tuple(tokens.TABLE_SIZES), 1: ("norm", "shape")}
    return tuple(
        (distance, attribute_index, table_size)
        for distance in range(-radius, radius + 1)
        for attribute_index, (attribute, table_size) in enumerate(
            tokens.TABLE_SIZES.items()
        )
        if attribute in attributes_by_distance.get(abs(distance), ("norm",))
    )


@dataclass(frozen=True)
class Encoder:
    """Hashes token attributes and exposes a word vector table of any size to tasks through ``lexicon``."""

    vectors: WordVectors | None
    lexicon: Callable[[], Lexicon]

    @classmethod
    def using(cls, vectors: WordVectors | None) -> "Encoder":
        """Create an encoder from an optional word vector table."""
        return cls(vectors, distribute_lexicon(vectors))

    @property
    def dimension(self) -> int:
        """The word vector dimension, or 0 if there are no vectors."""
        return self.vectors.dimension if self.vectors else 0

    def encode(self, documents_df: DataFrame) -> DataFrame:
        """Add the ``encoded`` struct column to documents that have ``tokens``. Requires no shuffle."""
        buckets_sql = ", ".join(
            tokens.bucket(value_sql, tokens.TABLE_SIZES[attribute])
            for attribute, value_sql in tokens.attributes("token").items()
        )
        words_sql = f"transform(tokens.text, token -> {word_key_sql('token')})"
        fields_sql = f"{words_sql} AS words, flatten(transform(tokens.text, token -> array({buckets_sql}))) AS buckets"
        return documents_df.selectExpr("*", f"struct({fields_sql}) AS encoded")


def encode_tokenized_batch(
    tokenized: TokenizedBatch, layout: linear.FeatureLayout, lexicon: Lexicon
) -> linear.TokenFeatures:
    """Build the same features as ``Encoder.encode`` plus ``linear.unpack_features``, hashing distinct tokens once."""
    buckets = np.stack(
        [
            _hash_strings(tokenized.attributes[attribute]) % table_size
            for attribute, table_size in tokens.TABLE_SIZES.items()
        ]
    )
    token_buckets = buckets.take(tokenized.words, axis=1).T
    vectors = lexicon.vectors(_hash_strings(tokenized.forms))
    return linear.build_context_features(
        np.diff(tokenized.offsets), token_buckets, tokenized.words, vectors, layout
    )


def _hash_strings(values: pa.Array) -> np.ndarray:
    """Hash each string, matching Spark's ``xxhash64``."""
    dict_encoded = values.dictionary_encode()
    hashes = [
        xxhash.xxh64_intdigest(value.encode(), _SPARK_HASH_SEED)
        for value in dict_encoded.dictionary.to_pylist()
    ]
    return np.array(hashes, np.uint64).view(np.int64)[dict_encoded.indices.to_numpy()]
