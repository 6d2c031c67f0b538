"""Distributed inference with a neural model that was trained on a single machine and saved to a folder.

The folder holds ``meta.json`` (the ``tags`` in score order), ``vocab.json`` (the IDs of each token attribute's values)
and ``model.onnx`` (which maps token IDs to scores). Spark tokenises the text, and tasks run the model on whole batches
with ``onnxruntime`` and decode its tags. No shuffle is needed, and streaming DataFrames are supported.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import tokens
from docketry.functions.sql import identifier
from docketry.functions.tags import BEGIN, INSIDE
from docketry.sources.folder import Folder
from docketry.tagger.reading import ENTITIES_TYPE, TokenizedBatch, split_text_sql, read

MODEL_FILES = ("meta.json", "vocab.json", "model.onnx")
MAX_MODEL_BYTES = 512 * 2**20

_PADDING_ID, _UNKNOWN_ID = 0, 1
_TOKENS_PER_CALL = 2**13


@dataclass(frozen=True)
class ImportedTagger:
    """A tagger backed by broadcast model files. ``reach`` is the model's receptive field, in tokens on each side."""

    files: Broadcast
    reach: int

    @classmethod
    def from_files(cls, files: DataFrame, reach: int = 4) -> "ImportedTagger":
        """Load a model from a DataFrame of ``file_name`` and ``content``, checking its size before broadcasting it."""
        model_files_df = files.where(F.col("file_name").isin(*MODEL_FILES))
        file_sizes = dict(
            model_files_df.selectExpr("file_name", "length(content)").collect()
        )
        if missing := [name for name in MODEL_FILES if name not in file_sizes]:
            raise FileNotFoundError(f"The model lacks {', '.join(missing)}.")
        if sum(file_sizes.values()) > MAX_MODEL_BYTES:
            raise ValueError("The model is too large to be sent to every executor.")
        contents = dict(model_files_df.select("file_name", "content").collect())
        return cls(files.sparkSession.sparkContext.broadcast(contents), reach)

    @classmethod
    def load(cls, folder: Folder, reach: int = 4) -> "ImportedTagger":
        """Load a model from a folder."""
        files_df = folder.spark.read.format("binaryFile").load(folder.path)
        return cls.from_files(
            files_df.selectExpr(
                "substring_index(path, '/', -1) AS file_name", "content"
            ),
            reach,
        )

    def tag(self, texts: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the ``entities`` found in each full text. Ties go to the first tag; an orphan inside tag starts an entity."""
        files, reach = self.files, self.reach

        @F.arrow_udf(ENTITIES_TYPE)
        def find_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _OnnxModel(files.value, reach)
            for batch in batches:
                for tokenized in read(batch):
                    yield _decode_entities(
                        tokenized, model.tags(tokenized), model.names
                    )

        return texts.select(
            "*",
            find_entities(F.expr(split_text_sql(identifier(text_column)))).alias(
                "entities"
            ),
        )


def _decode_entities(
    tokenized: TokenizedBatch, tags: np.ndarray, tag_names: Sequence[str | None]
) -> pa.ListArray:
    """Decode per-token indices into ``tag_names`` as entities, repairing invalid sequences like ``decode_tags``."""
    tag_labels = [
        name[len(BEGIN) :] if name and name.startswith((BEGIN, INSIDE)) else ""
        for name in tag_names
    ]
    labels = tuple(dict.fromkeys(filter(None, tag_labels)))
    label_ids = np.array(
        [labels.index(label) + 1 if label else 0 for label in tag_labels]
    )[tags]
    is_inside = np.array(
        [
            name == INSIDE + label
            for name, label in zip(tag_names, tag_labels, strict=True)
        ]
    )[tags]
    previous_label_ids = np.append(0, label_ids)
    previous_label_ids[tokenized.offsets] = 0
    is_continuation = (
        is_inside & (label_ids > 0) & (label_ids == previous_label_ids[:-1])
    )
    return tokenized.entities(label_ids + len(labels) * is_continuation, labels)


class _OnnxModel:
    def __init__(self, files: Mapping[str, bytes], reach: int) -> None:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(bytes(files["model.onnx"]), options)
        self.reach = reach
        self.names = json.loads(files["meta.json"])["tags"]
        self.vocabulary = json.loads(files["vocab.json"])

    def tags(self, tokenized: TokenizedBatch) -> np.ndarray:
        """Predict one tag per token. Documents are concatenated with padding and scored in overlapping windows."""
        lengths = np.diff(tokenized.offsets)
        num_tokens = len(tokenized.words)
        token_positions = np.arange(num_tokens) + self.reach * np.repeat(
            np.arange(len(lengths)), lengths
        )
        input_ids = np.full(
            (num_tokens + self.reach * len(lengths), len(tokens.TABLE_SIZES)),
            _PADDING_ID,
        )
        for column, attribute in enumerate(tokens.TABLE_SIZES):
            values = tokenized.attributes[attribute].dictionary_encode()
            vocab_ids = [
                self.vocabulary[attribute].get(value, _UNKNOWN_ID)
                for value in values.dictionary.to_pylist()
            ]
            input_ids[token_positions, column] = np.array(vocab_ids, np.int64)[
                values.indices.to_numpy()
            ][tokenized.words]
        predictions = np.empty(len(input_ids), np.int64)
        for start in range(0, len(input_ids), _TOKENS_PER_CALL):
            context_start = max(start - self.reach, 0)
            stop = start + _TOKENS_PER_CALL
            (scores,) = self.session.run(
                ["scores"], {"ids": input_ids[None, context_start : stop + self.reach]}
            )
            predictions[start:stop] = scores[
                0, start - context_start : stop - context_start
            ].argmax(axis=1)
        return predictions[token_positions]
