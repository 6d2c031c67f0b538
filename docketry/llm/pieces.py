"""SentencePiece encoding and decoding of a text column, built on the ``transducer`` module."""

import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docketry.functions.sql import identifier
from docketry.llm.batches import map_rows, lengths_to_offsets, broadcast_lazy, text_of
from docketry.llm.character_map import CharacterMap
from docketry.llm.stretches import CachedSegmentEncoder
from docketry.llm.transducer import (
    WORD_BOUNDARY_MARKER,
    SentencePieceModel,
    Transducer,
    parse_model,
)
from docketry.llm.vocabularies import read_vocabulary

MODEL_FILE = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "piece_ids array<int>, n_pieces bigint, lossless boolean"
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path = MODEL_FILE,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row and return the ``keep`` columns with ``piece_ids``, ``n_pieces`` and ``lossless``.

    The ids match the ``sentencepiece`` library, without BOS or EOS ids. Null and empty texts produce no ids, as do
    texts that the model's character map removes entirely. Long texts are not truncated.

    ``lossless`` is true if the ids decode back to the original text. It is false if normalization changes the text, if
    the text needs the unknown id, or if it contains the word boundary marker U+2581, which decodes to a space.

    Duplicate rows are preserved, and identical texts within a batch are encoded only once. Empty input gives empty
    output. An output column replaces a ``keep`` column of the same name. No shuffle is required.
    """
    model = parse_model(read_vocabulary(model_file))
    get_codec = broadcast_lazy(
        docs.sparkSession, lambda: (PieceEncoder(model), PieceDecoder(model))
    )

    def encode(texts: pa.Array) -> tuple:
        (encoder, decoder), dict_array = get_codec(), texts.dictionary_encode()
        ids = encoder(dict_array.dictionary)
        results = (
            ids,
            pc.list_value_length(ids),
            pc.equal(decoder(ids), dict_array.dictionary),
        )
        return tuple(column.take(dict_array.indices) for column in results)

    return map_rows(docs, encode, [text_of(text_column)], _ENCODED_SCHEMA, keep)


def decode_pieces(
    encoded_df: DataFrame,
    model_file: str | Path = MODEL_FILE,
    *,
    ids_column: str = "piece_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ids and return the ``keep`` columns with the decoded ``text``.

    A null or empty list decodes to an empty string. Control, null and out-of-vocabulary ids are skipped, and each
    invalid UTF-8 byte is replaced with U+FFFD. Rows and columns are handled as in ``encode_pieces``.
    """
    model = parse_model(read_vocabulary(model_file))
    get_decoder = broadcast_lazy(encoded_df.sparkSession, lambda: PieceDecoder(model))
    ids_expr = f"coalesce(CAST({identifier(ids_column)} AS array<bigint>), array())"
    return map_rows(
        encoded_df,
        lambda id_lists: [get_decoder()(id_lists)],
        [ids_expr],
        "text string",
        keep,
    )


class PieceEncoder:
    """The full transducer cascade. All paths converge at word boundaries, so each word is encoded independently."""

    def __init__(self, model: SentencePieceModel) -> None:
        self.model, transducer = model, Transducer(model)
        self.character_map = (
            CharacterMap(model.character_map, model.user_pieces)
            if model.character_map
            else None
        )
        self.by_stretches = CachedSegmentEncoder(
            partial(map, transducer.encode), whole_texts=transducer.joins_words
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of ids. ``texts`` must not contain nulls."""
        if self.character_map:
            texts = self.character_map(texts)
        if self.model.squeeze_spaces:
            texts = pc.utf8_rtrim(texts, f" {WORD_BOUNDARY_MARKER}")
        id_lists = self.by_stretches(texts)
        return id_lists if self.model.byte_ids else self._with_single_unknowns(id_lists)

    def _with_single_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, including runs that cross segment boundaries."""
        ids = id_lists.flatten().to_numpy()
        row_indices = pc.list_parent_indices(id_lists).to_numpy()
        is_unknown = ids == self.model.unknown_id
        mask = np.ones(len(ids), bool)
        mask[1:] = ~(
            is_unknown[1:] & is_unknown[:-1] & (row_indices[1:] == row_indices[:-1])
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row_indices[mask], minlength=len(id_lists))),
            ids[mask],
        )


class PieceDecoder:
    """The deterministic inverse transducer. Each id emits its bytes; a text's first piece drops its prefix space."""

    def __init__(self, model: SentencePieceModel) -> None:
        initial_surfaces = list(model.surfaces)
        if model.dummy_prefix or model.squeeze_spaces:
            for piece, piece_id in model.ids.items():
                initial_surfaces[piece_id] = (
                    piece.removeprefix(WORD_BOUNDARY_MARKER)
                    .replace(WORD_BOUNDARY_MARKER, " ")
                    .encode()
                )
        self.size = len(model.surfaces)
        self.outputs = pa.array(
            [*model.surfaces, b"", *initial_surfaces], pa.large_binary()
        )
        self.spells = np.array([*map(bool, model.surfaces), False])

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. ``id_lists`` must not contain null lists."""
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        output_indices = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        nonempty_positions = np.append(
            np.flatnonzero(self.spells[output_indices]), len(output_indices)
        )
        first_positions = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        output_indices[first_positions[first_positions < offsets[1:]]] += self.size + 1
        parts = pa.LargeListArray.from_arrays(
            offsets, self.outputs.take(output_indices)
        )
        joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape") for text in joined.to_pylist()
            )
            return pa.array([_INVALID_BYTE_PATTERN.sub("�", text) for text in texts])
