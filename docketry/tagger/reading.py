"""Convert raw texts to tagger input, and predicted token ranges to entities.

Spark tokenizes the texts. A batch contains only a few thousand distinct tokens, so a task computes attributes once per
distinct token. Attributes of non-ASCII tokens are computed in Spark, whose Unicode tables may differ from Python's.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.functions import tokens
from docketry.tagger import linear

ENTITIES_TYPE = "array<struct<start: int, end: int, token_start: int, token_end: int, label: string>>"

_ASCII_SHAPE_RULES = (
    ("[a-z]", "x"),
    ("[A-Z]", "X"),
    ("[0-9]", "d"),
    ("(XXXX)X+|(xxxx)x+|(dddd)d+", r"\1\2\3"),
)


def split_text_sql(text_col: str) -> str:
    """Build SQL for the input of ``read``: a text's ``pieces`` and non-ASCII token attributes (``beyond_ascii``)."""
    fields = ", ".join(
        f"{value} AS {name}" for name, value in tokens.attributes("token").items()
    )
    non_ascii = f"array_distinct(filter({tokens.token_texts(text_col)}, token -> length(token) < octet_length(token)))"
    token_structs = f"transform({non_ascii}, token -> struct(token AS token, {fields}))"
    non_ascii_attrs = (
        f"if(length({text_col}) < octet_length({text_col}), {token_structs}, NULL)"
    )
    return f"struct({tokens.pieces(text_col)} AS pieces, {non_ascii_attrs} AS beyond_ascii)"


class TokenizedBatch(NamedTuple):
    """The flattened, dictionary-encoded tokens of a batch of texts.

    ``offsets`` holds the token index at which each text begins, and ``starts`` and ``ends`` each token's character
    offsets. ``words`` holds each token's index into the distinct ``forms``; ``attributes`` has one value per form.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    forms: pa.Array
    attributes: dict[str, pa.Array]

    def entities(self, tags: np.ndarray, labels: tuple[str, ...]) -> pa.ListArray:
        """Decode a well-formed sequence of tag IDs, one per token, into an ``ENTITIES_TYPE`` value per text."""
        ranges = linear.tags_to_token_ranges(tags, self.offsets, labels)
        first, stop, label = ranges.values.flatten()
        text_offsets = self.offsets[pc.list_parent_indices(ranges).to_numpy()]
        start = self.starts[text_offsets + first.to_numpy()]
        end = self.ends[text_offsets + stop.to_numpy() - 1]
        fields = {
            "start": start,
            "end": end,
            "token_start": first,
            "token_end": stop,
            "label": label,
        }
        return pa.ListArray.from_arrays(
            ranges.offsets,
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        )


def read(texts: pa.StructArray) -> Iterator[TokenizedBatch]:
    """Convert ``split_text_sql`` values to tokenized batches of whole texts. A null text has no tokens."""
    lengths = pc.list_value_length(texts.field("pieces")).fill_null(0).to_numpy()
    for chunk in linear.iter_chunks_by_length(lengths):
        pieces = pc.list_flatten(texts[chunk].field("pieces"))
        forms = pc.ascii_ltrim(pieces, " ").dictionary_encode()
        form_ids = forms.indices.to_numpy()
        offsets = np.append(0, np.cumsum(lengths[chunk]))
        char_offsets = np.append(0, np.cumsum(pc.utf8_length(pieces).to_numpy()))
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[offsets[:-1]], lengths[chunk])
        ).astype(np.int32)
        starts = ends - pc.utf8_length(forms.dictionary).to_numpy()[form_ids]
        attributes = _compute_token_attributes(
            forms.dictionary, pc.list_flatten(texts[chunk].field("beyond_ascii"))
        )
        yield TokenizedBatch(
            offsets, starts, ends, form_ids, forms.dictionary, attributes
        )


def _compute_token_attributes(
    forms: pa.Array, non_ascii_attrs: pa.StructArray
) -> dict[str, pa.Array]:
    """Compute ``tokens.attributes`` for each form, using Spark's precomputed values for non-ASCII tokens."""
    shapes = forms
    for pattern, replacement in _ASCII_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    ascii_attrs = {
        "norm": pc.ascii_lower(forms),
        "prefix": pc.utf8_slice_codeunits(forms, 0, 1),
        "suffix": pc.utf8_slice_codeunits(forms, -3),
        "shape": shapes,
    }
    indices = pc.index_in(forms, non_ascii_attrs.field("token"))
    return {
        name: pc.coalesce(non_ascii_attrs.field(name).take(indices), values)
        for name, values in ascii_attrs.items()
    }
