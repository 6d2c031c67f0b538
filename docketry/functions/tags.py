"""Conversion between entity spans and per-token BIO tags.

``B-LABEL`` begins an entity, ``I-LABEL`` continues it and ``O`` is outside. Encoding and decoding take linear time.
"""

from collections.abc import Sequence

from docketry.functions.alignment import entity
from docketry.functions.sql import let, string_array

OUTSIDE = "O"
BEGIN = "B-"
INSIDE = "I-"


def tag_names(labels: Sequence[str]) -> tuple[str, ...]:
    """Return the BIO tags for the labels in tag ID order: outside, all begin tags, then all inside tags."""
    return OUTSIDE, *(prefix + label for prefix in (BEGIN, INSIDE) for label in labels)


def encode_tags(tokens: str, entities: str) -> str:
    """Build SQL for one BIO tag per token, as ``array<string>``. Entities must be disjoint and in text order."""
    begin_tag, inside_tag = (
        f"concat('{prefix}', entity.label)" for prefix in (BEGIN, INSIDE)
    )
    return _build_token_tags(tokens, entities, f"'{OUTSIDE}'", begin_tag, inside_tag)


def encode_tag_numbers(tokens: str, entities: str, labels: Sequence[str]) -> str:
    """Like ``encode_tags``, but produce an ``array<int>`` of indices into ``tag_names(labels)``."""
    begin_id = f"int(array_position({string_array(labels)}, entity.label))"
    return _build_token_tags(
        tokens, entities, "0", begin_id, f"{begin_id} + {len(labels)}"
    )


def _build_token_tags(
    tokens: str, entities: str, outside_tag: str, begin_tag: str, inside_tag: str
) -> str:
    tags_through_last_entity = f"""flatten(transform({entities}, (entity, place) -> concat(
        array_repeat({outside_tag}, entity.token_start - coalesce(get({entities}, place - 1).token_end, 0)),
        array({begin_tag}),
        array_repeat({inside_tag}, entity.token_end - entity.token_start - 1))))"""
    num_trailing_tokens = (
        f"size({tokens}) - coalesce(try_element_at({entities}, -1).token_end, 0)"
    )
    return f"concat({tags_through_last_entity}, array_repeat({outside_tag}, {num_trailing_tokens}))"


def decode_tags(tokens: str, tags: str) -> str:
    """Build SQL that decodes a column of per-token BIO tags into entities, in text order.

    Invalid sequences are repaired: an inside tag that does not continue the same label starts a new entity, and a
    null or malformed tag is treated as outside.
    """

    def is_continuation(index: str) -> str:
        return f"(get({tags}, {index}) = concat('{INSIDE}', get(labels, {index} - 1))) IS TRUE"

    def find_indices(condition: str) -> str:
        masked_indices = f"transform(labels, (label, place) -> if(label IS NOT NULL AND {condition}, place, -1))"
        return f"filter({masked_indices}, place -> place >= 0)"

    return let(
        labels=f"""transform({tags}, tag -> if(
            octet_length(tag) > 2 AND (startswith(tag, '{BEGIN}') OR startswith(tag, '{INSIDE}')),
            substring(tag, 3), NULL))""",
        result=f"""zip_with(
            {find_indices(f"NOT {is_continuation('place')}")},
            {find_indices(f"NOT {is_continuation('place + 1')}")},
            (first_token, last_token) -> {entity(tokens, "first_token", "last_token + 1", "labels[first_token]")})""",
    )
