"""Align annotated character spans to token boundaries and resolve overlaps between the resulting entities."""

from docketry.functions.spans import get_label, is_within_text
from docketry.functions.sql import let

_CANDIDATES_PER_BLOCK = 64
# BIO-style occupancy mask flags: a free token, the first token of a kept entity, and a continuation token.
_FREE, _FIRST, _FURTHER = ".", "B", "I"


def entity(
    tokens: str, token_start: str, token_end: str, label: str, **extra_fields: str
) -> str:
    """Build the ``struct<start, end, token_start, token_end, label>`` for a token range."""
    fields = {
        "start": f"{tokens}[{token_start}].start",
        "end": f"{tokens}[{token_end} - 1].end",
        "token_start": token_start,
        "token_end": token_end,
        "label": label,
        **extra_fields,
    }
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def align_spans(text: str, tokens: str, spans: str) -> str:
    """Convert each span to an entity covering the tokens it overlaps, preserving order. Arguments must be columns.

    Spans that lack offsets or a label, are out of bounds, or cover only whitespace are dropped. In addition to the
    ``entity`` fields, each result has its original ``span_index`` and a ``moved`` flag set if its offsets changed.

    A lookup table from each character to the first token ending after it is built once, so each span costs two
    lookups regardless of document length.
    """
    aligned_span = let(
        first_token="get(token_at, span.start)",
        last_token="get(token_at, span.end - 1)",
        stop_token=f"""CASE WHEN last_token IS NULL THEN size({tokens})
                            WHEN {tokens}[last_token].start < span.end THEN last_token + 1
                            ELSE last_token END""",
        result="if(first_token < stop_token, {}, NULL)".format(
            entity(
                tokens,
                "first_token",
                "stop_token",
                get_label("span"),
                span_index="span_index",
                moved=f"{tokens}[first_token].start != span.start OR {tokens}[stop_token - 1].end != span.end",
            )
        ),
    )
    is_valid = (
        f"{is_within_text('span', 'text_length')} AND {get_label('span')} IS NOT NULL"
    )
    return let(
        text_length=f"length({text})",
        token_at=f"""flatten(transform(
            {tokens}, (token, place) -> array_repeat(place, token.end - coalesce(get({tokens}, place - 1).end, 0))))""",
        result=f"""filter(
            transform({spans}, (span, span_index) -> if({is_valid}, {aligned_span}, NULL)),
            aligned -> aligned IS NOT NULL)""",
    )


def resolve_overlaps(entities: str) -> str:
    """Greedily select non-overlapping entities from the output of ``align_spans`` and return them in text order.

    Candidates are ranked by token count (descending), then start token, then list index. Each is kept unless it shares
    a token with an entity already kept, so a rejected candidate never blocks another. Labels are ignored.
    """
    kept_by_mask = let(
        occupancy=_build_occupancy_mask("ranked"),
        result=f"filter(ranked, (candidate, place) -> {_IS_KEPT})",
    )
    kept_entities = f"if(size(ranked) > {_CANDIDATES_PER_BLOCK}, {kept_by_mask}, {_resolve_overlaps_pairwise('ranked')})"
    resolved = let(ranked=_ranked("candidates"), result=f"sort_array({kept_entities})")
    # Fast path: skip ranking if the candidates are already sorted and non-overlapping.
    conflicts = "filter(candidates, (next, place) -> next.token_start < get(candidates, place - 1).token_end)"
    return let(
        candidates=entities,
        result=f"if(array_size({conflicts}) = 0, candidates, {resolved})",
    )


def overlap_resolution_flags(entities: str) -> str:
    """Return each aligned entity's span index, label, token range and whether ``resolve_overlaps`` ``kept`` it."""
    fields = ", ".join(
        f"candidate.{name}"
        for name in ("span_index", "label", "token_start", "token_end")
    )
    return let(
        ranked=_ranked(entities),
        occupancy=_build_occupancy_mask("ranked"),
        result=f"transform(ranked, (candidate, place) -> struct({fields}, {_IS_KEPT} AS kept))",
    )


def _ranked(entities: str) -> str:
    """Sort candidates by priority: token count (descending), then start token, then span index."""
    return f"""sort_array(transform({entities}, candidate -> named_struct(
        'negated_length', candidate.token_start - candidate.token_end,
        'token_start', candidate.token_start,
        'span_index', candidate.span_index,
        'entity', candidate))).entity"""


def _resolve_overlaps_pairwise(ranked: str) -> str:
    """Resolve overlaps in a small array of ranked candidates by comparing each with those already kept."""
    overlaps = (
        "other.token_start < next.token_end AND next.token_start < other.token_end"
    )
    return f"""aggregate({ranked}, slice({ranked}, 1, 0),
        (kept, next) -> if(exists(kept, other -> {overlaps}), kept, concat(kept, array(next))))"""


def _has_occupancy_flag(token_index: str, flag: str) -> str:
    return f"substring(occupancy, {token_index} + 1, 1) = binary('{flag}')"


def _build_occupancy_mask(ranked: str) -> str:
    """Build a mask, one byte per token, marking the tokens of the kept entities. Handles any number of candidates.

    A kept entity is never shorter than a later candidate, so any overlap includes the candidate's first or last token
    and only those two need checking. SQL values are immutable, so candidates are processed in blocks and the mask is
    copied once per block. Within a block, candidates whose tokens are still free are resolved pairwise.
    """
    block_size = _CANDIDATES_PER_BLOCK
    is_free = f"{_has_occupancy_flag('candidate.token_start', _FREE)} AND {_has_occupancy_flag('candidate.token_end - 1', _FREE)}"
    gap_start = "coalesce(get(won, place - 1).token_end, 0)"
    updated_prefix = f"""array_join(transform(won, (winner, place) -> concat(
        string(substring(occupancy, {gap_start} + 1, winner.token_start - {gap_start})),
        rpad('{_FIRST}', winner.token_end - winner.token_start, '{_FURTHER}'))), '')"""
    unchanged_suffix = (
        "substring(occupancy, coalesce(try_element_at(won, -1).token_end, 0) + 1)"
    )
    updated_mask = let(
        contenders=f"""filter(
            transform(sequence(first, least(first + {block_size - 1}, size({ranked}))), place -> get({ranked}, place)),
            candidate -> {is_free})""",
        won=f"sort_array({_resolve_overlaps_pairwise('contenders')})",
        result=f"concat(binary({updated_prefix}), {unchanged_suffix})",
    )
    return f"""aggregate(
        sequence(0, array_size({ranked}), {block_size}),
        binary(repeat('{_FREE}', array_max({ranked}.token_end))),
        (occupancy, first) -> {updated_mask})"""


# A candidate that starts at the first token of a kept entity was rejected only if that entity extends past the
# candidate's end, or if the previous candidate in the ranking has the same token range.
_IS_KEPT = f"""{_has_occupancy_flag("candidate.token_start", _FIRST)} AND NOT {_has_occupancy_flag("candidate.token_end", _FURTHER)}
    AND NOT (get(ranked, place - 1).token_start <=> candidate.token_start
             AND get(ranked, place - 1).token_end <=> candidate.token_end)"""
