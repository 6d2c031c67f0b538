"""Tests for packing documents into tiered context windows, using exact round trips against the tokenizer."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.encoders import load_tokenizer
from docketry.llm.packing import ID_TYPE, PackingSettings, pack_documents
from docketry.llm.tier_packing import Piece, pack_pool
from docketry.llm.vocabularies import read_vocabulary
from tests.llm.odd_documents import (
    EDGE_CASE_ID_TEXT_PAIRS,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, get_query_plan

TIERS = (8, 16, 64)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_tokenizer(read_vocabulary("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(sequences):
    """Yield (doc_id, doc_tokens, position, token) for each token, asserting that pieces are contiguous from offset 0."""
    for row in sequences:
        ids = np.frombuffer(row.token_ids, ID_TYPE).tolist()
        lengths = [piece.length for piece in row.pieces]
        assert [*(piece.offset for piece in row.pieces), len(ids)] == list(
            accumulate(lengths, initial=0)
        )
        assert (row.n_tokens, row.attention_cost) == (
            len(ids),
            sum(length**2 for length in lengths),
        )
        assert len(ids) <= row.window
        for piece in row.pieces:
            piece_tokens = enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
            yield from (
                (piece.doc_id, piece.doc_tokens, position, token)
                for position, token in piece_tokens
            )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 200), max_size=60), st.booleans())
def test_pack_pool_assigns_each_token_exactly_once(lengths, close_gaps):
    windows = list(pack_pool(lengths, TIERS, close_gaps))
    pieces = [piece for _, window_pieces in windows for piece in window_pieces]
    covered = sorted(
        (piece.item, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert covered == [
        (item, position)
        for item, length in enumerate(lengths)
        for position in range(length)
    ]
    gaps = [
        size - sum(piece.length for piece in window_pieces)
        for size, window_pieces in windows
    ]
    assert min(gaps, default=0) >= 0 and all(piece.length > 0 for piece in pieces)
    if close_gaps:
        assert not any(gaps[:-1])
    else:
        assert len(pieces) == sum(-(-length // TIERS[-1]) for length in lengths)


def test_long_windows_backfill_from_shorter_tiers_and_prefer_last_item_on_ties():
    assert list(pack_pool([5, 12, 12, 50, 2, 3], TIERS, close_gaps=True)) == [
        (64, [Piece(50, 3, 0), Piece(12, 2, 0), Piece(2, 4, 0)]),
        (16, [Piece(12, 1, 0), Piece(3, 5, 0), Piece(1, 0, 0)]),
        (8, [Piece(4, 0, 1)]),
    ]


def test_edge_case_documents_round_trip(odd, folder, ids_of):
    sequences = (
        pack_documents(odd, folder, settings=PackingSettings(pool_tokens=3000))
        .sequences()
        .collect()
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ID_TEXT_PAIRS]
    expected = [
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    ]
    assert_same_rows(unpack_token_ids(sequences), expected)
    unfinished_count = (folder / "pooled").read_table().where("NOT finished").count()
    assert sum(row.n_tokens < row.window for row in sequences) < unfinished_count / 2


def test_empty_input_produces_no_windows(no_documents, folder):
    assert pack_documents(no_documents, folder).pieces().collect() == []


def test_steps_use_single_tier_and_balance_device_load(spark, folder):
    docs_df = make_documents_df(
        spark,
        [
            generate_prose(seed, seed % 9 + seed % 4 * (seed % 11))
            for seed in range(1500)
        ],
    ).coalesce(2)
    packed = pack_documents(
        docs_df,
        folder,
        settings=PackingSettings((16, 32, 128), devices=4, close_gaps=False),
    )
    sequences = packed.sequences().collect()
    rows_by_step = defaultdict(list)
    assert all(
        piece.length == piece.doc_tokens
        for row in sequences
        for piece in row.pieces
        if piece.doc_tokens <= 128
    )
    for row in sequences:
        rows_by_step[row.step].append(row)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sorted(rows_by_step) == list(range(len(rows_by_step)))
    assert all(len({row.window for row in rows}) == 1 for rows in rows_by_step.values())
    assert len({rows_by_step[step][0].window for step in range(12)}) > 1

    partial_step_tiers = []
    idle_cost = 0
    total_cost = 0
    for rows in rows_by_step.values():
        if Counter(row.device for row in rows) != dict.fromkeys(
            range(4), 128 // rows[0].window
        ):
            partial_step_tiers.append(rows[0].window)
        loads = [
            sum(row.attention_cost for row in rows if row.device == device)
            for device in range(4)
        ]
        idle_cost = idle_cost + 4 * max(loads) - sum(loads)
        total_cost = total_cost + sum(loads)
    assert len(partial_step_tiers) == len(set(partial_step_tiers))
    assert idle_cost < 0.03 * total_cost


def test_packed_sequences_query_covers_all_documents_with_minimal_padding(
    spark, sample, ids_of
):
    pieces_df = queries.packed_sequences(spark, sample.folder)
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), ID_TYPE)
        for row in sample["documents"]
    }
    pieces = pieces_df.collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(size not in (512, 1024, 2048) for size in sequence_lengths.values()) <= 1
    assert not any(
        "token_ids" in node
        for node in get_query_plan(pieces_df).split("\n\n")
        if ") Exchange" in node
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"tiers": ()},
        {"tiers": (8, 4)},
        {"tiers": (3, 8)},
        {"devices": 0},
        {"end_id": -1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        PackingSettings(**wrong)
