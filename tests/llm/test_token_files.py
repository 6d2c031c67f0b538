"""Round-trip tests for patched frame-of-reference (PFOR) blocks and the token files that store them."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from docketry.llm import batches, queries
from docketry.llm.encoders import make_cached_encoder
from docketry.llm.pfor import pack_blocks, unpack_blocks
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.token_shards import ShardReader, ShardWriter
from tests.llm import brute_force
from tests.llm.odd_documents import (
    EDGE_CASE_ID_TEXT_PAIRS,
    make_documents_df,
    generate_prose,
)
from tests.llm.test_token_counts import BYTE_LEVEL, FRAGMENTS, WORD_LEVEL
from tests.support import assert_same_rows


def test_packed_block_matches_expected_bytes():
    values = np.array([1000, 1001] * 64)
    values[5] = 1000 + 0x203
    data, sizes = pack_blocks(values, 90)
    header = [0xE8, 3, 0, 0, 1, 1, 2]
    bit_plane = [0xAA] * 16
    exception = [5, 1, 1]
    assert (data.tolist(), sizes.tolist()) == ([*header, *bit_plane, *exception], [26])


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 6), st.sampled_from([0.1, 50, 90, 100]))
def test_blocks_of_any_bit_width_round_trip(seed, n_blocks, percentile):
    rng = np.random.default_rng(seed)
    bit_widths = np.where(
        rng.random((n_blocks, 128)) < 0.08, *rng.integers(0, 33, (2, n_blocks, 1))
    )
    values = rng.integers(0, 2**bit_widths).ravel()
    data, sizes = pack_blocks(values, percentile)
    assert (
        unpack_blocks(data, batches.lengths_to_offsets(sizes)[:-1]).tolist()
        == values.tolist()
    )


def test_shard_reader_supports_range_reads_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(0, 50_000, 1000)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, 90)
    for doc_id, token_ids in enumerate(np.split(ids, [3, 700])):
        writer.add(pa.array([doc_id]), np.array([len(token_ids)]), token_ids)
    writer.finish()
    content = stream.getvalue()
    for start, end in [(0, 1000), (127, 129), (128, 256), (999, 1000), (5, 5)]:
        assert (
            ShardReader(pa.BufferReader(content)).ids(start, end).tolist()
            == ids[start:end].tolist()
        )
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cached_encoder_matches_library(name):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice([*FRAGMENTS, *".,é", " ", "\x85"], rng.integers(12)))
        for _ in range(5000)
    ]
    expected = [brute_force.token_ids(name, text) for text in texts]
    assert (
        make_cached_encoder(brute_force.tokenizer(name))(pa.array(texts)).to_pylist()
        == expected
    )


def test_cached_encoder_falls_back_to_full_text_for_context_sensitive_tokenizer():
    tokenizer = Tokenizer.from_file(brute_force.vocabulary_path(BYTE_LEVEL))
    tokenizer.normalizer = normalizers.Strip()
    assert make_cached_encoder(tokenizer)(pa.array([" two words"])).to_pylist() == [
        tokenizer.encode(" two words").ids
    ]


def test_packed_token_ids_query_matches_reference(spark, sample):
    expected = brute_force.pack_documents(
        [(doc["doc_id"], doc["text"]) for doc in sample["documents"]]
    )
    assert_same_rows(queries.packed_token_ids(spark, sample.folder).collect(), expected)


def test_write_handles_edge_cases_and_rejects_existing_output(
    odd, no_documents, folder
):
    write_token_files(odd, folder / "odd")
    stored_df = read_token_files(folder / "odd", with_ids=False)
    assert_same_rows(
        stored_df.collect(), brute_force.pack_documents(EDGE_CASE_ID_TEXT_PAIRS)
    )
    write_token_files(no_documents, folder / "none")
    assert read_token_files(folder / "none").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(odd, folder / "none")


def test_shards_are_contiguous_and_orphan_files_are_ignored(spark, folder, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    texts = [generate_prose(seed, 50) for seed in range(100)]
    write_token_files(
        make_documents_df(spark, texts).repartition(7), folder, shard_tokens=1000
    )
    shard_paths = list(Path(folder.path).glob("*.pfor"))
    shutil.copy(shard_paths[0], shard_paths[0].with_stem("left-by-a-lost-executor"))
    rows = sorted(read_token_files(folder).collect())
    assert len(shard_paths) > 5
    assert [row[:4] for row in rows] == brute_force.pack_documents(enumerate(texts))
    assert [row.ids for row in rows] == [
        [*brute_force.token_ids(WORD_LEVEL, text), 1] for text in texts
    ]
