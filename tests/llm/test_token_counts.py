"""Tests for chunked tokenization, checked against encoding each text in a single pass."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.token_counts import ChunkedEncoder, count_tokens
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.odd_documents import EDGE_CASE_ID_TEXT_PAIRS, generate_prose
from tests.support import assert_same_rows, get_query_plan

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "'ll",
    "'",
    "l",
    "re",
    "📎",
    "通訳",
    "é",
    "́",
    "İ",
    "12",
    "!!",
    "word",
]
FRAGMENTS += ["\n", " ", "a" * 30, " " * 25, *[" "] * 5]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=60, max_size=200),
    st.integers(1, 80),
    st.integers(1, 70),
)
def test_chunked_encoding_matches_full_text_encoding(
    name, fragments, chunk_size, overlap
):
    text = "".join(fragments)
    encoder = ChunkedEncoder(tokenizer(name), chunk_size, overlap)
    assert sum(encoder.runs(text), []) == token_ids(name, text)
    assert encoder.count(pa.array([text]))[0].tolist() == [len(token_ids(name, text))]


def test_overlap_grows_for_long_word_then_shrinks():
    text = f"{generate_prose(0, 100)} {'ab' * 2000} {generate_prose(1, 3000)}"
    runs = list(ChunkedEncoder(tokenizer(BYTE_LEVEL), 500, 100).runs(text))
    assert sum(runs, []) == token_ids(BYTE_LEVEL, text)
    assert (
        max(map(len, runs[:3])) > 1000
        and max(map(len, runs[3:])) < 300
        and len(runs) > 20
    )


def test_document_token_counts_query_matches_reference(spark, sample):
    counts = [
        (doc, len(token_ids(BYTE_LEVEL, doc["text"]))) for doc in sample["documents"]
    ]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc, count in counts
    ]
    rows = queries.document_token_counts(spark, sample.folder).collect()
    assert_same_rows((row[:4] for row in rows), expected)
    assert max(row.n_chunks for row in rows) > 2


def test_handles_edge_case_documents_and_empty_input(odd, no_documents):
    counts_df = count_tokens(odd, keep=["doc_id", "a.b", "N_TOKENS"])
    expected = [
        (doc_id, "mine", len((text or "").encode()), len(token_ids(BYTE_LEVEL, text)))
        for doc_id, text in EDGE_CASE_ID_TEXT_PAIRS
    ]
    assert_same_rows(counts_df.drop("n_chunks").collect(), expected)
    assert "Exchange" not in get_query_plan(counts_df)
    assert count_tokens(no_documents).isEmpty()
