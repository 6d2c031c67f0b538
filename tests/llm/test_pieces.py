"""Tests for the SentencePiece transducers, using the sentencepiece library as the reference."""

import random
import unicodedata

import pyarrow as pa
import pytest
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from docketry.llm import queries
from docketry.llm.character_map import CharacterMap
from docketry.llm.pieces import (
    MODEL_FILE,
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from docketry.llm.transducer import Transducer, parse_model
from docketry.llm.vocabularies import read_vocabulary
from docketry.session import create_small_dataframe
from tests.llm.brute_force import piece_processor
from tests.llm.odd_documents import EDGE_CASE_ID_TEXT_PAIRS
from tests.support import assert_same_rows, get_query_plan

USER_PIECES = ["<sep>", "<sep><sep>", "[ﬁle]", "\n\n"]
# Inputs that NFKC normalizes: ligatures, full-width forms, combining accents, Hangul jamo, unusual spaces and control characters.
NORMALIZATION_SAMPLES = [
    "\ufb01",
    "\uff21\uff11",
    "e\u0301",
    "A\u0323\u0302",
    "\u1112\u1161\u11ab",
    "\xa0",
    "\xa8",
    "\x01",
]


@pytest.fixture
def proto():
    return sentencepiece_model_pb2.ModelProto.FromString(read_vocabulary(MODEL_FILE))


def convert_to_unigram(proto):
    proto.trainer_spec.model_type, rng = proto.trainer_spec.UNIGRAM, random.Random(1)
    for entry in proto.pieces:
        entry.score = -rng.randrange(1, 2**18) / 2**15


def with_character_map(proto):
    proto.normalizer_spec.precompiled_charsmap = compile_character_map("nmt_nfkc")
    proto.normalizer_spec.remove_extra_whitespaces = True


def with_user_pieces(proto):
    for piece in USER_PIECES:
        proto.pieces.add(piece=piece, type=proto.SentencePiece.USER_DEFINED)


def without_byte_fallback(proto):
    proto.trainer_spec.byte_fallback = False
    del proto.pieces[3:259]


def compile_character_map(rule_name):
    serialized_model = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()
    return sentencepiece_model_pb2.ModelProto.FromString(
        serialized_model
    ).normalizer_spec.precompiled_charsmap


def assert_agrees_with_library(proto):
    rng = random.Random(0)
    pieces = [entry.piece.replace("▁", " ") for entry in proto.pieces]
    fragments = [
        *pieces,
        *["\n", "\t", " ", "  ", " " * 17, "\U00010348", "\x00", "aaa", "===", "é"]
        * 1000,
    ]
    fragments += [*USER_PIECES, *NORMALIZATION_SAMPLES, "\u01c5\n"] * 300
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(5000)]
    serialized_model = proto.SerializeToString()
    processor = SentencePieceProcessor(model_proto=serialized_model)
    model = parse_model(serialized_model)
    ids = PieceEncoder(model)(pa.array(texts))
    expected = processor.encode(texts, num_threads=1)
    assert PieceDecoder(model)(ids).to_pylist() == [
        processor.decode(piece_ids) for piece_ids in expected
    ]
    # Unigram paths with the same pieces in a different order have equal scores, so compare them sorted.
    canonicalize = list if model.is_bpe else sorted
    assert list(map(canonicalize, ids.to_pylist())) == list(map(canonicalize, expected))


@pytest.mark.parametrize(
    ("dummy_prefix", "squeeze"), [(True, False), (False, False), (True, True)]
)
def test_shortest_path_matches_bpe_segmentation(proto, dummy_prefix, squeeze):
    (
        proto.normalizer_spec.add_dummy_prefix,
        proto.normalizer_spec.remove_extra_whitespaces,
    ) = (dummy_prefix, squeeze)
    assert_agrees_with_library(proto)


def test_shortest_path_matches_most_likely_unigram_segmentation(proto):
    convert_to_unigram(proto)
    assert_agrees_with_library(proto)


def test_shortest_path_breaks_ties_by_longest_last_piece(proto):
    convert_to_unigram(proto)
    for entry in proto.pieces:
        entry.score = -1 if entry.piece in ("a", "b", "ab", "ba") else -9
    assert Transducer(parse_model(proto.SerializeToString())).shortest_path("aba") == [
        "a",
        "ba",
    ]


@pytest.mark.parametrize("is_unigram", [False, True])
@pytest.mark.parametrize(
    "change", [with_character_map, with_user_pieces, without_byte_fallback]
)
def test_model_variants_match_library(proto, change, is_unigram):
    if is_unigram:
        convert_to_unigram(proto)
    change(proto)
    assert_agrees_with_library(proto)


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_character_map_matches_library_normalization(proto, rules):
    spec = proto.normalizer_spec
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.escape_whitespaces = (
        compile_character_map(rules),
        False,
        False,
    )
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    characters = "".join(
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        "",
        characters,
        "\u0301".join(characters[:0x2000]),
        unicodedata.normalize("NFD", characters),
    ]
    assert CharacterMap(spec.precompiled_charsmap)(
        pa.array(texts)
    ).to_pylist() == processor.normalize(texts)


def test_edge_case_documents_match_library_with_all_model_options(odd, proto, tmp_path):
    for apply_option in (with_character_map, with_user_pieces, without_byte_fallback):
        apply_option(proto)
    (model_file := tmp_path / "changed.model").write_bytes(proto.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(model_file))
    decoded_df = decode_pieces(
        encode_pieces(odd, model_file), model_file, keep=["doc_id", "piece_ids"]
    )
    encoded = [
        (doc_id, processor.encode(text or ""))
        for doc_id, text in EDGE_CASE_ID_TEXT_PAIRS
    ]
    expected = [(doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in encoded]
    assert_same_rows(
        ((doc_id, tuple(ids), text) for doc_id, ids, text in decoded_df.collect()),
        expected,
    )


def test_remove_extra_whitespaces_strips_trailing_word_boundary_markers(proto):
    proto.normalizer_spec.remove_extra_whitespaces, texts = True, [
        "one ▁ ▁",
        "▁",
        "one▁ two",
    ]
    serialized_model = proto.SerializeToString()
    expected = SentencePieceProcessor(model_proto=serialized_model).encode(
        texts, num_threads=1
    )
    assert (
        PieceEncoder(parse_model(serialized_model))(pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_unsupported_model(proto):
    proto.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ValueError, match="no mark before words"):
        parse_model(proto.SerializeToString())


def test_document_pieces_query_matches_library(spark, sample):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_pieces(spark, sample.folder).collect()
    }
    for doc in sample["documents"]:
        ids = piece_processor().encode(doc["text"])
        assert rows_by_id[doc["doc_id"]][1:] == (ids, len(ids), True)


def test_edge_case_documents_round_trip(odd, no_documents):
    encoded_df = encode_pieces(odd, keep=["doc_id", "piece_ids"])
    decoded_df = decode_pieces(encoded_df, keep=["doc_id", "piece_ids", "lossless"])
    docs = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ID_TEXT_PAIRS]
    encode = piece_processor().encode
    expected = [
        (doc_id, tuple(encode(text)), "▁" not in text, text.replace("▁", " "))
        for doc_id, text in docs
    ]
    assert_same_rows(
        ((doc_id, tuple(ids), *rest) for doc_id, ids, *rest in decoded_df.collect()),
        expected,
    )
    assert "Exchange" not in get_query_plan(decoded_df)
    assert decode_pieces(encode_pieces(no_documents)).isEmpty()


def test_decode_handles_special_null_and_out_of_range_ids(spark):
    valid_ids = [[1, 264, 2], [0, 264], [3 + 0xE2, 3 + 0x82, 264], [3 + 0x20, 264], []]
    rows = [(ids, piece_processor().decode(ids)) for ids in valid_ids] + [
        (None, ""),
        ([None, -1, 264, 10**10], "a"),
    ]
    decoded_df = decode_pieces(
        create_small_dataframe(spark, rows, "piece_ids array<bigint>, wanted string"),
        keep=["wanted"],
    )
    assert_same_rows(decoded_df.collect(), [(text, text) for _, text in rows])
