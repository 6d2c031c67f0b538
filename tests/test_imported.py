"""Tests for tagging with an imported ONNX model, compared with running inference on one text at a time."""

import json
from itertools import product

import numpy as np
import onnxruntime
import pytest

from docketry.cli import main
from docketry.operators.analysis import Rules, build_tagged_records
from docketry.operators.corpus import with_decoded_entities
from docketry.queries import tagging
from docketry.session import create_small_dataframe
from docketry.tagger import imported
from docketry.tagger.imported import ImportedTagger
from docketry.tagger.reading import split_text_sql, read
from tests.brute_force import annotations, feed_results
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def files(tables):
    return {row["file_name"]: row["content"] for row in tables["tagger_model"]}


@pytest.fixture(scope="module")
def spans(tables, files):
    session = onnxruntime.InferenceSession(files["model.onnx"])
    tag_names = json.loads(files["meta.json"])["tags"]
    vocabulary = json.loads(files["vocab.json"])

    def predict_spans(text):
        if not (tokens := annotations.tokens(text)):
            return []
        token_attributes = [annotations.attributes(token.text) for token in tokens]
        ids = [
            [vocabulary[name].get(value, 1) for name, value in token.items()]
            for token in token_attributes
        ]
        return annotations.decoded(
            tokens,
            [
                tag_names[tag]
                for tag in session.run(None, {"ids": [ids]})[0][0].argmax(1)
            ],
        )

    return {
        row["row_id"]: predict_spans(row["text"]) for row in tables["sentence_texts"]
    }


def test_windowed_inference_matches_per_text_inference(
    spark, tables, spans, monkeypatch
):
    monkeypatch.setattr(imported, "_TOKENS_PER_CALL", 97)
    texts = feed_results.texts(tables)
    expected = [
        (row_id, *span, text[span[0] : span[1]])
        for row_id, text in texts
        for span in spans[row_id]
    ]
    assert_same_rows(
        tagging.predict_with_imported_model(spark, tables.folder).collect(), expected
    )


def test_published_ranges_include_their_source(spark, tables, spans):
    expected = []
    for row, rule_record in zip(
        tables["sentence_texts"], feed_results.analyze_sentences(tables), strict=True
    ):
        tagger_ranges = [
            *feed_results.compute_day_ranges(row["text"], spans[row["row_id"]]),
            None,
            None,
        ]
        ranges = []
        for offset in (0, 2, 4):
            candidates = (*tagger_ranges[offset : offset + 2], "tagger"), (
                *rule_record[3 + offset : 5 + offset],
                "rules",
            )
            ranges += next(
                (candidate for candidate in candidates if candidate[0] is not None),
                [None] * 3,
            )
        expected.append((*rule_record[:3], *ranges, ranges[1], *rule_record[-5:]))
    assert {row[5] for row in expected} == {"tagger", "rules", None}
    assert_same_rows(
        tagging.publish_sentence_records(spark, tables.folder).collect(), expected
    )


def test_cli_tags_texts_with_imported_model(spark, tmp_path, files):
    (tmp_path / "best model").mkdir()
    for name, content in files.items():
        (tmp_path / "best model" / name).write_bytes(content)
    texts_df = create_small_dataframe(
        spark, [(1, None), (2, " " * 5000 + "JAIL 30 DAYS")], "id int, wording string"
    )
    texts_df.write.parquet(f"{tmp_path}/texts")
    options = ["--model", f"{tmp_path}/best model", "--text-column", "wording"]
    main(["tag-imported", f"{tmp_path}/texts", f"{tmp_path}/entities", *options])
    expected = [
        (2, 5000, 5004, "CONFINEMENT", "JAIL"),
        (2, 5005, 5012, "CONFINEMENT_DURATION", "30 DAYS"),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/entities").collect(), expected)


def test_load_raises_on_missing_model_files(folder):
    folder.write_json("meta.json", {})
    with pytest.raises(FileNotFoundError, match="vocab.json, model.onnx"):
        ImportedTagger.load(folder)


def test_decoding_invalid_tag_sequences_matches_sql(spark):
    tag_names = ["I-A", "O", "B-A", "I-B", "I-", "X-A", None]
    sequences = [(), *product(range(len(tag_names)), repeat=3), ()]
    rows = [
        (" é  12;" if tags else "", [tag_names[tag] for tag in tags])
        for tags in sequences
    ]
    decoded_df = with_decoded_entities(
        create_small_dataframe(spark, rows, "text string, tags array<string>")
    )
    table = decoded_df.selectExpr(
        "entities", f"{split_text_sql('text')} AS cut"
    ).toArrow()
    (batch,) = read(table["cut"].combine_chunks())
    actual = imported._decode_entities(
        batch, np.array([tag for tags in sequences for tag in tags]), tag_names
    )
    assert actual.to_pylist() == table["entities"].to_pylist()


def test_rule_fallback_runs_only_when_tagger_range_is_missing(spark):
    class RaisingRules(Rules):
        def term_days(self, text):
            return f"if(startswith({text}, 'JAIL'), raise_error('searched again'), {super().term_days(text)})"

    entities = [{"start": 5, "end": 12, "label": "CONFINEMENT_DURATION"}]
    schema = "id int, text string, entities array<struct<start: int, end: int, label: string>>"
    tagged_df = create_small_dataframe(
        spark, [(1, "JAIL 30 DAYS", entities), (2, "PROB 30 DAYS", entities)], schema
    )
    columns = (
        "id",
        "confinement_min_days",
        "confinement_source",
        "probation_min_days",
        "probation_source",
    )
    expected = [(1, 30, "tagger", None, None), (2, 30, "tagger", 30, "rules")]
    assert_same_rows(
        build_tagged_records(tagged_df, rules=RaisingRules())
        .select(*columns)
        .collect(),
        expected,
    )
