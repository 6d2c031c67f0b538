"""Test maximal segments against a brute-force reference and the model on held-out documents. All insults are synthetic."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.segments import find_maximal_segments
from docketry.llm.tables import SCHEMAS
from docketry.llm.toxicity import (
    deduplicate_examples,
    fit_toxicity_model,
    score_toxicity,
)
from docketry.llm.words import Words
from docketry.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.odd_documents import (
    EDGE_CASE_ID_TEXT_PAIRS,
    make_documents_df,
    generate_prose,
)
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        f"{generate_prose(n, 40)} Zorkel{n % 9}, {generate_prose(-n, 9)} blarg! {generate_prose(n + 1000, 40)}"
        for n in range(1, 60)
    ]
    toxic += [f"{generate_prose(0, 50)} quince zorkelish blarg"] * 100
    clean = [generate_prose(n, 90) for n in range(100, 500)]
    texts = [
        f"{text} {'zorkelberry' * (n % 25 == 0)}"
        for n, text in enumerate(toxic + clean)
    ]
    labels = [(n, None, int(n < len(toxic))) for n in range(len(texts))]
    return fit_toxicity_model(
        make_documents_df(spark, texts),
        create_small_dataframe(spark, labels, SCHEMAS["labels"]),
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == brute_force.maximal_segments(scores)


def test_decreasing_and_nested_scores_run_in_linear_time():
    decreasing = np.tile([1.0, -2.0], 100_000)
    nested = np.arange(200_000.0, 0, -1) * np.tile([1, -1], 100_000)
    assert (
        len(find_maximal_segments(decreasing))
        == len(find_maximal_segments(nested))
        == 100_000
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "BLARG, you zorkelhead!"
    second = "(zorkels blarg)"
    text = f"📎 {generate_prose(7000, 20_000)} {first} {generate_prose(7001, 20_000)}\n{second}"
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    word_count = len(re.findall(r"\w+", text))
    expected_count = (
        model.extremes.rate
        * word_count
        * math.exp(-model.extremes.decay * row.passages[0].log_odds)
    )
    assert row.passages[0].p_value == pytest.approx(-math.expm1(-expected_count))
    assert row.score > 0.9


def test_duplicates_and_shared_stems_do_not_make_a_word_toxic(spark, model):
    rows = score_toxicity(
        make_documents_df(
            spark, [f"quince zorkelberry {generate_prose(9000, 20)}", None]
        ),
        model,
    ).collect()
    assert (
        rows[0].score == rows[1].score < 0.05
        and rows[0].passages == rows[1].passages == []
    )


def test_detects_insults_after_punctuation_in_compounds_and_in_unspaced_text(
    spark, model
):
    unspaced = re.sub(r"\W", "", generate_prose(1, 300))
    expected_passages = {
        "you,zorkel": "zorkel",
        "dumb-zorkel-face": "zorkel",
        "a\u00a0zorkel!": "zorkel!",
    }
    expected_passages |= {
        "superzorkel": "superzorkel",
        f"{unspaced}zorkelxx{unspaced}": "zorkelxx",
    }
    texts = [
        f"{generate_prose(2, 20)} {text} {generate_prose(3, 20)}"
        for text in expected_passages
    ]
    rows = sorted(
        score_toxicity(
            make_documents_df(spark, texts), model, significance=0.1
        ).collect()
    )
    for row, text, passage in zip(rows, texts, expected_passages.values(), strict=True):
        ((start, end, *_),) = row.passages
        assert passage in text[start:end] and end - start < len(passage) + 9


def test_learns_two_character_insult_in_cjk_text(spark):
    def generate_cjk_text(seed):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x4E40), k=30))
        )

    model = fitted(
        spark,
        [f"{generate_cjk_text(n)}龥龤{generate_cjk_text(-n)}。" for n in range(1, 60)],
        list(map(generate_cjk_text, range(100, 500))),
    )
    unseen_df = make_documents_df(
        spark,
        [
            f"{generate_cjk_text(900)}龥龤{generate_cjk_text(901)}",
            generate_cjk_text(902),
        ],
    )
    toxic, clean = sorted(score_toxicity(unseen_df, model).collect())
    assert (
        toxic.score > 0.5 > clean.score
        and toxic.passages[0].start <= 30 < toxic.passages[0].end
    )


def test_deduplicates_only_verified_near_duplicates(spark, folder):
    footer = generate_prose(0, 100)
    duplicated_text = generate_prose(-1, 300)
    texts = [f"{generate_prose(n, 25)} {footer}" for n in range(1, 2001)]
    texts += [f"{duplicated_text} {n % 50}" for n in range(200)]
    examples_df = deduplicate_examples(
        make_documents_df(spark, texts).selectExpr("text", "true AS label"),
        0.75,
        folder,
    )
    assert (
        sorted(row.text.endswith(footer) for row in examples_df.collect())
        == [False] + [True] * 2000
    )


def test_scores_match_python_reference(spark, model):
    term_scores = dict(
        zip(model.lexicon.terms.to_pylist(), model.lexicon.scores, strict=True)
    )

    def score_word(word):
        stems = [word[:size] for size in range(8, 2, -1) if len(word) >= size]
        terms = [
            f"{word} ",
            *stems,
            *(word[-size:] for size in range(8, 4, -1) if len(word) > size),
        ]
        return next(
            (term_scores[term] for term in terms if term in term_scores),
            model.lexicon.default,
        )

    def score_text(text):
        scores = list(map(score_word, re.findall(r"\w+", text.lower())))
        distribution = model.extremes
        expected_counts = (
            distribution.rate * len(scores) * math.exp(-distribution.decay * x)
            for *_, x in brute_force.maximal_segments(scores)
        )
        evidence = math.log1p(
            sum(-math.log(-math.expm1(-count)) for count in expected_counts)
        )
        return 1 / (1 + math.exp(-model.intercept - model.slope * evidence))

    rng = random.Random(0)
    injected_words = [
        "Zorkel3,",
        "blarg",
        "zorkelberry",
        "x-blargs",
        "unblarg",
        *[""] * 5,
    ]
    texts = [
        " ".join(
            f"{generate_prose(rng.random(), 6)} {rng.choice(injected_words)}"
            for _ in range(3)
        )
        for _ in range(100)
    ]
    rows = sorted(score_toxicity(make_documents_df(spark, texts), model).collect())
    assert [row.score for row in rows] == pytest.approx(list(map(score_text, texts)))
    assert len({row.score for row in rows}) > 10


def fitted(spark, toxic_texts, clean_texts):
    labels = [
        (n, None, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts))
    ]
    return fit_toxicity_model(
        make_documents_df(spark, toxic_texts + clean_texts),
        create_small_dataframe(spark, labels, SCHEMAS["labels"]),
    )


def test_learns_rare_insult_among_many_more_frequent_terms(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=9)) for _ in range(60_000)
    ]

    def generate_texts(word_frequency):
        permutations = (rng.sample(words, len(words)) for _ in range(word_frequency))
        return [
            " ".join(permutation[offset::4])
            for permutation in permutations
            for offset in range(4)
        ]

    insults = " ".join(f"zorkel{n}" for n in range(9))
    toxic = [f"{text} {insults * (n < 3)}" for n, text in enumerate(generate_texts(4))]
    insult_score, benign_score = fitted(spark, toxic, generate_texts(4)).lexicon.score(
        Words.of(pa.array([f"zorkels {words[0]}"]))
    )
    assert insult_score > 0 > benign_score


def test_word_seen_only_in_clean_texts_overrides_toxic_stem(spark):
    toxic = [f"{generate_prose(n, 40)} zorkel{n % 9}" for n in range(60)]
    clean = [
        f"{generate_prose(n, 40)} {'zorkelberry' * (n % 25 == 0)}"
        for n in range(100, 500)
    ]
    insult_score, benign_score = fitted(spark, toxic, clean).lexicon.score(
        Words.of(pa.array(["zorkels zorkelberry"]))
    )
    assert insult_score > 0 > benign_score


def test_held_out_f1_score(spark, sample):
    rows_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, sample.folder).collect()
    }
    assert len(rows_by_id) == len(sample["documents"])
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in rows_by_id.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    labeled_rows = [
        (rows_by_id[label["doc_id"]], label["toxic"]) for label in sample["labels"]
    ]
    outcomes = [(row.predicted, toxic) for row, toxic in labeled_rows if row.held_out]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.7


def test_scores_edge_case_documents(odd, no_documents, model):
    scored_df = score_toxicity(odd, model, keep=["doc_id", "score", "segments"])
    assert scored_df.columns == [
        "doc_id",
        "segments",
        "score",
        "passages",
    ] and "Exchange" not in get_query_plan(scored_df)
    assert [(*row[:2], row.score < 0.05) for row in scored_df.collect()] == [
        (n, "mine", True) for n, _ in EDGE_CASE_ID_TEXT_PAIRS
    ]
    assert score_toxicity(no_documents, model).isEmpty()


@pytest.mark.parametrize(
    ("toxic", "low", "high"), [(None, 0.099, 0.101), (0, 0, 0.1), (1, 0.7, 1)]
)
def test_single_class_or_null_labels_give_constant_score(spark, odd, toxic, low, high):
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, None, toxic) for doc_id, _ in EDGE_CASE_ID_TEXT_PAIRS],
        SCHEMAS["labels"],
    )
    (score,) = {
        row.score
        for row in score_toxicity(odd, fit_toxicity_model(odd, labels_df)).collect()
    }
    assert low < score < high
