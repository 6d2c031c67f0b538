"""Tests for the line-labelling CRF (checked against exhaustive enumeration) and the quality rules built on it."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from docketry.llm import queries
from docketry.llm.line_crf import LineModel, Observations, forward_backward
from docketry.llm.line_features import WORD_BUCKETS
from docketry.llm.quality import (
    UNTRAINED_MODEL,
    assess_quality,
    drop_low_quality,
    fit_line_model,
)
from docketry.llm.tables import SCHEMAS, read_table
from docketry.session import create_small_dataframe
from tests.llm.brute_force import compute_base_quality, split_words
from tests.llm.odd_documents import (
    EDGE_CASE_ID_TEXT_PAIRS,
    PROSE_IDS,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, get_query_plan

NEUTRAL_MODEL = LineModel((0.0, 0.0), ((0.0, 0.0), (0.0, 0.0)))
# Synthetic boilerplate in four languages, each line with a placeholder for the site name.
BOILERPLATE_TEMPLATES = [
    *(
        "Sign in to your {} account.",
        "Share this {} page with a friend.",
        "Back to the top of {}.",
    ),
    *(
        "Die Webseite {} verwendet Cookies.",
        "Alle Rechte {} vorbehalten.",
        "Abonnieren Sie den Newsletter von {}.",
    ),
    *(
        "Le site {} utilise des témoins.",
        "Tous droits réservés à {}.",
        "Abonnez-vous à la lettre de {}.",
    ),
    *(
        "El sitio {} utiliza galletas.",
        "Todos los derechos reservados por {}.",
        "Suscríbase al boletín de {}.",
    ),
]


def brute_force_content_share(text, model):
    """Compute the reference content share using word-by-word feature extraction and Viterbi decoding."""
    lines = [
        (line, words)
        for line in (text or "").split("\n")
        if (words := split_words(line))
    ]
    all_words = split_words(text)
    ngrams = [
        tuple(all_words[start : start + 5]) for start in range(len(all_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    notice_pattern = r"(?i)all rights reserved|©|(licensed|released) under"
    paths, seen_lines, word_offset = (), set(), 0
    for line, words in lines:
        n_words, n_chars = len(words), sum(map(len, words))
        predicates = [
            lambda word: bool(re.search("[#*$%&|<>]", word)),
            lambda word: not any(map(str.isalpha, word)),
        ]
        predicates += [str.isupper, str.istitle, lambda word: word.endswith("!")]
        features = [1, min(math.log(n_words, 30), 1), min(n_chars / n_words / 12, 1)]
        features += [
            sum(map(predicate, words)) / n_words for predicate in predicates
        ] + [sum(a == b for a, b in pairwise(words)) / n_words]
        features += [
            len(
                repeated_positions.intersection(
                    range(word_offset, word_offset + n_words)
                )
            )
            / n_words,
            line in seen_lines,
        ]
        features += [
            line.rstrip().endswith((".", "?")),
            min(20 * len(re.findall(notice_pattern, line)) / n_words, 1),
        ]
        buckets = (
            xxh3_64_intdigest(word.lower().strip(string.punctuation).encode())
            % WORD_BUCKETS
            for word in words
        )
        emission = np.dot(features, model.weights) + sum(
            model.word_weights[bucket] for bucket in buckets
        ) / math.sqrt(n_words)
        (content_score, content_path_chars), (
            boilerplate_score,
            boilerplate_path_chars,
        ) = (
            max(
                (
                    (path[0] + transition[label], path[1])
                    for path, transition in zip(paths, model.transitions)
                ),
                default=(0, 0),
            )
            for label in (0, 1)
        )
        paths = (content_score, content_path_chars + n_chars), (
            boilerplate_score + emission,
            boilerplate_path_chars,
        )
        seen_lines.add(line)
        word_offset += n_words
    return max(paths)[1] / sum(map(len, all_words)) if paths else 0


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=1 + seed % 7)
    transitions = rng.normal(size=(2, 2))
    labellings = list(product([0, 1], repeat=len(emissions)))
    potentials = np.exp(
        [
            emissions @ labels + sum(transitions[pair] for pair in pairwise(labels))
            for labels in labellings
        ]
    )
    assert LineModel((), transitions.tolist()).viterbi(emissions.tolist()) == list(
        labellings[potentials.argmax()]
    )
    log_partition, marginals, transition_counts = forward_backward(
        emissions[None], transitions
    )
    assert log_partition == pytest.approx(math.log(potentials.sum()))
    assert marginals[0] == pytest.approx(potentials @ labellings / potentials.sum())
    assert transition_counts[0, 1] == pytest.approx(
        potentials
        @ [list(pairwise(labels)).count((0, 1)) for labels in labellings]
        / potentials.sum()
    )


def test_viterbi_prefers_content_on_ties():
    assert NEUTRAL_MODEL.viterbi([0.0, 1.0, 0.0, 0.0]) == [False, True, False, False]


def test_training_learns_emission_and_transition_weights():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.random((200, 3)) < 0.5, 6, axis=1)
    features = np.stack(
        [
            2.0 * labels - 1 + rng.normal(size=labels.shape),
            rng.normal(size=labels.shape),
        ],
        axis=-1,
    )
    observations = Observations(
        features[:100].reshape(-1, 2), np.ones(1800, int), np.zeros(1800, int)
    )
    model = NEUTRAL_MODEL.fitted(
        observations, labels[:100].ravel(), np.tile([1, 6, 11], 100), buckets=1
    )
    decoded = [
        model.viterbi((doc_features @ model.weights).tolist())
        for doc_features in features[100:]
    ]
    assert (decoded == labels[100:]).mean() > (
        (features[100:, :, 0] > 0) == labels[100:]
    ).mean() + 0.05


def test_predictions_match_reference_and_generalize_to_held_out_labels(spark, sample):
    docs_df = read_table(spark, sample.folder, "documents")
    model = fit_line_model(
        docs_df, read_table(spark, sample.folder, "labels").where("doc_id % 2 = 0")
    )
    rows_by_id = {row.doc_id: row for row in assess_quality(docs_df, model).collect()}
    for doc in sample["documents"]:
        expected_share, row = (
            brute_force_content_share(doc["text"], model),
            rows_by_id[doc["doc_id"]],
        )
        assert row.content_share == pytest.approx(expected_share)
        assert row.kept == (
            expected_share >= model.min_content_share
            and not compute_base_quality(doc["text"])[-1]
        )
    predictions = {
        doc_id: row.kept for doc_id, row in rows_by_id.items() if not row.base_failed
    }
    for quality in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in sample["labels"]
            if row["doc_id"] % 2 and row["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in held_out_ids
                    if doc_id in predictions
                ]
            )
            >= 0.9 + 0.09 * quality
        )
    assert model != UNTRAINED_MODEL


def test_document_quality_query_matches_reference_base_metrics(spark, sample):
    rows = queries.document_quality(spark, sample.folder).collect()
    expected = [
        (doc["doc_id"], *compute_base_quality(doc["text"]))
        for doc in sample["documents"]
    ]
    assert_same_rows((row[:7] for row in rows), expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_filters_documents_by_content_share(spark):
    header = "Home | News | Sport | Weather | Contact\n\n"
    footer = "\nWe use cookies.\n© 2020 All rights reserved."
    rows = assess_quality(
        make_documents_df(
            spark, [header + generate_prose(0, n_words) + footer for n_words in (54, 8)]
        )
    ).collect()
    assert [(row.kept, row.boilerplate_lines) for row in sorted(rows)] == [
        (True, [0, 4, 5]),
        (False, [0, 3, 4]),
    ]


def test_extra_word_does_not_reclassify_boilerplate_as_content(spark):
    notices = [
        f"We use cookies {' '.join(generate_prose(0, n_words).split())}"
        for n_words in (17, 18, 25, 400)
    ]
    assert [
        row.kept
        for row in sorted(assess_quality(make_documents_df(spark, notices)).collect())
    ] == [False] * 3 + [True]


def test_learns_multilingual_boilerplate_from_document_frequency(spark):
    rng = random.Random(0)
    duplicated_text = generate_prose(-1, 90)

    def make_page(seed, site):
        header, *footer = (
            template.format(site) for template in rng.sample(BOILERPLATE_TEMPLATES, 3)
        )
        return "\n".join([header, generate_prose(seed, rng.randint(36, 54)), *footer])

    good_texts = [
        make_page(seed, rng.choice(["Alfa", "Bravo", "Delta"])) for seed in range(300)
    ]
    good_texts += [
        f"{duplicated_text}\n{generate_prose(seed, 9)}" for seed in range(300, 400)
    ]
    bad_texts = [
        generate_prose(seed, 40).upper().replace(" ", "!! ") for seed in range(400, 420)
    ]
    labels_df = create_small_dataframe(
        spark,
        [(i, int(i < len(good_texts)), 0) for i in range(len(good_texts + bad_texts))],
        SCHEMAS["labels"],
    )
    model = fit_line_model(make_documents_df(spark, good_texts + bad_texts), labels_df)

    boilerplate_texts = [
        "\n".join(BOILERPLATE_TEMPLATES[start : start + 3]).replace("{}", "Zulu")
        for start in range(0, 12, 3)
    ]
    held_out_texts = [
        *boilerplate_texts,
        duplicated_text,
        *(make_page(seed, "Zulu") for seed in range(1000, 1020)),
    ]
    rows = sorted(
        assess_quality(make_documents_df(spark, held_out_texts), model).collect()
    )
    expected = [(False, [0, 1, 2])] * 4 + [(True, [])] + [(True, [0, 3, 4])] * 20
    assert [(row.kept, row.boilerplate_lines) for row in rows] == expected


def test_handles_edge_case_documents_and_empty_input(spark, odd, no_documents):
    labels_df = create_small_dataframe(
        spark,
        [(50, 1, 0), (50, 0, 0), (None, 1, 0), (8, None, 0), (-3, 0, 0)],
        SCHEMAS["labels"],
    )
    assert (
        fit_line_model(odd, labels_df)
        == fit_line_model(no_documents, labels_df)
        == UNTRAINED_MODEL
    )
    assessed_df = assess_quality(odd, keep=["doc_id", "kept"])
    assert_same_rows(
        (row[:7] for row in assessed_df.collect()),
        [
            (doc_id, *compute_base_quality(text))
            for doc_id, text in EDGE_CASE_ID_TEXT_PAIRS
        ],
    )
    assert_same_rows(
        drop_low_quality(odd).collect(),
        [row for row in odd.collect() if row.doc_id in PROSE_IDS],
    )
    assert "Exchange" not in get_query_plan(assessed_df)
    assert assess_quality(no_documents).isEmpty()
