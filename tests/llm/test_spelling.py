"""Tests for spelling variant grouping, checked against brute-force edit enumeration. The test words are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries, spelling
from docketry.llm.fm_index import VocabularyIndex, build_suffix_array
from docketry.llm.spelling import group_spelling_variants, explode_words
from docketry.session import create_small_dataframe
from tests.llm.odd_documents import EDGE_CASE_ID_TEXT_PAIRS
from tests.support import assert_same_rows


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def find_word_neighbours(words):
    """Map each word to its neighbours at edit distance 1.

    Substitutions only try letters that occur at the same position in some word of equal length.
    """
    replacements = {}
    neighbours = {word: set() for word in words}
    for word in words:
        for position, letter in enumerate(word):
            replacements.setdefault((len(word), position), {""}).add(letter)
    for word in words:
        for position in range(len(word)):
            for letter in replacements[len(word), position] - {word[position]}:
                if (
                    candidate := word[:position] + letter + word[position + 1 :]
                ) in neighbours:
                    neighbours[word].add(candidate)
                    neighbours[candidate].add(word)
    return neighbours


def group_by_brute_force(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if n >= min_count and len(word or "") >= min_length
    }
    neighbours = find_word_neighbours(counts)
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            best if best and counts[best] >= 2 * counts[word] else None
        )
    for word, form in preferred_forms.items():
        root = word
        while preferred_forms[root]:
            root = preferred_forms[root]
        yield word, form, root, counts[word], len(neighbours[word]), counts.get(form)


def make_occurrences_df(spark, words):
    return create_small_dataframe(spark, [(word,) for word in words], "word string")


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=200))
def test_suffix_array_sorts_rotations(text):
    rotations = [
        text[start:] + text[:start]
        for start in build_suffix_array(np.array(text), len(text))
    ]
    assert rotations == sorted(
        text[start:] + text[:start] for start in range(len(text))
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("ab\x00📎", min_size=1, max_size=6),
        min_size=1,
        max_size=120,
        unique=True,
    )
)
def test_searching_both_halves_finds_each_edit_exactly_once(words):
    index = VocabularyIndex(pa.array(words))
    word_ids = np.tile(np.arange(len(words)), 2)
    starts = np.concatenate([0 * index.lengths, index.lengths // 2])
    ends = np.concatenate([index.lengths // 2, index.lengths])
    matches = index.one_edit_away(
        *(values[starts < ends] for values in (word_ids, starts, ends))
    )
    expected = [
        (word, other)
        for word, neighbours in find_word_neighbours(words).items()
        for other in neighbours
        if len(other) <= len(word)
    ]
    assert sorted(
        (words[word_id], words[other_id]) for word_id, other_id in zip(*matches)
    ) == sorted(expected)


def test_handles_ties_variant_chains_and_edge_case_words(spark):
    counts = {
        "colour": 3,
        "color": 6,
        "colon": 12,
        "melon": 7,
        "colony": 24,
        "colo": 99,
        "colob": 2,
    }
    counts |= {
        "tie_é": 8,
        "tie_z": 8,
        "tie_📎": 8,
        "tie_a": 4,
        "tie_b": 5,
        None: 5,
        "": 5,
    }
    counts |= {"a" * 3000: 9, "a" * 2999: 3, "a" * 1500 + "b" + "a" * 1499: 4}
    words = list(Counter(counts).elements())
    occurrences_df = make_occurrences_df(spark, words).selectExpr(
        "*", *(f"0 AS {name}" for name in ("n", "form", "root", "cell"))
    )
    actual = group_spelling_variants(occurrences_df).collect()
    assert_same_rows(actual, group_by_brute_force(words))
    assert {
        ("colour", "color", "colony", 3, 1, 6),
        ("tie_a", "tie_z", "tie_z", 4, 4, 8),
    } <= set(map(tuple, actual))


def test_splits_skewed_blocking_cells_without_losing_matches(spark, folder):
    rng = random.Random(0)
    affixes = [
        "".join(letters) for size in (4, 5) for letters in product("abcd", repeat=size)
    ]
    vocabulary = [
        *(f"stem_{affix}" for affix in affixes),
        *(f"{affix}_stem" for affix in affixes[:400]),
        *"abc",
        "ab",
        "ba",
    ]
    words = [word for word in vocabulary for _ in range(rng.choice([1, 1, 1, 2, 5]))]
    variants_df = group_spelling_variants(
        make_occurrences_df(spark, words), min_length=1, min_count=1, cell_words=30
    )
    assert_same_rows(variants_df.collect(), group_by_brute_force(words, 1, 1))

    cells_df = spelling._assign_blocking_cells(
        make_occurrences_df(spark, vocabulary).selectExpr("*", "1L AS n"), 30, folder
    )
    assert max(size for _, size in cells_df.groupBy("cell").count().collect()) <= 30


def test_explode_words_handles_edge_case_documents(odd):
    expected = [
        (doc_id, word)
        for doc_id, text in EDGE_CASE_ID_TEXT_PAIRS
        for word in extract_words(text)
    ]
    assert_same_rows(explode_words(odd).collect(), expected)
    name_collision_df = odd.limit(1).selectExpr(
        "'ÀÉ Straße,ÜBER×2' AS text", "1 AS run", "2 AS word"
    )
    assert_same_rows(
        explode_words(name_collision_df, ["run", "word"]).collect(),
        [(1, "ÀÉ"), (1, "straße"), (1, "Über×")],
    )


def test_handles_empty_input_and_rejects_invalid_dominance(no_documents):
    assert group_spelling_variants(explode_words(no_documents)).collect() == []
    with pytest.raises(ValueError):
        group_spelling_variants(explode_words(no_documents), dominance=1)


def test_spelling_variants_query_matches_brute_force(spark, sample):
    expected = group_by_brute_force(
        word for row in sample["documents"] for word in extract_words(row["text"])
    )
    assert_same_rows(
        queries.spelling_variants(spark, sample.folder).collect(), expected
    )
