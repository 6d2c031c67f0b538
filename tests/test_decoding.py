"""Test the tagger's Viterbi decoding against an exhaustive search over valid BIO sequences."""

from itertools import pairwise, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.tagger.linear import viterbi_decode, tags_to_token_ranges
from tests.brute_force.annotations import Token, decoded

TAGS = ("O", "B-A", "B-B", "I-A", "I-B")


def is_well_formed(sequence):
    tag_names = ["O", *(TAGS[tag] for tag in sequence)]
    return all(
        current[0] != "I" or current[2:] == previous[2:]
        for previous, current in pairwise(tag_names)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    lengths=st.lists(st.integers(0, 5), min_size=1, max_size=4),
    seed=st.integers(0, 2**32),
)
def test_viterbi_tags_and_token_ranges_match_brute_force(lengths, seed):
    offsets = np.cumsum([0, *lengths])
    scores = np.random.default_rng(seed).normal(
        [1, 0, 0, 0, 0], size=(offsets[-1], len(TAGS))
    )
    tags = viterbi_decode(scores, offsets)
    ranges = tags_to_token_ranges(tags, offsets, ("A", "B")).to_pylist()

    for (start, end), entities in zip(pairwise(offsets), ranges, strict=True):
        candidates = filter(
            is_well_formed, product(range(len(TAGS)), repeat=end - start)
        )
        sequence_scores = {
            sequence: sum(scores[start + i, tag] for i, tag in enumerate(sequence))
            for sequence in candidates
        }
        best_sequence = max(sequence_scores, key=sequence_scores.get)
        assert tuple(tags[start:end]) == best_sequence
        tokens = [Token(i, i + 1, "") for i in range(end - start)]
        assert [tuple(entity.values()) for entity in entities] == decoded(
            tokens, [TAGS[tag] for tag in best_sequence]
        )
