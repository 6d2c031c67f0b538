"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser
from itertools import combinations, cycle

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def piece_processor():
    return SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))


def token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(ids, edges):
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def shingle_set(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def near_duplicate_groups(docs):
    shingles = {doc_id: shingle_set(text) for doc_id, text in docs}
    edges = []
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= 75 * (
            len(left) + len(right) - overlap
        ):
            edges.append((a, b))
    component_ids = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in docs
    ]


def similar_vector_groups(rows):
    def is_valid_vector(vector):
        return (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in rows
        if is_valid_vector(vector)
    }
    edges = [
        (a, b)
        for (a, u), (b, v) in combinations(unit_vectors.items(), 2)
        if len(u) == len(v) and u @ v >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = find_connected_components(dict(rows), edges)
    return [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, _ in rows
    ]


def compute_base_quality(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def base_secrets(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def pack_documents(docs):
    rows, start = [], 0
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0] or 0)):
        ids = [*token_ids("word_bpe_49k.json", text), 1]
        rows.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    return rows


def compute_source_targets(sizes):
    """Return the exact target size for each source, given the source sizes."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def maximal_segments(scores, offset=0):
    """Return all maximal segments by taking the shortest highest-scoring segment and recursing on either side."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    if not spans or min(spans)[0] >= 0:
        return []
    negated_score, _, a, b = min(spans)
    left = maximal_segments(scores[:a], offset)
    right = maximal_segments(scores[b:], offset + b)
    return [*left, (offset + a, offset + b, -negated_score), *right]


def article_element_text(markup):
    """Extract the text of the ``<article>`` element using the standard library's HTML parser."""
    parser = HTMLParser()
    fragments = []
    in_article = []

    def on_tag(tag, attrs=None):
        fragments.append("" if tag == "b" else " ")
        if tag == "article":
            in_article[:] = [] if attrs is None else [True]

    parser.handle_starttag = parser.handle_endtag = on_tag
    parser.handle_data = lambda data: fragments.append(data if in_article else "")
    parser.feed(markup or "")
    parser.close()
    return " ".join("".join(fragments).split())
