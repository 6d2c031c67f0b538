"""Edge-case documents. All test data here is synthetic, including the credentials."""

import random

from docketry.session import create_small_dataframe

CLASHING_NAMES = """id other part bucket size taken target draw origin before epochs count row document label kept score
    passages segments n_words N_TOKENS n_shingles component_id secrets piece_ids tie input_0 carried_0 carried_1 _salt
    words_left a.b""".split()


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su ta vel".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_documents_df(spark, texts):
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É two  words joined   ",
    "  📎 通訳 é ΟΔΟΣ İ \x00 \x1c it's  <|endoftext|>  ▁ x   y\n\n",
    '📎 api_key = "kQ7xZp2LmV9rT4wB8nYc" ' + generate_prose(1, 40),
    "buy now and save more\n" * 30,
    "a" * 20_000 + " " * 9000 + "9" * 9000,
    generate_prose(2, 60_000) + " password=madeup99",
    generate_prose(3, 200),
    generate_prose(3, 200),
    generate_prose(3, 195),
]
EDGE_CASE_DOCUMENTS = [
    (doc_id - 3, text, None, [None, "", "b", "B"][doc_id % 4], None)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_DOCUMENTS += [(50, generate_prose(4, 30), "en", "b", 0)] * 3 + [
    (None, generate_prose(5, 30), None, None, None)
]
PROSE_IDS = {4, 7, 8, 9, 10, 50, None}
EDGE_CASE_ID_TEXT_PAIRS = [row[:2] for row in EDGE_CASE_DOCUMENTS]
