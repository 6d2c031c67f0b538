"""Tests that the token encoding and single-duration fast paths match the general SQL. All texts are synthetic."""

from itertools import product

import numpy as np
import pytest

from docketry.functions import durations, tokens
from docketry.operators.corpus import with_tokens
from docketry.session import create_small_dataframe
from docketry.tagger import linear
from docketry.tagger.encoding import (
    Encoder,
    encode_tokenized_batch,
    build_window_features,
)
from docketry.tagger.lexicon import Lexicon
from docketry.tagger.model import DEFAULT_SETTINGS, Tagger
from docketry.tagger.reading import split_text_sql, read
from tests.support import get_query_plan

TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n JAIL\t30  days, Probation 1234567 McDONALDs xXddd A",
    "".join(map(chr, range(128))),
    "İSTANBUL ΟΔΟΣ Straße ǅx ٣ é 😀 \U00010400\U00010428 ࡰa 監禁 café café JAIL ",
]


def test_distinct_token_attributes_and_hashes_match_sql(spark):
    texts_df = create_small_dataframe(spark, [(text,) for text in TEXTS], "text string")
    texts_df = texts_df.union(spark.sql("SELECT string(X'4A41494C20FF2033')"))
    fields = ", ".join(
        f"{value} AS {name}" for name, value in tokens.attributes("token").items()
    )
    attributes_expr = f"transform(tokens.text, token -> struct({fields})) AS described"
    encoded_df = Encoder.using(None).encode(with_tokens(texts_df))
    table = encoded_df.selectExpr(
        "tokens", "encoded", attributes_expr, f"{split_text_sql('text')} AS cut"
    ).toArrow()
    sql_tokens, encoded, attributes, split_texts = (
        column.combine_chunks() for column in table.columns
    )

    (batch,) = read(split_texts)
    actual_tokens = zip(
        batch.starts, batch.ends, batch.forms.take(batch.words).to_pylist(), strict=True
    )
    assert list(actual_tokens) == [
        tuple(token.values()) for token in sql_tokens.flatten().to_pylist()
    ]
    for name in tokens.TABLE_SIZES:
        assert batch.attributes[name].take(batch.words) == attributes.flatten().field(
            name
        )

    keys = np.unique(encoded.field("words").flatten())
    lexicon = Lexicon(
        {0: (keys, np.random.default_rng(0).random((len(keys), 2), np.float32))}, 1, 2
    )
    layout = linear.FeatureLayout(build_window_features(2), 2, ("O",))
    actual = encode_tokenized_batch(batch, layout, lexicon)
    expected = linear.unpack_features(encoded, layout, lexicon)
    np.testing.assert_array_equal(actual.rows, expected.rows)
    np.testing.assert_array_equal(
        actual.vectors[actual.words], expected.vectors[expected.words]
    )


def test_tagging_avoids_per_token_hashing_and_per_character_counting_in_sql(spark):
    texts_df = spark.range(4).selectExpr("if(id < 2, NULL, ' ') AS text")
    tagged_df = Tagger(DEFAULT_SETTINGS, ("A",), Encoder.using(None)).tag(texts_df)
    assert "xxhash64" not in get_query_plan(
        tagged_df
    ) and "sequence(" not in get_query_plan(tagged_df)
    assert [row.entities for row in tagged_df.collect()] == [[]] * 4


@pytest.mark.parametrize("compat", [False, True])
def test_single_duration_fast_path_matches_full_search(spark, compat):
    numbers = [
        "",
        "0",
        "007",
        "2",
        "11",
        "12",
        "180",
        "999999",
        "1234567",
        "1.5",
        "six",
        "٣",
    ]
    units = [
        "",
        "Y",
        "yrs",
        "Months",
        "mo",
        "W",
        "wks",
        "D",
        "dayſ",
        "HOURS",
        "miles",
        "days\n",
        "y 6 m",
        "29",
    ]
    spans = [
        (None,),
        *(
            ("".join(parts),)
            for parts in product(numbers, ["", " ", "  ", "\t", "-"], units)
        ),
    ]
    rule_args = compat, durations.DAYS_PER_UNIT | {"months": 30.25}
    days_exprs = durations.span_days("text", *rule_args), durations.term_days(
        "text", *rule_args
    )
    rows = (
        create_small_dataframe(spark, spans, "text string")
        .selectExpr("text", *days_exprs)
        .collect()
    )
    assert [row for row in rows if row[1] != row[2]] == []
    assert sum(row[1] is not None for row in rows) > 100
