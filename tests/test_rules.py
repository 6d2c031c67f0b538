"""Tests for the duration and keyword rules, using hand-computed examples."""

import time

import pytest

from docketry.functions.durations import DAYS_PER_UNIT
from docketry.functions.number_words import words_to_digits
from docketry.functions.sql import literal
from docketry.operators.analysis import (
    Rules,
    analyze_sentences,
    nest_ranges,
    build_sentence_records,
)
from docketry.operators.duration_search import find_durations, search_durations
from docketry.session import create_small_dataframe
from docketry.sources.tables import read_table
from tests.brute_force import text_rules
from tests.brute_force.feed_results import enumerate_matches
from tests.support import assert_same_rows

# Maps each text to the expected days per mention, as (legacy compat rules, default rules).
DAYS = {
    "JAIL 30 DAYS": ([30], [30]),
    "two years": ([730], [730]),
    "6 YEARS": ([2192], [2192]),
    "1 YEAR AND 6 MONTHS": ([548], [548]),
    "1Y6M": ([548], [548]),
    "6 MONTHS 1 YEAR": ([183, 365], [183, 365]),
    "2 WKS": ([14], [14]),
    "2 W": ([], []),
    "12 HOURS": ([1], [1]),
    "11 HOURS": ([None], [None]),
    "30 DAYS; 30  DAYS; 30 DYS": ([30, 30], [30, 30]),
    "JAIL 11/29 SUSPENDED": ([364], [364]),
    "FINE $11 29 PAID": ([], []),
    "11 29 DAYS": ([29], [29]),
    "11 29 HOURS": ([364], [364]),
    "11/29;": ([], []),
    "thirty (30) days": ([], []),
    "180 DAYS": ([80], [180]),
    "100 DAYS": ([None], [100]),
    "5 MILES": ([152], []),
    "1.5 YEARS": ([1826], []),
    "twenty-four months": ([122], [730]),
    "JAIL 11/29": ([], [364]),
    "1998-11-29 JAIL": ([364], []),
    "1000000000 YEARS": ([None], []),
}


def make_texts_df(spark, texts):
    return create_small_dataframe(
        spark, [(text, text) for text in texts], "id string, text string"
    )


@pytest.mark.parametrize("compat", [True, False])
def test_converts_duration_mentions_to_days(spark, compat):
    mentions_df = search_durations(
        make_texts_df(spark, DAYS), ["id"], rules=Rules(compat)
    ).select("id", "mention_index", "days")
    expected = [
        (text, *mention)
        for text, (legacy, default) in DAYS.items()
        for mention in enumerate(legacy if compat else default)
    ]
    assert_same_rows(mentions_df.collect(), expected)


def test_context_stops_at_punctuation_and_after_ten_characters(spark):
    expected = [
        ("COUNTY JAIL 30 DAYS SUSPENDED", "OUNTY JAIL", "SUSPENDED"),
        ("JAIL, 30 DAYS; FINE", "JAIL", ""),
        ("JAIL, 2 YEARS", "", ""),
        ("A_B AND 2 YEARS AND FINE", "AB", "FINE"),
        ("JAIL 8 HOURS, FINE", "JAIL", ""),
    ]
    mentions_df = search_durations(
        make_texts_df(spark, [text for text, _, _ in expected]), ["id"]
    )
    assert_same_rows(
        mentions_df.select("id", "pre_text", "post_text").collect(), expected
    )


@pytest.mark.parametrize("compat", [True, False])
def test_handles_long_separator_runs_around_and_inside_compound_durations(
    spark, compat
):
    separator_runs = [
        separator * (40_000 // len(separator))
        for separator in (" AND", "AND ", "AND", " ", "\n", *"-,&+")
    ]
    templates = (
        "JAIL {} 1 YEAR 6 MONTHS",
        "JAIL 1 YEAR {} 6 MONTHS",
        "JAIL 1 YEAR 6 MONTHS {} FINE",
    )
    texts = [template.format(run) for run in separator_runs for template in templates]
    df = create_small_dataframe(spark, list(enumerate(texts)), "id int, text string")
    start_time = time.monotonic()
    actual = (
        search_durations(df, ["id"], rules=Rules(compat))
        .select("id", "days", "pre_text", "post_text")
        .collect()
    )
    assert time.monotonic() - start_time < 30
    matches = [
        (row_id, match)
        for row_id, text in enumerate(texts)
        for match in text_rules.finds(text, compat)
    ]
    assert_same_rows(
        actual,
        [(row_id, 548, match.pre_text, match.post_text) for row_id, match in matches],
    )


def test_context_matches_reference_in_compat_mode(spark, tables):
    matches_df = find_durations(
        read_table(spark, tables.folder, "sentence_texts"),
        ["row_id"],
        rules=Rules(compat=True),
    )
    expected = enumerate_matches(
        tables, lambda text: text_rules.finds(text, compat=True)
    )
    assert_same_rows(
        matches_df.select(
            "row_id", "find_index", "phrase", "pre_text", "post_text"
        ).collect(),
        [
            (*key, match.phrase, match.pre_text, match.post_text)
            for *key, match in expected
        ],
    )


def test_words_to_digits_matches_whole_words_and_is_idempotent(spark):
    expected = {
        "Twenty-four months": "24 months",
        "often": "often",
        "one hundred": "1 hundred",
        "ten_": "ten_",
    }
    expected |= {
        "twenty  four": "20  4",
        "twenty sixteen": "20 16",
        "sixty-sixth": "60-sixth",
    }
    digits_expr = words_to_digits("text")
    result_df = make_texts_df(spark, expected).selectExpr(
        "id", f"{digits_expr} AS once", f"{words_to_digits(digits_expr)} AS twice"
    )
    assert_same_rows(
        result_df.collect(),
        [(text, result, result) for text, result in expected.items()],
    )


def test_assigns_first_duration_to_highest_priority_keyword_with_custom_columns(spark):
    rows = [
        (1, "PROBATION 2 YRS; JAIL 10 DAYS"),
        (2, "probation 2 years"),
        (3, "JAIL"),
        (4, None),
    ]
    df = create_small_dataframe(spark, rows, "`case no.` int, `clerk's text` string")
    records_df = analyze_sentences(df, ["case no."], "clerk's text")
    actual = [
        (row["case no."], row.confinement_max_days, row.probation_max_days)
        for row in records_df.collect()
    ]
    assert_same_rows(
        actual, [(1, 730, None), (2, None, 730), (3, None, None), (4, None, None)]
    )


def test_keywords_and_days_per_unit_are_configurable(spark):
    rules = Rules(
        keywords={"PRISON": "confinement"}, days_per_unit=DAYS_PER_UNIT | {"months": 30}
    )
    (record,) = analyze_sentences(
        make_texts_df(spark, ["prison 12 months"]), rules=rules
    ).collect()
    assert record.maximum_terms_of_confinement_days == 360
    assert (
        search_durations(
            make_texts_df(spark, ["prison 12 months"]), ["id"], rules=rules
        )
        .first()
        .days
        == 360
    )


def test_builds_sentence_records_from_custom_analyzer_output(spark):
    schema = "id string, confidence string, restitution boolean, probation_min_days bigint, confinement_max_days bigint"
    analyzer_df = create_small_dataframe(spark, [("a", "HIGH", True, 5, 9)], schema)
    analyzer_df = analyzer_df.selectExpr(
        "*", "'tagger' AS probation_source", "'x' AS confinement_source"
    )
    records_df = build_sentence_records(analyzer_df, ["id"])
    (record,) = nest_ranges(records_df).collect()
    assert records_df.first().confinement_source is None
    assert (record.confidence, record.restitution, record.diversion) == (
        "HIGH",
        True,
        False,
    )
    assert tuple(record.probation_range_days) == (5, None, "tagger")
    assert record.confinement_range_days is None


def test_sql_literals_round_trip_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\${x}",
        "line\nbreak",
        "\\u0041",
        "100%_",
        "📎",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
