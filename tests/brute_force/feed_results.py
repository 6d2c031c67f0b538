"""Expected output rows of the sentencing text jobs. Each job function takes a mapping of table names to lists of dicts."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median

from tests.brute_force import text_rules as rules
from tests.brute_force.annotations import extract_document_spans, is_valid_span

SENTENCE_TYPES = ("confinement", "probation", "suspension")
FLAGS = (
    "fines_fees",
    "restitution",
    "life_sentence_indicator",
    "community_service",
    "diversion",
)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def texts(tables):
    return [(row["row_id"], row["text"]) for row in tables["sentence_texts"]]


def enumerate_matches(tables, search_fn):
    return [
        (row_id, index, match)
        for row_id, text in texts(tables)
        for index, match in enumerate(search_fn(text))
    ]


def known(values):
    return [value for value in values if value is not None]


def get_latest_versions(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row["filed_at"] or datetime.min, row["row_id"])
    )
    return {
        row["sentence_id"]: row for row in sorted_rows if row["sentence_id"] is not None
    }.values()


def analyze_sentences(tables, compat=False):
    for row in tables["sentence_texts"]:
        sentence_type, term = rules.sentence_type(row["text"], compat), rules.term(
            row["text"], compat
        )
        ranges = [
            term if sentence_type == name else None
            for name in SENTENCE_TYPES
            for _ in ("min", "max")
        ]
        yield row["row_id"], row["sentence_id"], "LOW", *ranges, ranges[1], *[False] * 5


def analyze_sentences_compat(tables):
    return analyze_sentences(tables, compat=True)


def sentence_record(tables):
    for row_id, sentence_id, confidence, *values in analyze_sentences(tables):
        record = {
            "id": sentence_id,
            "confidence": confidence,
            "maximum_terms_of_confinement_days": values[1],
        }
        record |= dict.fromkeys(FLAGS, False)
        for name, days in zip(SENTENCE_TYPES, values[0:6:2], strict=True):
            record[f"{name}_range_days"] = days and {
                "min_value": days,
                "max_value": days,
                "source": None,
            }
        yield row_id, json.dumps(record, separators=(",", ":"), ensure_ascii=False)


def classify_sentence_type(tables):
    for row_id, text in texts(tables):
        keywords = rules.keywords(text)
        yield row_id, next(iter(keywords), None), rules.sentence_type(text), len(
            {rules.KEYWORDS[word] for word in keywords}
        )


def normalize_number_words(tables):
    return [
        (row_id, text and rules.number_words_to_digits(text))
        for row_id, text in texts(tables)
    ]


def duration_search(tables):
    matches = enumerate_matches(tables, rules.mentions)
    return [
        (*key, match.phrase, *match.counts, match.days, match.pre_text, match.post_text)
        for *key, match in matches
    ]


def duration_search_compat(tables):
    return [
        (*key, match.phrase, match.days)
        for *key, match in enumerate_matches(
            tables, lambda text: rules.mentions(text, True)
        )
    ]


def extract_durations(tables):
    matches = enumerate_matches(
        tables, lambda text: rules.finds(text, readers=[rules.chain_at])
    )
    return [(*key, match.phrase, *match.counts) for *key, match in matches]


def extract_shorthand_terms(tables):
    matches = enumerate_matches(
        tables, lambda text: rules.finds(text, readers=[rules.shorthand_at])
    )
    return [
        (*key, match.phrase, 11, match.counts[3], 335 + match.counts[3])
        for *key, match in matches
    ]


def duration_context(tables):
    return [
        (*key, match.phrase, match.pre_text, match.post_text)
        for *key, match in enumerate_matches(tables, rules.finds)
    ]


def primary_duration(tables):
    for row_id, text in texts(tables):
        yield row_id, next(
            (match.phrase for match in rules.finds(text)), None
        ), rules.term(text)


def distinct_mentions(tables):
    return [
        (row_id, len(rules.finds(text)), len(rules.mentions(text)))
        for row_id, text in texts(tables)
    ]


def duration_to_days(tables):
    duration_counts = Counter(
        (*match.counts, match.days)
        for _, _, match in enumerate_matches(tables, rules.mentions)
    )
    return [(*key, count) for key, count in duration_counts.items()]


def compute_day_ranges(text, spans):
    bounds = []
    for target_label in ("CONFINEMENT_DURATION", "PROBATION_DURATION"):
        span_texts = [
            text[start:end]
            for start, end, label in spans
            if label == target_label and is_valid_span(text, start, end)
        ]
        terms = known(map(rules.term, span_texts))
        bounds += [min(terms, default=None), max(terms, default=None)]
    return bounds


def sentence_records_from_spans(tables):
    return [
        (row["doc_id"], *compute_day_ranges(row["text"], extract_document_spans(row)))
        for row in tables["dataset_docs"]
    ]


def group_terms_by_source_and_type(tables):
    rows = tables["sentence_texts"]
    return group_by_key(
        ((row["source"], rules.sentence_type(row["text"])), rules.term(row["text"]))
        for row in rows
    )


def term_statistics(tables):
    for key, all_terms in group_terms_by_source_and_type(tables):
        terms = known(all_terms)
        aggregates = [
            agg_fn(terms) if terms else None
            for agg_fn in (sum, min, max, fmean, median)
        ]
        yield *key, len(all_terms), len(terms), *aggregates


def monthly_term_trends(tables):
    rows = get_latest_versions(
        [row for row in tables["sentence_texts"] if row["filed_at"]]
    )
    keys = [
        (row["filed_at"].date().replace(day=1), rules.sentence_type(row["text"]))
        for row in rows
    ]
    monthly_terms = dict(
        group_by_key(
            (key, rules.term(row["text"]))
            for key, row in zip(keys, rows, strict=True)
            if key[1]
        )
    )
    medians = {
        key: median(known(terms))
        for key, terms in monthly_terms.items()
        if known(terms)
    }
    for (month, sentence_type), terms in monthly_terms.items():
        current = medians.get((month, sentence_type))
        previous = medians.get(((month - timedelta(1)).replace(day=1), sentence_type))
        yield month, sentence_type, len(terms), current, (
            None if None in (current, previous) else current - previous
        )


def top_duration_phrases(tables):
    mentions = (
        (rules.sentence_type(text), (match.phrase, match.days))
        for _, text in texts(tables)
        for match in rules.mentions(text)
    )
    for sentence_type, phrases in group_by_key(mentions):
        ranked = sorted(
            Counter(phrases).items(), key=lambda item: (-item[1], item[0][0])
        )
        if sentence_type:
            yield from (
                (sentence_type, rank, *phrase, count)
                for rank, (phrase, count) in enumerate(ranked[:25], start=1)
            )


def rule_coverage(tables):
    for source, group in group_by_key(
        (row["source"], row["text"]) for row in tables["sentence_texts"]
    ):
        coverage = [
            (rules.sentence_type(text) is not None, rules.term(text) is not None)
            for text in group
        ]
        counts = [
            coverage.count((has_type, has_term))
            for has_type in (True, False)
            for has_term in (True, False)
        ]
        num_multi_mention = sum(
            all(flags) and len(rules.mentions(text)) > 1
            for flags, text in zip(coverage, group, strict=True)
        )
        yield source, len(group), *counts, num_multi_mention, counts[0] / len(group)


def compare_rule_modes(tables):
    for source, group in group_by_key(
        (row["source"], row["text"]) for row in tables["sentence_texts"]
    ):
        terms = [(rules.term(text, True) or 0, rules.term(text) or 0) for text in group]
        yield (
            source,
            len(group),
            sum(
                rules.sentence_type(text, True) != rules.sentence_type(text)
                for text in group
            ),
            sum(0 == old < new for old, new in terms),
            sum(0 == new < old for old, new in terms),
            sum(0 < old < new for old, new in terms),
            sum(0 < new < old for old, new in terms),
        )


def rules_against_annotations(tables):
    def compare_with_annotations(row):
        spans = extract_document_spans(row)
        term = rules.term(row["text"])
        labels = {label for _, _, label in spans}
        bounds = compute_day_ranges(row["text"], spans)
        if labels & {"CONFINEMENT", "CONFINEMENT_DURATION"}:
            annotated_type, min_days, max_days = "confinement", *bounds[:2]
        elif labels & {"PROBATION", "PROBATION_DURATION"}:
            annotated_type, min_days, max_days = "probation", *bounds[2:]
        else:
            annotated_type = "none"
            min_days = None
            max_days = None
        return (annotated_type, rules.sentence_type(row["text"]) or "none"), (
            min_days <= term <= max_days if term and min_days else None
        )

    groups = group_by_key(map(compare_with_annotations, tables["dataset_docs"]))
    return [
        (*types, len(in_range), len(known(in_range)), sum(known(in_range)))
        for types, in_range in groups
    ]


def upsert_sentence_records(tables):
    for row in get_latest_versions(tables["sentence_texts"]):
        text = row["text"]
        yield row["sentence_id"], row["row_id"], row["source"], rules.sentence_type(
            text
        ), rules.term(text)


def stream_duration_search(tables):
    return [(*row[:3], *row[-3:]) for row in duration_search(tables)]


def stream_daily_term_totals(tables):
    distinct_rows = {
        (row["sentence_id"], row["source"], row["text"], row["filed_at"])
        for row in tables["sentence_texts"]
    }
    daily_terms = group_by_key(
        ((filed_at.date(), rules.sentence_type(text)), rules.term(text))
        for *_, text, filed_at in distinct_rows
        if filed_at
    )
    return [
        (*key, len(terms), len(known(terms)), sum(known(terms)))
        for key, terms in daily_terms
    ]


def stream_current_sentence_types(tables):
    rows = get_latest_versions(tables["sentence_texts"])
    type_counts = Counter(
        (row["source"], rules.sentence_type(row["text"])) for row in rows
    )
    return [(*key, count) for key, count in type_counts.items()]
