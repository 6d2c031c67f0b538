"""Reference implementation of the duration and keyword rules as a character-by-character scanner."""

from itertools import groupby, takewhile
from typing import NamedTuple

DIGITS = frozenset("0123456789")
SMALL_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen"
).split()
TENS_WORDS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORD_VALUES = dict(
    zip(SMALL_NUMBER_WORDS + TENS_WORDS, [*range(20), *range(20, 100, 10)], strict=True)
)
UNIT_LETTERS = {"Y": "EARS", "M": "ONTHS", "W": "EKS", "D": "AYS", "H": "OURS"}
UNIT_DAYS = (365.25, 30.4375, 7.0, 1.0, 0.04167)
KEYWORDS = {
    "JAIL": "confinement",
    "CONF": "confinement",
    "PROB": "probation",
    "SUSP": "suspension",
}


class DurationMatch(NamedTuple):
    phrase: str
    counts: tuple
    days: int | None
    pre_text: str
    post_text: str


def is_space(character):
    return character.isspace() and character not in "\x1c\x1d\x1e\x1f"


def is_word(character):
    return character.isalpha() or character.isdecimal() or character == "_"


def char_at(text, pos):
    return text[pos] if 0 <= pos < len(text) else ""


def skip_while(text, pos, predicate):
    while pos < len(text) and predicate(text[pos]):
        pos += 1
    return pos


def number_words_to_digits(text, compat=False):
    tokens = ["".join(run) for _, run in groupby(text, is_word)]
    values = [
        NUMBER_WORD_VALUES.get(token.lower()) if token.isascii() else None
        for token in tokens
    ] + [None, None]
    converted, pos = [], 0
    while pos < len(tokens):
        value = values[pos]
        if (
            not compat
            and value in range(20, 100)
            and values[pos + 2] in range(1, 10)
            and tokens[pos + 1] in "- "
        ):
            if len(tokens[pos + 1]) == 1:
                value, pos = value + values[pos + 2], pos + 2
        converted.append(tokens[pos] if value is None else str(value))
        pos += 1
    return "".join(converted)


def skip_separators_forward(text, pos):
    while True:
        pos = skip_while(
            text, pos, lambda character: is_space(character) or character in "-,&+"
        )
        if not text.startswith("AND", pos):
            return pos
        pos += 3


def skip_separators_backward(text, pos, limit):
    while True:
        if pos > limit and (is_space(text[pos - 1]) or text[pos - 1] in "-,&+"):
            pos -= 1
        elif pos - 3 >= limit and text[pos - 3 : pos] == "AND":
            pos -= 3
        else:
            return pos


def parse_duration_part(text, start, compat):
    """Return (unit index, count, end offset) for the duration part at ``start``, or None if there is no match."""
    number_end = skip_while(text, start, DIGITS.__contains__)
    unit_start = number_end + is_space(char_at(text, number_end))
    unit_initial = char_at(text, unit_start)
    if number_end == start or unit_initial not in UNIT_LETTERS:
        return None
    end = skip_while(text, unit_start + 1, UNIT_LETTERS[unit_initial].__contains__)
    if unit_initial == "W" and end == unit_start + 1:
        return None
    if compat:
        is_valid = unit_initial not in "DH" or number_end - start <= 2
    else:
        inside_number = char_at(text, start - 1) in DIGITS or (
            char_at(text, start - 1) == "." and char_at(text, start - 2) in DIGITS
        )
        is_valid = (
            number_end - start <= 6
            and not inside_number
            and not char_at(text, end).isalpha()
        )
    return (
        ("YMWDH".index(unit_initial), int(text[start:number_end]), end)
        if is_valid
        else None
    )


def chain_at(text, start, compat):
    counts = [None] * 5
    last_unit = -1
    end = None
    pos = start
    while (part := parse_duration_part(text, pos, compat)) and part[0] > last_unit:
        last_unit, counts[part[0]], end = part
        pos = skip_separators_forward(text, end)
    return end and (tuple(counts), end)


def shorthand_at(text, start, compat):
    if not text.startswith("11", start):
        return None
    number_start = skip_while(
        text, start + 2, lambda character: is_space(character) or character in "-/"
    )
    end = skip_while(text, number_start, DIGITS.__contains__)
    if number_start == start + 2 or text[number_start:end] not in map(str, range(40)):
        return None
    prev_char = char_at(text, start - 1)
    second_prev_char = char_at(text, start - 2)
    if prev_char in DIGITS | {"$"} or (
        is_space(prev_char) and second_prev_char in DIGITS | {"$"}
    ):
        return None
    if not compat and prev_char in ("-", "/") and second_prev_char in DIGITS:
        return None
    has_valid_suffix = is_space(char_at(text, end)) and text[end + 1 : end + 3] not in (
        "YE",
        "MO",
        "DA",
    )
    if has_valid_suffix or (end == len(text) and not compat):
        return (None, 11, None, int(text[number_start:end]), None), end
    return None


def counts_to_days(counts):
    total = 0.0
    for count, days in zip(counts, UNIT_DAYS, strict=True):
        if count is not None:
            if count > 999_999_999:
                return None
            total += days * count
    return round(total) or None


def split_on_whitespace(text):
    return [
        "".join(run)
        for is_whitespace, run in groupby(text, is_space)
        if not is_whitespace
    ]


def clean_context(context):
    words = split_on_whitespace(context.replace("_", ""))
    while words and words[0] == "AND":
        words.pop(0)
    while words and words[-1] == "AND":
        words.pop()
    return " ".join(words)


def take_until_punctuation(characters):
    return "".join(
        takewhile(
            lambda character: is_word(character) or is_space(character), characters
        )
    )


def finds(text, compat=False, readers=(chain_at, shorthand_at)):
    text = number_words_to_digits(text or "", compat).upper()
    matches, pos, previous_end = [], 0, 0
    while (
        pos := skip_while(text, pos, lambda character: character not in DIGITS)
    ) < len(text):
        reader = next((reader for reader in readers if reader(text, pos, compat)), None)
        if reader is None:
            pos += 1
            continue
        counts, end = reader(text, pos, compat)
        if reader is shorthand_at:
            left, right = pos, end + 1
        else:
            left = (
                pos
                if counts[0] is not None
                else skip_separators_backward(text, pos, previous_end)
            )
            right = end if counts[4] is not None else skip_separators_forward(text, end)
        pre_text = take_until_punctuation(text[max(0, left - 10) : left][::-1])[::-1]
        post_text = take_until_punctuation(text[right : right + 10])
        matches.append(
            DurationMatch(
                " ".join(split_on_whitespace(text[pos:end])),
                counts,
                counts_to_days(counts),
                clean_context(pre_text),
                clean_context(post_text),
            )
        )
        pos, previous_end = end, right
    return matches


def mentions(text, compat=False):
    first_match_by_phrase = {}
    for match in finds(text, compat):
        first_match_by_phrase.setdefault(match.phrase, match)
    return list(first_match_by_phrase.values())


def term(text, compat=False):
    return next((match.days for match in finds(text, compat)), None)


def keywords(text, compat=False):
    search_text = (text or "") if compat else (text or "").upper()
    return [keyword for keyword in KEYWORDS if keyword in search_text]


def sentence_type(text, compat=False):
    return next((KEYWORDS[keyword] for keyword in keywords(text, compat)), None)
