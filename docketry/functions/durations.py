"""Extract durations from text and convert them to days. The grammar is defined in ``duration_patterns``."""

from collections.abc import Mapping

from docketry.functions import duration_patterns as patterns
from docketry.functions.characters import WORD_CHARACTERS, collapse_spaces
from docketry.functions.duration_patterns import UNITS
from docketry.functions.number_words import words_to_digits
from docketry.functions.sql import let, literal

DAYS_PER_UNIT = {unit.name: unit.days for unit in UNITS}
MAX_COUNT = 999_999_999

# Captures one group per unit. A shorthand has no unit letters, so its numbers are identified by what follows them.
_SHORTHAND_ENDINGS = {"months": r"|[ \-/]++(?=[0-9])", "days": r"|\z"}
_UNIT_COUNTS_PATTERN = r"\A" + "".join(
    rf"(?:([0-9]++)(?: ?{unit.spelling[0]}{_SHORTHAND_ENDINGS.get(unit.name, '')})\D*+)?"
    for unit in UNITS
)

# Spark extracts only one group per pass, whereas a replacement emits all three in a single pass: "f" delimits each
# match and "g" separates its groups. Lowercase letters are safe delimiters because the searched text is uppercased.
_DELIMITED_MATCH_TEMPLATE = "f${before}g${phrase}g${after}f"

# Trims a context: everything through its last punctuation, plus spaces and the word AND at either end. This pattern
# backtracks, so never apply it to a phrase, which can contain thousands of separators.
_CONTEXT_TRIM_PATTERN = (
    rf"\A(?:.*[^ {WORD_CHARACTERS}])?(?: |AND(?![^ ]))*+|(?: AND| )+\z"
)


def normalize_for_search(text: str, compat: bool = False) -> str:
    """Normalize a text for duration matching: convert number words to digits, then uppercase it."""
    return f"upper({words_to_digits(text, compat)})"


def _extract_matches(text: str, pattern: str, compat: bool) -> str:
    matches = f"regexp_extract_all({normalize_for_search(text, compat)}, {literal(pattern)}, 0)"
    return f"transform({matches}, found -> {collapse_spaces('found')})"


def chain_phrases(text: str, compat: bool = False) -> str:
    """Extract all chains as ``array<string>``, in order and including duplicates."""
    return _extract_matches(text, patterns.chain_pattern(compat), compat)


def shorthand_phrases(text: str, compat: bool = False) -> str:
    """Extract all shorthands as ``array<string>``, in order and including duplicates."""
    return _extract_matches(text, patterns.shorthand_pattern(compat), compat)


def extract_phrases(text: str, compat: bool = False) -> str:
    """Extract all chains and shorthands as ``array<string>``, in order and including duplicates."""
    return _extract_matches(text, patterns.duration_pattern(compat), compat)


def mention_phrases(text: str, compat: bool = False) -> str:
    """Return the distinct results of ``extract_phrases``, in order of first appearance."""
    return f"array_distinct({extract_phrases(text, compat)})"


def extract_first_phrase(text: str, compat: bool = False) -> str:
    """Extract the first chain or shorthand, or an empty string if there is none."""
    pattern = literal(patterns.duration_pattern(compat))
    return collapse_spaces(
        f"regexp_extract({normalize_for_search(text, compat)}, {pattern}, 0)"
    )


def finds(text: str, compat: bool = False) -> str:
    """Extract all chains and shorthands with their context as ``array<struct<phrase, pre_text, post_text>>``.

    Order and duplicates are preserved. Each context has up to ten characters and stops at punctuation. Underscores
    and any leading or trailing ``AND`` are removed from it.
    """
    padded = (
        f"concat('{patterns.CONTEXT_PADDING}', {normalize_for_search(text, compat)})"
    )
    delimited = f"regexp_replace({padded}, {literal(patterns.context_pattern(compat))}, {literal(_DELIMITED_MATCH_TEMPLATE)})"
    matches = f"filter(split({delimited}, 'f'), (piece, place) -> place % 2 = 1 AND NOT contains(piece, 'gg'))"
    cleaned_match = collapse_spaces("replace(found, '_', '')")
    before, after = (
        f"regexp_replace(groups[{index}], {literal(_CONTEXT_TRIM_PATTERN)}, '')"
        for index in (0, 2)
    )
    match_struct = let(
        groups=f"split({cleaned_match}, 'g')",
        result=f"named_struct('phrase', groups[1], 'pre_text', {before}, 'post_text', {after})",
    )
    return f"transform({matches}, found -> {match_struct})"


def mentions(text: str, compat: bool = False) -> str:
    """Deduplicate ``finds`` by phrase, keeping the first match. Different phrases of equal duration are all kept."""
    return let(
        finds=finds(text, compat),
        phrases="finds.phrase",
        result="transform(array_distinct(phrases), phrase -> finds[array_position(phrases, phrase) - 1])",
    )


def parse_unit_counts(phrase: str) -> str:
    """Parse a phrase into one count per unit in ``UNITS``, null if absent. Overflows clamp to the ``bigint`` max."""
    group_refs = ",".join(
        f"${group_number}" for group_number in range(1, len(UNITS) + 1)
    )
    count_strings = f"split(regexp_replace({phrase}, {literal(_UNIT_COUNTS_PATTERN)}, '{group_refs}'), ',')"
    return f"transform({count_strings}, digits -> if(digits = '', NULL, coalesce(try_cast(digits AS bigint), {2**63 - 1})))"


def counts_to_days(
    counts: str, days_per_unit: Mapping[str, float] = DAYS_PER_UNIT
) -> str:
    """Convert a ``parse_unit_counts`` column to whole days, rounding half to even.

    The result is null if it rounds to zero or any count exceeds ``MAX_COUNT``.
    """
    terms = (
        f"{days_per_unit[unit.name]!r}D * coalesce({counts}[{index}], 0)"
        for index, unit in enumerate(UNITS)
    )
    days = f"rint({' + '.join(terms)})"
    return f"if(array_max({counts}) > {MAX_COUNT} OR {days} = 0, NULL, bigint({days}))"


def phrase_to_days(
    phrase: str, days_per_unit: Mapping[str, float] = DAYS_PER_UNIT
) -> str:
    """Convert a duration phrase to days, following the rules of ``counts_to_days``."""
    return let(
        counts=parse_unit_counts(phrase), result=counts_to_days("counts", days_per_unit)
    )


def term_days(
    text: str, compat: bool = False, days_per_unit: Mapping[str, float] = DAYS_PER_UNIT
) -> str:
    """Return the sentence term in days, using the first duration in the text rather than the longest or the sum."""
    return phrase_to_days(extract_first_phrase(text, compat), days_per_unit)


def span_days(
    text: str, compat: bool = False, days_per_unit: Mapping[str, float] = DAYS_PER_UNIT
) -> str:
    """Compute ``term_days`` for the text of a duration span, with a fast path for a single number and unit."""
    unit_cases = " ".join(
        f"WHEN '{unit.spelling[0]}' THEN {days_per_unit[unit.name]!r}D"
        for unit in UNITS
    )
    single_part_days = let(
        initial="upper(regexp_extract(covered, '[^0-9 ]', 0))",
        days=f"rint(CASE initial {unit_cases} END * int(regexp_extract(covered, '[0-9]++', 0)))",
        result="if(days = 0, NULL, bigint(days))",
    )
    is_single_part = f"covered RLIKE {literal(patterns.single_part_pattern(compat))}"
    return let(
        covered=text,
        result=f"if({is_single_part}, {single_part_days}, {term_days('covered', compat, days_per_unit)})",
    )
