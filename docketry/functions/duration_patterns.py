"""Duration grammar, as Java regular expressions over uppercased text with number words converted to digits.

A *part* is a number with a unit (``6 MOS``). A *chain* is one or more parts in descending unit order
(``1 YEAR AND 6 MOS``). A *shorthand* is the court notation for eleven months and some days (``11/29``).

Every pattern has two modes. The default matches only complete numbers and words. ``compat`` uses the looser
legacy rules to reproduce earlier results: they parse ``180 DAYS`` as 80 days and ``5 MILES`` as five months.
All repetition is possessive, so matching takes linear time and constant stack space on any input.
"""

from typing import NamedTuple

from docketry.functions.characters import WORD_CHARACTERS


class Unit(NamedTuple):
    """A time unit with its name, a regex for its spellings and its length in days."""

    name: str
    spelling: str
    days: float


# Ordered from largest to smallest, as they appear in a chain.
UNITS = (
    Unit("years", "Y[EARS]*", 365.25),
    Unit("months", "M[ONTHS]*", 30.4375),
    Unit("weeks", "W[EKS]+", 7.0),
    Unit("days", "D[AYS]*", 1.0),
    Unit("hours", "H[OURS]*", 0.04167),
)

# Separators allowed between the parts of a chain.
_SEPARATOR = r"(?:[\s\-,&+]|AND)"
_SEPARATORS = f"{_SEPARATOR}*+"

# A shorthand that is not part of a dollar amount or another number, and the suffix required after it.
_SHORTHAND = r"(?<![$0-9])(?<![$0-9]\s)11[\s\-/]++[123]?[0-9]"
_SPACE_WITHOUT_UNIT = r"\s(?!YE|MO|DA)"

# Additional lookbehinds used only in the default mode.
_NOT_INSIDE_A_NUMBER = r"(?<![0-9])(?<![0-9]\.)"
_NOT_INSIDE_A_DATE = r"(?<![0-9][\-/])"

CONTEXT_LENGTH = 10
CONTEXT_PADDING = "#" * CONTEXT_LENGTH


def _unit_part_pattern(units: tuple[Unit, ...], compat: bool) -> str:
    """Return a regex matching a number followed by one of ``units``."""
    if not compat:
        return rf"[0-9]{{1,6}}+\s?(?>{'|'.join(unit.spelling for unit in units)})(?!\p{{L}})"
    numbers = (
        "[0-9]{1,2}+" if unit.name in ("days", "hours") else "(?<![0-9])[0-9]++"
        for unit in units
    )
    parts = (
        rf"{number}\s?(?>{unit.spelling})"
        for number, unit in zip(numbers, units, strict=True)
    )
    return f"(?:{'|'.join(parts)})"


def _chain_start_pattern(compat: bool) -> str:
    return f"(?={_unit_part_pattern(UNITS, compat)}){'' if compat else _NOT_INSIDE_A_NUMBER}"


def _chain_body_pattern(compat: bool) -> str:
    """Return the chain regex. Each matched part sets an empty group named after its unit, for later backreferences."""
    parts = (
        f"(?:{_SEPARATORS}{_unit_part_pattern((unit,), compat)}(?<{unit.name}>))?"
        for unit in UNITS
    )
    return _chain_start_pattern(compat) + "".join(parts)


def _shorthand_body_pattern(compat: bool) -> str:
    if compat:
        return f"(?=11){_SHORTHAND}(?={_SPACE_WITHOUT_UNIT})"
    return rf"(?=11){_NOT_INSIDE_A_DATE}{_SHORTHAND}(?={_SPACE_WITHOUT_UNIT}|\z)"


def chain_pattern(compat: bool = False) -> str:
    """Return a regex matching a chain, from its first digit to its last letter."""
    return f"(?U)(?=[0-9]){_chain_body_pattern(compat)}"


def single_part_pattern(compat: bool = False) -> str:
    """Return a regex matching a text that is exactly one part whose number is parsed in full, ignoring ASCII case."""
    return rf"\A[0-9]{{1,{2 if compat else 6}}}+ ?(?i:{'|'.join(unit.spelling for unit in UNITS)})\z"


def shorthand_pattern(compat: bool = False) -> str:
    """Return a regex matching a shorthand, from its first digit to its last."""
    return f"(?U){_shorthand_body_pattern(compat)}"


def duration_pattern(compat: bool = False) -> str:
    """Return a regex matching a chain or a shorthand. The two never start at the same position."""
    return f"(?U)(?=[0-9])(?:{_chain_body_pattern(compat)}|{_shorthand_body_pattern(compat)})"


def context_pattern(compat: bool = False) -> str:
    """Return a regex capturing a ``duration_pattern`` match as ``phrase`` and its context as ``before`` and ``after``.

    The context excludes the separators around a chain on any side where another part could appear, so they are not
    skipped before years or after hours. A shorthand consumes one trailing whitespace character. The text must start
    with ``CONTEXT_PADDING`` so that the lookbehind always has enough characters.

    Long separator runs that are not followed by a duration also match, with no phrase. Consuming them in one step
    keeps the search linear.
    """
    phrase_with_context = (
        f"(?={_SEPARATORS}(?=[0-9])(?:{_chain_start_pattern(compat)}|{_shorthand_body_pattern(compat)}))"
        f"(?<=(?<before>.{{{CONTEXT_LENGTH}}}))"
        f"(?:{_SEPARATORS}(?={_unit_part_pattern(UNITS[1:], compat)}))?"
        f"(?<phrase>{_chain_body_pattern(compat)}|{_shorthand_body_pattern(compat)}(?<shorthand>))"
        rf"(?:\k<hours>|\k<shorthand>\s?|{_SEPARATORS})"
        rf"(?=(?<after>[{WORD_CHARACTERS}\s]{{0,{CONTEXT_LENGTH}}}))"
    )
    return rf"(?Us)(?=[0-9A\s\-,&+])(?:{phrase_with_context}|{_SEPARATOR}{{8,}}+)"
