"""Character classes and whitespace handling shared by the text rules."""

from docketry.functions.sql import literal

# Unicode letters, digits and the underscore, for use inside [...]. U+10000 is already a letter, but is listed because
# Java lookbehinds only step by code point if the pattern contains a literal outside the Basic Multilingual Plane.
WORD_CHARACTERS = r"\p{L}\p{Nd}_" + "\U00010000"

# Matches any whitespace run except a single ASCII space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"
_BLANK_PATTERN = r"(?U)\A\s*+\z"
_STRIP_PATTERN = r"(?Us)\A\s*+(.*\S)"


def collapse_spaces(text: str) -> str:
    """Collapse each run of Unicode whitespace to a single space."""
    return f"regexp_replace({text}, {literal(_IRREGULAR_WHITESPACE_PATTERN)}, ' ')"


def strip_spaces(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_extract({text}, {literal(_STRIP_PATTERN)}, 1)"


def is_blank(text: str) -> str:
    """Check whether a text is null, empty or only whitespace."""
    return f"coalesce({text} RLIKE {literal(_BLANK_PATTERN)}, true)"


def strip_byte_order_mark(text: str) -> str:
    """Drop the byte-order mark that some editors put at the start of a file."""
    return f"if(startswith({text}, '\\uFEFF'), substring({text}, 2), {text})"
