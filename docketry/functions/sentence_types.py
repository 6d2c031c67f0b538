"""Keyword rules for classifying the type of sentence a text imposes."""

from collections.abc import Mapping

from docketry.functions.sql import let, literal, string_array, string_map

SENTENCE_TYPES = ("confinement", "probation", "suspension")

# Maps each keyword to its sentence type, highest priority first.
TYPE_KEYWORDS = {
    "JAIL": "confinement",
    "CONF": "confinement",
    "PROB": "probation",
    "SUSP": "suspension",
}


def find_keywords(
    text: str, compat: bool = False, keywords: Mapping[str, str] = TYPE_KEYWORDS
) -> str:
    """Return the keywords that occur as substrings, in priority order. ``compat`` makes matching case-sensitive."""
    return let(
        haystack=text if compat else f"upper({text})",
        result=f"filter({string_array(keywords)}, keyword -> contains(haystack, keyword))",
    )


def keyword_to_sentence_type(
    keyword: str, keywords: Mapping[str, str] = TYPE_KEYWORDS
) -> str:
    """Look up the sentence type for a keyword."""
    return f"{string_map(keywords)}[{keyword}]"


def sentence_type(
    text: str, compat: bool = False, keywords: Mapping[str, str] = TYPE_KEYWORDS
) -> str:
    """Return the sentence type of the highest-priority keyword anywhere in the text, or null if none matches."""
    search_text = text if compat else f"upper({text})"
    cases = [
        f"WHEN contains({search_text}, {literal(keyword)}) THEN {literal(type_name)}"
        for keyword, type_name in keywords.items()
    ]
    return f"CASE {' '.join(cases)} END" if cases else "string(NULL)"
