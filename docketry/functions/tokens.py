"""SQL expressions for tokenization and token attributes.

A token is a maximal run of Unicode letters, a maximal run of ASCII digits, or any other single character except
space, tab, CR and LF. Offsets are zero-based, end-exclusive and measured in code points.
"""

from docketry.functions.sql import let, literal

WORD_PATTERN = r"\p{L}++"
TOKEN_PATTERN = rf"{WORD_PATTERN}|[0-9]++|[^ \t\r\n]"

# Number of rows in the hashed feature table for each token attribute.
TABLE_SIZES = {"norm": 5000, "prefix": 1000, "suffix": 2500, "shape": 2500}

_SHAPE_RULES = (
    (r"[\p{L}&&\P{Lu}]", "x"),
    (r"\p{Lu}", "X"),
    (r"(XXXX)X+|(xxxx)x+", "$1$2"),
)


def token_texts(text: str) -> str:
    """Build SQL that tokenizes text into ``array<string>``. Cheaper than ``tokens`` when offsets are not needed."""
    return f"regexp_extract_all({text}, {literal(TOKEN_PATTERN)}, 0)"


def words(text: str) -> str:
    """Build SQL that extracts the alphabetic tokens as ``array<string>``."""
    return f"regexp_extract_all({text}, {literal(WORD_PATTERN)}, 0)"


def pieces(text: str) -> str:
    """Build SQL that extracts tokens as ``array<string>``, keeping each leading whitespace character as a space."""
    normalized_text = (
        rf"replace(replace(replace({text}, '\t', ' '), '\r', ' '), '\n', ' ')"
    )
    piece_pattern = rf"\G *+(?:{TOKEN_PATTERN})"
    return f"regexp_extract_all({normalized_text}, {literal(piece_pattern)}, 0)"


def tokens(text: str) -> str:
    """Build SQL that tokenizes text into ``array<struct<start, end, text>>``.

    Spark's regex functions do not return match offsets, so each token is extracted with its leading spaces and its
    end offset is the cumulative length of these pieces. Building that prefix sum in a fold would take quadratic time
    on long texts. Instead, each piece expands to a sequence from its length down to 1, and each 1 marks a token end.
    """
    return let(
        pieces=pieces(text),
        countdown="flatten(transform(pieces, piece -> sequence(length(piece), 1, -1)))",
        ends="array_remove(transform(countdown, (remaining, place) -> if(remaining = 1, place + 1, 0)), 0)",
        result="""zip_with(
            transform(pieces, piece -> ltrim(piece)), ends,
            (token, stop) -> named_struct('start', stop - length(token), 'end', stop, 'text', token))""",
    )


def shape(token: str) -> str:
    """Build SQL for the word shape: uppercase as ``X``, other letters ``x``, ASCII digits ``d``, runs capped at 4."""
    fallback_expr = token
    for pattern, replacement in _SHAPE_RULES:
        fallback_expr = (
            f"regexp_replace({fallback_expr}, {literal(pattern)}, '{replacement}')"
        )

    def starts_in_range(first_char: str, last_char: str) -> str:
        return f"{token} >= '{first_char}' AND {token} < '{chr(ord(last_char) + 1)}'"

    # Nearly all tokens have a simple shape, and checking for it is several times faster than the regex fallback.
    is_ascii = f"length({token}) = octet_length({token})"
    fast_paths = {
        "dddd": starts_in_range("0", "9"),
        "XXXX": f"{starts_in_range('A', 'Z')} AND {token} = upper({token}) AND {is_ascii}",
        "xxxx": f"{starts_in_range('a', 'z')} AND {token} = lower({token}) AND {is_ascii}",
        "Xxxxx": f"{starts_in_range('A', 'Z')} AND {token} RLIKE '^.[a-z]++$'",
    }
    cases = " ".join(
        f"WHEN {condition} THEN substring('{template}', 1, length({token}))"
        for template, condition in fast_paths.items()
    )
    return f"CASE {cases} WHEN {token} < 'A' THEN {token} ELSE {fallback_expr} END"


def attributes(token: str) -> dict[str, str]:
    """Build SQL for each token attribute used as a tagger feature: lowercase form, prefix, suffix and shape."""
    return {
        "norm": f"lower({token})",
        "prefix": f"substring({token}, 1, 1)",
        "suffix": f"substring({token}, -3)",
        "shape": shape(token),
    }


def bucket(value: str, table_size: int | str) -> str:
    """Build SQL that hashes an attribute value to a row index in a feature table."""
    return f"int(pmod(xxhash64({value}), {table_size}))"
