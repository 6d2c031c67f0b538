"""Convert English number words to digits."""

from docketry.functions.characters import WORD_CHARACTERS
from docketry.functions.sql import let, literal

# Supported number words and their values.
NUMBER_WORDS = {
    "zero": 0,
    "one": 1,
    "two": 2,
    "three": 3,
    "four": 4,
    "five": 5,
    "six": 6,
    "seven": 7,
    "eight": 8,
    "nine": 9,
    "ten": 10,
    "eleven": 11,
    "twelve": 12,
    "thirteen": 13,
    "fourteen": 14,
    "fifteen": 15,
    "sixteen": 16,
    "seventeen": 17,
    "eighteen": 18,
    "nineteen": 19,
    "twenty": 20,
    "thirty": 30,
    "forty": 40,
    "fifty": 50,
    "sixty": 60,
    "seventy": 70,
    "eighty": 80,
    "ninety": 90,
}


def _number_pattern(compat: bool) -> str:
    alternatives = list(NUMBER_WORDS)
    if not compat:
        tens = "|".join(word for word, value in NUMBER_WORDS.items() if value >= 20)
        ones = "|".join(word for word, value in NUMBER_WORDS.items() if 1 <= value <= 9)
        alternatives.insert(0, f"(?:{tens})[- ](?:{ones})")
    # A lookahead on the first three letters rejects most words without trying every alternative.
    prefix_pattern = "".join(
        f"[{''.join(sorted({word[index] for word in NUMBER_WORDS}))}]"
        for index in range(3)
    )
    return f"(?=(?i:{prefix_pattern}))(?<![{WORD_CHARACTERS}])(?i:{'|'.join(alternatives)})(?![{WORD_CHARACTERS}])"


def words_to_digits(text: str, compat: bool = False) -> str:
    """Replace standalone number words with digits, ignoring ASCII case and leaving other text unchanged.

    ``Twenty-four`` becomes ``24``. With ``compat``, each word is replaced separately, giving ``20-4``.
    """
    pattern = literal(_number_pattern(compat))
    map_entries = ", ".join(
        f"'{word}', {value}" for word, value in NUMBER_WORDS.items()
    )
    number = f"aggregate(split(lower(spelling), '[- ]'), 0, (total, word) -> total + map({map_entries})[word])"
    return let(
        written=text,
        spellings=f"regexp_extract_all(written, {pattern}, 0)",
        result=f"""if(
            size(spellings) = 0,
            written,
            array_join(
                zip_with(split(written, {pattern}), spellings,
                         (gap, spelling) -> concat(gap, coalesce(string({number}), ''))),
                ''))""",
    )
