"""Strict parsing of loosely typed JSON.

``from_json`` is permissive: it accepts a single object as an array, skips some syntax errors, ignores trailing
content after the first value and coerces numbers to strings. These helpers return null in those cases instead.
"""

from collections.abc import Iterable

from docketry.functions.sql import identifier, let, literal

# Options that restrict Spark's parser to standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_variant_list(
    text: str, fields: Iterable[str], single_quotes: bool = False
) -> str:
    """Parse an array of objects into structs of variant ``fields``; null unless the text is exactly one such array."""
    return parse_typed_list(
        text, [f"{identifier(field)}: variant" for field in fields], single_quotes
    )


def parse_typed_list(
    text: str, field_definitions: Iterable[str], single_quotes: bool = False
) -> str:
    """Parse an array of objects into structs; null unless the text is exactly one array matching the schema."""
    struct_fields = ", ".join([*field_definitions, "_seal: string"])
    is_valid = "get(get(envelope.pair, 1), 0)._seal = seal AND forall(get(envelope.pair, 0), item -> item IS NOT NULL)"
    return _parse_single_value(
        text, f"array<struct<{struct_fields}>>", ("[", "]"), is_valid, single_quotes
    )


def parse_typed_object(text: str, field_definitions: str) -> str:
    """Parse an object into a struct; null unless the text is exactly one object matching the schema."""
    is_valid = "get(envelope.pair, 1)._seal = seal"
    return _parse_single_value(
        text,
        f"struct<{field_definitions}, _seal: string>",
        ("", ""),
        is_valid,
        single_quotes=False,
    )


def _parse_single_value(
    text: str,
    value_type: str,
    brackets: tuple[str, str],
    is_valid: str,
    single_quotes: bool,
) -> str:
    """Parse exactly one JSON value by wrapping it in an envelope, followed by a sentinel holding the text's hash.

    The sentinel (``_seal``) parses as the second of two elements only if the text is a single complete value. Any
    error that Spark skipped populates the corrupt record column, ``damaged``.
    """
    options = STRICT_JSON_OPTIONS | {
        "allowSingleQuotes": str(single_quotes),
        "columnNameOfCorruptRecord": "damaged",
    }
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    wrapped_json = (
        """concat('{"pair":[', json_text, ',%s{"_seal":', seal, '}%s]}')""" % brackets
    )
    return let(
        json_text=text,
        seal="string(xxhash64(json_text))",
        envelope=f"from_json({wrapped_json}, {literal(f'pair array<{value_type}>, damaged string')}, map({options_sql}))",
        result=f"if(envelope.damaged IS NULL AND array_size(envelope.pair) = 2 AND {is_valid}, envelope.pair[0], NULL)",
    )


def variant_to_string(variant: str) -> str:
    """Return a variant's value if it is a string, otherwise null."""
    return (
        f"if(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def variant_to_int(variant: str) -> str:
    """Cast a variant to int if it is a whole number that fits in 32 bits (``4.0`` becomes 4), otherwise null."""
    return let(
        amount=f"if(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS double))",
        result=double_to_int("amount"),
    )


def double_to_int(value: str) -> str:
    """Cast a double to int if it is a whole number that fits in 32 bits, otherwise null."""
    return f"if({value} = rint({value}), try_cast({value} AS int), NULL)"
