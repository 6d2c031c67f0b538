"""Helpers for composing Spark SQL expressions safely."""

from collections.abc import Iterable, Mapping


def literal(value: str) -> str:
    """Quote a string as a SQL literal. The ``$`` in ``${`` is escaped to prevent Spark's variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name so that it can contain spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def string_map(entries: Mapping[str, str]) -> str:
    """Build a ``map<string, string>`` literal."""
    return f"map_from_arrays({string_array(entries)}, {string_array(entries.values())})"


def let(*, result: str, **bindings: str) -> str:
    """Bind intermediate values to names, in order, and return ``result`` computed from them.

    Spark does no common subexpression elimination inside lambdas and inlines intermediate columns into them, so an
    expensive array would be recomputed per element. A value bound as a lambda variable is evaluated once per row.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
