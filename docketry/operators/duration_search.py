"""Extract durations from a text column, one row per match. All transformations are row-level and support streaming."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from docketry.functions import durations
from docketry.functions.duration_patterns import UNITS
from docketry.functions.sql import identifier
from docketry.operators.analysis import DEFAULT_RULES, Rules

COUNT_COLUMNS = tuple(f"n_{unit.name}" for unit in UNITS)


def with_unit_counts(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the ``phrase`` column into a count per unit (``n_years`` to ``n_hours``) and the total ``days``."""
    parsed_df = df.selectExpr(
        "*", f"{durations.parse_unit_counts('phrase')} AS _counts"
    )
    count_exprs = [
        f"_counts[{index}] AS {column}" for index, column in enumerate(COUNT_COLUMNS)
    ]
    days_expr = durations.counts_to_days("_counts", rules.days_per_unit)
    return parsed_df.selectExpr(
        "* EXCEPT (_counts)", *count_exprs, f"{days_expr} AS days"
    )


def _explode_phrases(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_column: str,
    rules: Rules,
    search_fn: Callable[..., str],
    index_column: str,
) -> DataFrame:
    """Explode the array built by ``search_fn``, whose elements are phrases or structs with a ``phrase`` field."""
    keep_exprs = list(map(identifier, keep_columns))
    matches_expr = search_fn(identifier(text_column), rules.compat)
    exploded_df = df.selectExpr(
        *keep_exprs, f"posexplode({matches_expr}) AS ({index_column}, _found)"
    )
    fields_expr = (
        "_found AS phrase"
        if dict(exploded_df.dtypes)["_found"] == "string"
        else "_found.*"
    )
    return with_unit_counts(
        exploded_df.selectExpr(*keep_exprs, index_column, fields_expr), rules
    )


def search_durations(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_column: str = "text",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per distinct duration phrase in each text.

    Each row has ``keep_columns``, ``mention_index``, ``phrase``, the unit counts, ``days``, and the context words
    around the phrase's first occurrence as ``pre_text`` and ``post_text``.
    """
    return _explode_phrases(
        df, keep_columns, text_column, rules, durations.mentions, "mention_index"
    )


def search_phrases(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_column: str = "text",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``search_durations``, but omit the context words, which account for most of its cost."""
    return _explode_phrases(
        df, keep_columns, text_column, rules, durations.mention_phrases, "mention_index"
    )


def find_durations(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_column: str = "text",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``search_durations``, but keep duplicate phrases and index the rows by ``find_index``."""
    return _explode_phrases(
        df, keep_columns, text_column, rules, durations.finds, "find_index"
    )


def find_chains(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_column: str = "text",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per compound duration such as ``1 YEAR AND 6 MOS``, indexed by ``chain_index``."""
    return _explode_phrases(
        df, keep_columns, text_column, rules, durations.chain_phrases, "chain_index"
    )


def find_shorthands(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_column: str = "text",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per shorthand duration such as ``11/29``, indexed by ``term_index``."""
    return _explode_phrases(
        df, keep_columns, text_column, rules, durations.shorthand_phrases, "term_index"
    )
