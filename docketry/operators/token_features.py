"""Token features for the tagger: lexical attributes, context features and hash buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import tokens
from docketry.functions.sql import identifier, let

# Maps each neighbour column to its attribute array and its offset from the current token.
_NEIGHBOUR_FEATURES = {
    "prev2_norm": ("norms", -2),
    "prev_norm": ("norms", -1),
    "next_norm": ("norms", 1),
    "next2_norm": ("norms", 2),
    "prev_shape": ("shapes", -1),
    "next_shape": ("shapes", 1),
}


def explode_token_texts(
    texts: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token with ``keep_columns``, ``token_index`` and ``token``, without character offsets."""
    return texts.selectExpr(
        *map(identifier, keep_columns),
        f"posexplode({tokens.token_texts('text')}) AS (token_index, token)",
    )


def count_token_occurrences(
    texts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``token``. Map-side aggregation prevents skew from frequent tokens."""
    return (
        explode_token_texts(texts, group_by)
        .groupBy(*group_by, "token")
        .agg(F.expr("count(*) AS occurrences"))
    )


def extract_token_features(texts: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per token with its own and its neighbours' attributes. Out-of-range neighbours are null.

    Neighbours are looked up in per-document arrays, which avoids a window function and a shuffle.
    """
    attributes = tokens.attributes("token")
    neighbours_sql = ", ".join(
        f"get({array_name}, token_index + {offset}) AS {column}"
        for column, (array_name, offset) in _NEIGHBOUR_FEATURES.items()
    )
    features_sql = let(
        forms=tokens.token_texts("text"),
        norms=f"transform(forms, token -> {attributes['norm']})",
        shapes=f"transform(forms, token -> {attributes['shape']})",
        result=f"""transform(forms, (token, token_index) -> struct(
            token_index AS token_index, norms[token_index] AS norm, {attributes["prefix"]} AS prefix,
            {attributes["suffix"]} AS suffix, shapes[token_index] AS shape, {neighbours_sql}))""",
    )
    return texts.selectExpr(*map(identifier, keep_columns), f"inline({features_sql})")


def compute_bucket_usage(texts: DataFrame) -> DataFrame:
    """Return each attribute value's occurrence count, its hash bucket, and the number of values in that bucket."""
    stack_args = ", ".join(
        f"'{attribute}', {value_sql}, {tokens.TABLE_SIZES[attribute]}"
        for attribute, value_sql in tokens.attributes("token").items()
    )
    unpivoted_df = count_token_occurrences(texts).selectExpr(
        "occurrences",
        f"stack({len(tokens.TABLE_SIZES)}, {stack_args}) AS (attribute, value, table_size)",
    )
    counts_df = unpivoted_df.groupBy("attribute", "value", "table_size").agg(
        F.expr("sum(occurrences) AS occurrences")
    )
    hashed_df = counts_df.selectExpr(
        "* EXCEPT (table_size)", f"{tokens.bucket('value', 'table_size')} AS bucket"
    )
    return hashed_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY attribute, bucket) AS bucket_values"
    )
