"""Independent DuckDB SQL reference queries for ``features``, run against views named after the input tables."""

_TOKENS_EXPR = r"regexp_extract_all(text, '\p{L}+|[0-9]+|[^ \t\r\n]')"

TOKEN_VECTORS = f"""
SELECT doc_id, token_index, token, word IS NOT NULL AS known,
       coalesce(vector[1], 0)::DOUBLE AS first_value,
       sqrt(coalesce(list_sum(list_transform(vector, lambda v: v::DOUBLE * v::DOUBLE)), 0)) AS vector_norm
FROM (
    SELECT doc_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_index, unnest(tokens) AS token
    FROM (SELECT doc_id, {_TOKENS_EXPR} AS tokens FROM dataset_docs)
)
LEFT JOIN word_vectors ON word = token
"""

VECTOR_COVERAGE = f"""
SELECT source,
       count(*) AS tokens,
       count(*) FILTER (word IS NULL) AS unknown_tokens,
       count(DISTINCT token) AS distinct_tokens,
       count(DISTINCT token) FILTER (word IS NULL) AS distinct_unknown_tokens,
       count(word) / count(*) AS coverage
FROM (SELECT source, unnest({_TOKENS_EXPR}) AS token FROM sentence_texts)
LEFT JOIN word_vectors ON word = token
GROUP BY source
"""
