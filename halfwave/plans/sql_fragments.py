"""DuckDB SQL fragments shared by the SQL equivalents of several queries."""

RECTIFIED_EMBEDDING_SQL = "list_transform(embedding, lambda x: if(x <= 0, 0::FLOAT, x))"

COMPLETE_REVISIONS_SQL = """
SELECT DISTINCT ON (vec_id, revision) vec_id, revision, layer_id, embedding::DOUBLE[] AS xs
FROM layer_vectors JOIN layers USING (layer_id)
WHERE len(embedding) = width AND len(list_filter(embedding, lambda x: isfinite(x))) = width
"""

VALID_FINITE_ELEMENTS_SQL = """
SELECT * FROM (
    SELECT layer_id, produced_at, (generate_subscripts(embedding, 1) - 1)::INT AS pos,
           unnest(embedding)::DOUBLE AS x
    FROM layer_vectors JOIN layers USING (layer_id)
    WHERE len(embedding) = width
) WHERE isfinite(x)
"""


def portable_normal_sql(seed: int, row_col: str, pos_col: str) -> str:
    """Build the SQL equivalent of ``halfwave.functions.portable`` for the given columns."""
    digest = f"md5('{seed}:' || {row_col} || ':' || {pos_col})"
    u, v = (
        f"((('0x' || substr({digest}, {first_digit}, 8))::BIGINT + 0.5::DOUBLE) / 4294967296)"
        for first_digit in (1, 9)
    )
    return f"(sqrt(-2 * ln({u})) * cos(2 * pi() * {v}))::FLOAT"
