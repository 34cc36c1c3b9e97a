"""Queries that apply ReLU to stored data in dense, packed and sparse formats."""

from pyspark.sql import DataFrame, SparkSession

from halfwave.jobs.load import load_packed
from halfwave.operators.backward import backpropagate_gradients
from halfwave.operators.elements import rectified_elements, split_signs
from halfwave.operators.packed import rectify_packed
from halfwave.operators.sparse import encode_sparse, rectify_cells
from halfwave.session import new_run_folder
from halfwave.sources.tables import read_table


def relu(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ReLU to ``embeddings`` and return one row per element."""
    return rectified_elements(read_table(spark, sf_dir, "embeddings"))


RELU_SQL = """
SELECT vec_id, (place - 1)::INT AS pos, if(x <= 0, 0, x::DOUBLE) AS value
FROM (SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS x
      FROM embeddings)
"""


def relu_sign_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split every element of ``embeddings`` into its positive and negative parts."""
    return split_signs(read_table(spark, sf_dir, "embeddings"))


RELU_SIGN_SPLIT_SQL = """
SELECT vec_id, (place - 1)::INT AS pos,
       if(x <= 0, 0, x::DOUBLE) AS plus_value,
       if(x >= 0 AND NOT isnan(x), 0, -x::DOUBLE) AS minus_value
FROM (SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding) AS x
      FROM embeddings)
"""


def relu_packed_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ReLU to matrices stored as raw float buffers, preserving their layout."""
    return rectify_packed(read_table(spark, sf_dir, "packed_matrices"))


def relu_unpacked_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one rectified vector per packed matrix row, and quarantine malformed matrices."""
    matrices = read_table(spark, sf_dir, "packed_matrices")
    return load_packed(matrices, new_run_folder(spark, "unpacked-rows")).vectors


def relu_sparse_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum sparse matrix entries per cell, and keep the cells that are nonzero after ReLU."""
    return rectify_cells(read_table(spark, sf_dir, "sparse_cells"))


RELU_SPARSE_CELLS_SQL = """
SELECT sparse_id, row_no, pos, sum(cell_value::DOUBLE) AS value
FROM sparse_cells
WHERE cell_value IS NOT NULL AND row_no >= 0 AND pos >= 0
GROUP BY sparse_id, row_no, pos
HAVING isnan(value) OR value > 0
"""


def relu_sparse_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ReLU to ``layer_vectors``, keeping the positions and values of nonzero elements."""
    vectors = read_table(spark, sf_dir, "layer_vectors")
    return encode_sparse(vectors.select("vec_id", "revision", "embedding"))


RELU_SPARSE_ENCODING_SQL = """
SELECT vec_id, revision, len(embedding)::INT AS dim,
       list_filter(range(len(embedding)),
                   lambda p: (embedding[p + 1] <= 0) IS NOT TRUE)::INT[] AS positions,
       list_filter(embedding, lambda x: (x <= 0) IS NOT TRUE) AS kept_values
FROM layer_vectors
"""


def relu_backward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backpropagate each stored gradient through ReLU, using its matching input vector."""
    gradients = read_table(spark, sf_dir, "vector_gradients")
    return backpropagate_gradients(
        gradients, read_table(spark, sf_dir, "layer_vectors")
    )


# DISTINCT ON would be shorter, but turns a gradient's -0.0 into +0.0.
RELU_BACKWARD_SQL = """
SELECT grad_id,
       CASE WHEN v.vec_id IS NULL THEN 'no_match'
            WHEN len(embedding) = len(gradient) THEN 'ok'
            ELSE 'bad_shape' END AS status,
       CASE WHEN len(embedding) = len(gradient) THEN
           list_transform(embedding, lambda x, place:
               CASE WHEN x IS NULL THEN NULL WHEN x <= 0 THEN 0::FLOAT ELSE gradient[place] END)
       END AS input_gradient
FROM (FROM vector_gradients QUALIFY row_number() OVER (PARTITION BY grad_id) = 1) g
LEFT JOIN (FROM layer_vectors QUALIFY row_number() OVER (PARTITION BY vec_id, revision) = 1) v
       ON g.vec_id = v.vec_id AND g.revision = v.revision
"""
