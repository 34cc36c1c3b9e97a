"""Queries that sample from the standard normal distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence

from halfwave.functions.portable import portable_normal
from halfwave.jobs.draw import process_requests, write_rectified_matrix
from halfwave.operators.elements import explode_elements
from halfwave.operators.noise import rectify_with_noise
from halfwave.plans.defaults import EMBEDDING_DIM, SEED
from halfwave.plans.sql_fragments import portable_normal_sql
from halfwave.reports.draw_audit import audit_draws
from halfwave.session import new_run_folder
from halfwave.sources import gaussian
from halfwave.sources.tables import read_table


def gaussian_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a seeded standard normal matrix shaped like ``embeddings``, one row per element."""
    n_rows = read_table(spark, sf_dir, "embeddings").count()
    return explode_elements(
        gaussian.gaussian_vectors(spark, n_rows, EMBEDDING_DIM, SEED)
    )


def rectified_gaussian_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the ``gaussian_vectors`` matrix, apply ReLU, write it and explode its elements."""
    n_rows = read_table(spark, sf_dir, "embeddings").count()
    path = new_run_folder(spark, "rectified-matrix")
    return explode_elements(
        write_rectified_matrix(spark, path, n_rows, EMBEDDING_DIM, SEED)
    )


def portable_rectified_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a rectified matrix shaped like ``embeddings`` that other systems can reproduce."""
    n_rows = read_table(spark, sf_dir, "embeddings").count()
    matrix = gaussian.rectified_gaussian_vectors(
        spark, n_rows, EMBEDDING_DIM, SEED, portable=True
    )
    return explode_elements(matrix)


PORTABLE_RECTIFIED_VECTORS_SQL = f"""
SELECT vec_id, pos, greatest({portable_normal_sql(SEED, "vec_id", "pos")}, 0)::DOUBLE AS value
FROM (SELECT vec_id, unnest(range({EMBEDDING_DIM}))::INT AS pos
      FROM (SELECT row_number() OVER () - 1 AS vec_id FROM embeddings))
"""


def keyed_gaussian_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a Gaussian vector from each id in ``embeddings``, reproducible in other systems."""
    positions = explode(sequence(lit(0), lit(EMBEDDING_DIM - 1)))
    return (
        read_table(spark, sf_dir, "embeddings")
        .select("vec_id", positions.alias("pos"))
        .withColumn("value", portable_normal(SEED, "vec_id", "pos").cast("double"))
    )


KEYED_GAUSSIAN_VECTORS_SQL = f"""
SELECT vec_id, pos, {portable_normal_sql(SEED, "vec_id", "pos")}::DOUBLE AS value
FROM (SELECT vec_id, unnest(range({EMBEDDING_DIM}))::INT AS pos FROM embeddings)
"""


def rectified_draw_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate and write a rectified matrix for each valid request; quarantine invalid requests."""
    requests = read_table(spark, sf_dir, "draw_requests")
    return process_requests(requests, new_run_folder(spark, "draw-requests")).matrices


def packed_draw_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each valid request's rectified matrix as raw buffers; quarantine invalid requests."""
    requests = read_table(spark, sf_dir, "draw_requests")
    return process_requests(
        requests, new_run_folder(spark, "packed-requests"), packed=True
    ).matrices


def gaussian_draw_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the moments and lag-1 correlations of ``gaussian_vectors`` for ten seeds."""
    n_rows = read_table(spark, sf_dir, "embeddings").count()
    return audit_draws(spark, n_rows, EMBEDDING_DIM, range(SEED, SEED + 10))


def noisy_relu(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add seeded Gaussian noise scaled by each layer's ``noise_std``, then apply ReLU."""
    vectors = read_table(spark, sf_dir, "layer_vectors")
    return rectify_with_noise(vectors, read_table(spark, sf_dir, "layers"), SEED)
