"""Queries that multiply stored vectors by Gaussian random matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from halfwave.functions.elements import all_finite
from halfwave.operators import projection
from halfwave.operators.elements import explode_elements
from halfwave.operators.revisions import REVISION_KEY, deduplicate_revisions
from halfwave.plans.defaults import EMBEDDING_DIM, EXAMPLE_DIM, SEED
from halfwave.plans.sql_fragments import portable_normal_sql
from halfwave.reports.depth import signal_by_depth
from halfwave.reports.kernel import class_similarity
from halfwave.sources.tables import read_table


def gaussian_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project finite, non-empty ``layer_vectors`` to 16 dimensions, roughly preserving distance."""
    vectors = read_table(spark, sf_dir, "layer_vectors")
    valid_vectors = vectors.filter(
        (array_size("embedding") > 0) & all_finite("embedding")
    )
    projected = projection.random_projection("embedding", n_outputs=16, seed=SEED)
    return explode_elements(
        deduplicate_revisions(valid_vectors).select(
            *REVISION_KEY, projected.alias("embedding")
        )
    )


GAUSSIAN_PROJECTION_SQL = f"""
WITH elements AS (
    SELECT vec_id, revision, generate_subscripts(embedding, 1) - 1 AS p, unnest(embedding) AS x
    FROM (SELECT DISTINCT ON (vec_id, revision) * FROM layer_vectors)
    WHERE len(list_filter(embedding, lambda e: isfinite(e))) = len(embedding)
), weights AS (
    SELECT p, pos, {portable_normal_sql(SEED, "pos", "p")} AS weight
    FROM (SELECT p, unnest(range(16))::INT AS pos FROM (SELECT DISTINCT p FROM elements))
)
SELECT vec_id, revision, pos, sum(weight::DOUBLE * x) / 4 AS value
FROM elements JOIN weights USING (p)
GROUP BY vec_id, revision, pos
"""


def random_relu_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 128 random ReLU features for each finite, full-length vector in ``embeddings``."""
    features = projection.random_relu_features("embedding", EMBEDDING_DIM, 128, SEED)
    vectors = read_table(spark, sf_dir, "embeddings")
    return explode_elements(vectors.withColumn("embedding", features))


RANDOM_RELU_FEATURES_SQL = f"""
WITH elements AS (
    SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS p, unnest(embedding) AS x
    FROM embeddings
    WHERE len(embedding) = {EMBEDDING_DIM}
      AND len(list_filter(embedding, lambda e: isfinite(e))) = {EMBEDDING_DIM}
), weights AS (
    SELECT p, pos, {portable_normal_sql(SEED, "pos", "p")} AS weight
    FROM (SELECT range AS p, unnest(range(128))::INT AS pos FROM range({EMBEDDING_DIM}))
)
SELECT vec_id, pos, greatest(sum(weight::DOUBLE * x), 0) / sqrt({EMBEDDING_DIM}) AS value
FROM elements JOIN weights USING (p)
GROUP BY vec_id, pos
"""


def stacked_relu_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report signal propagation of ``embeddings`` through each of eight random ReLU layers."""
    return signal_by_depth(
        read_table(spark, sf_dir, "embeddings"), EMBEDDING_DIM, max_depth=8
    )


def relu_kernel_class_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the similarity between classes in ``labeled_vectors`` using ReLU features."""
    return class_similarity(
        read_table(spark, sf_dir, "labeled_vectors"), EXAMPLE_DIM, seed=SEED
    )
