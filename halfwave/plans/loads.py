"""Queries that run a load job and return its output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfwave.jobs.load import load_validated
from halfwave.jobs.prune import prune_units
from halfwave.jobs.quantize import store_quantized
from halfwave.jobs.standardize import store_standardized
from halfwave.jobs.unusual import detect_outliers
from halfwave.jobs.upsert import upsert_by_arrival
from halfwave.plans.sql_fragments import COMPLETE_REVISIONS_SQL, RECTIFIED_EMBEDDING_SQL
from halfwave.session import new_run_folder
from halfwave.sources.tables import read_table, table_path


def relu_checked_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ``layer_vectors`` into rectified and quarantine tables, and return each row's status."""
    # Infer schemas from the files so that the job can validate them against the declared schemas.
    vectors = spark.read.parquet(table_path(sf_dir, "layer_vectors"))
    layers = spark.read.parquet(table_path(sf_dir, "layers"))
    result = load_validated(vectors, layers, new_run_folder(spark, "checked-load"))
    quarantined = result.quarantine.withColumn("embedding", lit(None))
    return result.vectors.unionByName(quarantined).select(
        "vec_id", "revision", "layer_id", "status", "embedding"
    )


RELU_CHECKED_LOAD_SQL = f"""
WITH checked AS (
    SELECT DISTINCT ON (vec_id, revision) vec_id, revision, v.layer_id, embedding,
           CASE WHEN l.layer_id IS NULL THEN 'unknown_layer'
                WHEN embedding IS NULL THEN 'no_vector'
                WHEN len(embedding) <> width THEN 'wrong_width'
                WHEN len(list_filter(embedding, lambda x: isfinite(x))) < width THEN 'not_finite'
                ELSE 'ok' END AS status
    FROM layer_vectors v LEFT JOIN layers l ON v.layer_id = l.layer_id
)
SELECT vec_id, revision, layer_id, status,
       CASE WHEN status = 'ok' THEN {RECTIFIED_EMBEDDING_SQL} END AS embedding
FROM checked
"""


def relu_upsert_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert ``layer_vectors`` in weekly batches, keeping the highest revision of each id."""
    vectors = read_table(spark, sf_dir, "layer_vectors")
    path = new_run_folder(spark, "latest-vectors")
    return upsert_by_arrival(vectors, path, timedelta(weeks=1), compact=True)


RELU_UPSERT_LATEST_SQL = f"""
SELECT vec_id, revision, layer_id, received_at, {RECTIFIED_EMBEDDING_SQL} AS embedding
FROM layer_vectors
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY revision DESC) = 1
"""


def relu_quantized_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write rectified ``layer_vectors`` quantized to 8 bits, with per-vector quantization error."""
    tables = (read_table(spark, sf_dir, name) for name in ("layer_vectors", "layers"))
    return store_quantized(*tables, new_run_folder(spark, "quantized")).vectors


RELU_QUANTIZED_STORE_SQL = f"""
WITH usable AS ({COMPLETE_REVISIONS_SQL}), ranges AS (
    SELECT layer_id, min(x) AS top
    FROM (SELECT layer_id, x FROM (SELECT layer_id, unnest(xs) AS x FROM usable) WHERE x > 0
          QUALIFY 1000 * count(*) OVER (PARTITION BY layer_id ORDER BY x)
                  >= 999 * count(*) OVER (PARTITION BY layer_id))
    GROUP BY layer_id
), coded AS (
    SELECT *, coalesce(top, 0) AS range_max,
           [if(x <= 0, 0, least(255, floor(255 * x / top + 0.5)))::INT FOR x IN xs] AS codes
    FROM usable LEFT JOIN ranges USING (layer_id)
)
SELECT vec_id, revision, layer_id, range_max,
       unhex(coalesce(array_to_string([printf('%02x', q) FOR q IN codes], ''), '')) AS payload,
       len([x FOR x IN xs IF x > range_max])::INT AS n_clipped,
       coalesce(list_sum([(greatest(p[1], 0) - p[2] * range_max / 255) ** 2
                          FOR p IN list_zip(xs, codes)]), 0) AS squared_error
FROM coded
"""


def relu_unit_pruning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank units by activation times absolute gradient, prune the lowest and write the vectors."""
    table_names = "layer_vectors", "vector_gradients", "layers"
    tables = (read_table(spark, sf_dir, name) for name in table_names)
    return prune_units(*tables, new_run_folder(spark, "pruned")).ranking


RELU_UNIT_PRUNING_SQL = f"""
WITH usable AS ({COMPLETE_REVISIONS_SQL}), gradients AS (
    SELECT DISTINCT ON (grad_id) * FROM vector_gradients
    WHERE len(list_filter(gradient, lambda x: isfinite(x))) = len(gradient)
), units AS (
    SELECT layer_id, pos, count(g) AS n_gradients,
           coalesce(sum(abs(g) * if(x > 0, x, 0)), 0) AS importance
    FROM (SELECT layer_id, (generate_subscripts(xs, 1) - 1)::INT AS pos, unnest(xs) AS x,
                 unnest(gradient) AS g
          FROM usable v LEFT JOIN gradients d
               ON v.vec_id = d.vec_id AND v.revision = d.revision AND len(xs) = len(gradient))
    GROUP BY layer_id, pos
)
SELECT *, row_number() OVER earlier::INT AS place,
       sum(importance) OVER layer = 0
       OR coalesce(sum(importance) OVER earlier, 0) < 0.99 * sum(importance) OVER layer AS kept
FROM units
WINDOW layer AS (PARTITION BY layer_id),
       earlier AS (PARTITION BY layer_id ORDER BY importance DESC, pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def relu_standardized_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize ``layer_vectors`` per unit to mean 0 and variance 1, apply ReLU and write."""
    tables = (read_table(spark, sf_dir, name) for name in ("layer_vectors", "layers"))
    return store_standardized(*tables, new_run_folder(spark, "standardized")).vectors


RELU_STANDARDIZED_UNITS_SQL = f"""
WITH usable AS ({COMPLETE_REVISIONS_SQL}), scaled AS (
    SELECT vec_id, revision, pos,
           ((x - avg(x) OVER unit) / sqrt(var_pop(x) OVER unit + 0.00001))::FLOAT AS z
    FROM (SELECT *, unnest(xs) AS x, generate_subscripts(xs, 1) AS pos FROM usable)
    WINDOW unit AS (PARTITION BY layer_id, pos)
)
SELECT vec_id, revision, layer_id,
       coalesce(list(if(z <= 0, 0::FLOAT, z) ORDER BY pos) FILTER (pos > 0), []) AS embedding
FROM usable LEFT JOIN scaled USING (vec_id, revision)
GROUP BY ALL
"""


def unusual_activations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each rectified vector's anomaly score within its layer, and quarantine outliers."""
    tables = (read_table(spark, sf_dir, name) for name in ("layer_vectors", "layers"))
    return detect_outliers(*tables, new_run_folder(spark, "screened")).scores()
