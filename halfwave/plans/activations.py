"""Queries that report per-layer and per-unit ReLU activation statistics for ``layer_vectors``."""

from pyspark.sql import DataFrame, SparkSession

from halfwave.plans.sql_fragments import VALID_FINITE_ELEMENTS_SQL
from halfwave.reports import layers, units
from halfwave.reports.strongest import top_k_activations
from halfwave.sources.tables import read_table


def layer_sparsity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the sparsity, mean and mean square of each layer's ReLU activations."""
    return layers.sparsity(*_read_vectors_and_layers(spark, sf_dir))


LAYER_SPARSITY_SQL = """
WITH vectors AS (
    SELECT layer_id, count(*) AS n_vectors FROM layer_vectors GROUP BY layer_id
), elements AS (
    SELECT layer_id, CASE WHEN isfinite(x) THEN greatest(x::DOUBLE, 0) END AS y
    FROM (SELECT layer_id, unnest(embedding) AS x FROM layer_vectors)
), totals AS (
    SELECT layer_id, count(y) AS n_values, count(*) - count(y) AS n_skipped,
           avg((y = 0)::INT) AS zero_share, avg(y) AS mean_value, avg(y * y) AS mean_square
    FROM elements GROUP BY layer_id
)
SELECT layer_id, layer_name, coalesce(n_vectors, 0) AS n_vectors,
       coalesce(n_values, 0) AS n_values, coalesce(n_skipped, 0) AS n_skipped,
       zero_share, mean_value, mean_square
FROM layers LEFT JOIN vectors USING (layer_id) LEFT JOIN totals USING (layer_id)
"""


def activation_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each layer's activations in bins of width 0.25 up to 8, plus zero and overflow bins."""
    return layers.histogram(read_table(spark, sf_dir, "layer_vectors"))


ACTIVATION_HISTOGRAM_SQL = """
WITH bins AS (
    SELECT layer_id, CASE WHEN x <= 0 THEN 0 WHEN x > 8 THEN 33 ELSE ceil(4 * x)::INT END AS bin_no,
           count(*) AS n_values
    FROM (SELECT layer_id, unnest(embedding)::DOUBLE AS x FROM layer_vectors)
    WHERE layer_id IS NOT NULL AND isfinite(x)
    GROUP BY layer_id, bin_no
)
SELECT *, n_values / sum(n_values) OVER (PARTITION BY layer_id) AS value_share FROM bins
"""


def activation_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of each layer's positive activations, to choose a quantization range."""
    return layers.quantiles(read_table(spark, sf_dir, "layer_vectors"))


def distinct_firing_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct binary activation patterns in each layer."""
    return layers.firing_patterns(*_read_vectors_and_layers(spark, sf_dir))


def rectified_normal_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well each layer's activations fit a rectified standard normal distribution."""
    return layers.normal_fit(read_table(spark, sf_dir, "layer_vectors"))


def unit_activation_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each unit's activations, and flag dead and always-on units."""
    return units.activation_profile(*_read_vectors_and_layers(spark, sf_dir))


UNIT_ACTIVATION_PROFILE_SQL = f"""
SELECT layer_id, pos, count(*) AS n_values, count(*) FILTER (x > 0) AS n_active,
       avg(if(x > 0, x, 0)) AS mean_value, max(if(x > 0, x, 0)) AS max_value,
       CASE n_active WHEN 0 THEN 'dead' WHEN n_values THEN 'always_on' ELSE 'mixed' END
           AS unit_state
FROM ({VALID_FINITE_ELEMENTS_SQL})
GROUP BY layer_id, pos
"""


def top_activations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unit's top ten vectors by activation, using only the latest revisions."""
    return top_k_activations(*_read_vectors_and_layers(spark, sf_dir), k=10)


TOP_ACTIVATIONS_SQL = """
WITH latest AS (
    SELECT * FROM layer_vectors
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY revision DESC) = 1
), elements AS (
    SELECT layer_id, vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS pos,
           unnest(embedding)::DOUBLE AS value
    FROM latest JOIN layers USING (layer_id)
    WHERE len(embedding) = width
)
SELECT layer_id, pos,
       (row_number() OVER (PARTITION BY layer_id, pos ORDER BY value DESC, vec_id))::INT AS place,
       vec_id, value
FROM elements
WHERE isfinite(value) AND value > 0
QUALIFY place <= 10
"""


def unit_coactivation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure pairwise unit coactivation within each layer, to identify redundant units."""
    return units.coactivation(*_read_vectors_and_layers(spark, sf_dir))


UNIT_COACTIVATION_SQL = """
WITH firings AS (
    SELECT layer_id, fired, unnest(fired) AS pos
    FROM (SELECT layer_id,
                 list_filter(range(width), lambda p:
                     isfinite(embedding[p + 1]) AND embedding[p + 1] > 0)::INT[] AS fired
          FROM layer_vectors JOIN layers USING (layer_id)
          WHERE len(embedding) = width)
), singles AS (
    SELECT layer_id, pos, count(*) AS n FROM firings GROUP BY layer_id, pos
), pairs AS (
    SELECT layer_id, pos_a, pos_b, count(*) AS n_both
    FROM (SELECT layer_id, pos AS pos_a, unnest(fired) AS pos_b FROM firings)
    WHERE pos_a < pos_b
    GROUP BY layer_id, pos_a, pos_b
)
SELECT pairs.*, a.n + b.n - n_both AS n_either, n_both / n_either AS overlap
FROM pairs
JOIN singles a ON a.layer_id = pairs.layer_id AND a.pos = pos_a
JOIN singles b ON b.layer_id = pairs.layer_id AND b.pos = pos_b
"""


def _read_vectors_and_layers(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "layer_vectors"), read_table(
        spark, sf_dir, "layers"
    )
