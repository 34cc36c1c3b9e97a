"""Per-layer ReLU activation statistics.

Every report pre-aggregates its elements to counts or sketches within each task, so a layer that
holds most of the data does not skew the shuffle. All rows are counted, including duplicates and
superseded revisions; apply ``halfwave.operators.revisions`` first to exclude them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    least,
    lit,
    nullif,
    posexplode_outer,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from halfwave.functions.elements import is_active, is_finite
from halfwave.functions.normal import normal_cdf
from halfwave.functions.rectifier import rectify
from halfwave.operators.elements import finite_activations
from halfwave.operators.layers import filter_by_layer_width

# A KLL sketch of this size has a rank error within 0.00036 at 99% confidence, 0.001 at 7 sigma.
_QUANTILE_SKETCH_SIZE = 8192
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_PATTERN_SKETCH_BITS = 14
_N_MERGE_BUCKETS = 256
# Less than 1e-9 of a standard normal distribution lies above this.
_NORMAL_RANGE = 6


def activation_totals(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate activations per group into totals that can be merged across batches.

    ``n_vectors`` counts rows, ``n_values`` finite elements, ``n_zero`` finite elements that ReLU
    maps to zero, and ``n_skipped`` null or non-finite elements. ``max_value``, ``value_sum`` and
    ``square_sum`` cover the finite elements after ReLU, and are null if there are none.
    """
    element, value = col("element"), col("value")
    return (
        vectors.select(*keys, posexplode_outer("embedding").alias("pos", "element"))
        .withColumn("value", when(is_finite(element), rectify(element).cast("double")))
        .groupBy(*keys)
        .agg(
            count_if(col("pos").isNull() | (col("pos") == 0)).alias("n_vectors"),
            count(value).alias("n_values"),
            count_if(value == 0).alias("n_zero"),
            (count("pos") - count(value)).alias("n_skipped"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("value_sum"),
            F.sum(value * value).alias("square_sum"),
        )
    )


def sparsity(vectors: DataFrame, layers: DataFrame) -> DataFrame:
    """Compute each layer's fraction of zeros, mean and mean square after ReLU.

    A layer without finite elements has counts of 0, and a null fraction and means.
    """
    n_values = nullif(col("n_values"), lit(0))
    count_columns = ("n_vectors", "n_values", "n_skipped")
    return layers.join(
        activation_totals(vectors, ["layer_id"]), "layer_id", "left"
    ).select(
        "layer_id",
        "layer_name",
        *(coalesce(name, lit(0)).alias(name) for name in count_columns),
        (col("n_zero") / n_values).alias("zero_share"),
        (col("value_sum") / n_values).alias("mean_value"),
        (col("square_sum") / n_values).alias("mean_square"),
    )


def histogram(
    vectors: DataFrame, bin_width: float = 0.25, n_bins: int = 32
) -> DataFrame:
    """Build each layer's activation histogram: ``(layer_id, bin_no, n_values, value_share)``.

    Bin 0 holds the zeros. Bin k holds values above ``(k - 1) * bin_width`` and up to
    ``k * bin_width``, and bin ``n_bins + 1`` is the overflow bin. Empty bins are omitted.
    """
    layer_total = F.sum("n_values").over(Window.partitionBy("layer_id"))
    counts = _bin_counts(vectors, bin_width, n_bins)
    return counts.withColumn("value_share", col("n_values") / layer_total)


def normal_fit(vectors: DataFrame, bins_per_unit: int = 512) -> DataFrame:
    """Estimate each layer's Kolmogorov-Smirnov distance from a rectified standard normal.

    Returns ``(layer_id, n_values, distance)``. To avoid sorting a layer's values, the two
    CDFs are compared at the edges of narrow bins. The normal CDF increases by less than
    ``0.4 / bins_per_unit`` within a bin, which bounds the error: below 0.0008 by default.
    """
    layer_window = Window.partitionBy("layer_id")
    bins = _bin_counts(
        vectors, 1 / bins_per_unit, _NORMAL_RANGE * bins_per_unit
    ).withColumns(
        {
            "n_through": F.sum("n_values").over(layer_window.orderBy("bin_no")),
            "n_layer": F.sum("n_values").over(layer_window),
        }
    )

    def cdf_distance(n_below: Column, edge: Column) -> Column:
        return F.abs(n_below / col("n_layer") - normal_cdf(edge / bins_per_unit))

    bin_no = col("bin_no")
    n_cumulative = col("n_through")
    at_lower_edge = when(
        bin_no > 0, cdf_distance(n_cumulative - col("n_values"), bin_no - 1)
    )
    return bins.groupBy("layer_id").agg(
        F.sum("n_values").alias("n_values"),
        F.max(greatest(at_lower_edge, cdf_distance(n_cumulative, bin_no))).alias(
            "distance"
        ),
    )


def quantiles(
    vectors: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each layer's finite positive values.

    Returns ``(layer_id, pct, n_active, value)``. ``value`` is an observed value of the layer, with
    a rank error within 0.1% of ``n_active``. The sketch is randomized, so results for a large
    layer can differ between runs.
    """
    sketches = (
        vectors.filter(col("layer_id").isNotNull())
        .select("layer_id", _merge_bucket(), "embedding")
        .select("layer_id", "lane", explode("embedding").alias("element"))
        .filter(is_active(col("element")))
        .groupBy("layer_id", "lane")
        .agg(kll_sketch_agg_float("element", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("layer_id")
        .agg(kll_merge_agg_float("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    values = kll_sketch_get_quantile_float("sketch", ranks).cast("array<double>")
    return sketches.select(
        "layer_id",
        kll_sketch_get_n_float("sketch").alias("n_active"),
        inline(arrays_zip(lit(list(percentiles)), values)).alias("pct", "value"),
    ).select("layer_id", "pct", "n_active", "value")


def firing_patterns(vectors: DataFrame, layers: DataFrame) -> DataFrame:
    """Estimate the number of distinct activation patterns per layer.

    Returns ``(layer_id, n_vectors, n_patterns)``. Only vectors that match their layer's width are
    counted. The estimate has a standard error of 0.8%.
    """
    pattern_hash = xxhash64(
        transform("embedding", lambda x: is_active(x).eqNullSafe(True))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        filter_by_layer_width(vectors.select("layer_id", "embedding"), layers)
        .select("layer_id", _merge_bucket(), pattern_hash.alias("pattern"))
        .groupBy("layer_id", "lane")
        .agg(
            count("*").alias("n_vectors"),
            hll_sketch_agg("pattern", _PATTERN_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("layer_id")
        .agg(
            F.sum("n_vectors").alias("n_vectors"),
            least(estimate, F.sum("n_vectors")).alias("n_patterns"),
        )
    )


def _bin_counts(vectors: DataFrame, bin_width: float, n_bins: int) -> DataFrame:
    if bin_width <= 0 or n_bins < 1:
        raise ValueError(
            f"bins need a positive width and number, got {bin_width} and {n_bins}"
        )
    bin_no = ceil(least(col("value") / bin_width, lit(n_bins + 1.0))).cast("int")
    return (
        finite_activations(vectors.filter(col("layer_id").isNotNull()))
        .groupBy("layer_id", bin_no.alias("bin_no"))
        .agg(count("*").alias("n_values"))
    )


def _merge_bucket() -> Column:
    """Return a salt for two-stage aggregation, so no reducer merges a sketch from every task."""
    return (spark_partition_id() % _N_MERGE_BUCKETS).alias("lane")
