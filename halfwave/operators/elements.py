"""Views of a vector table with one row per element."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from halfwave.functions.elements import is_finite
from halfwave.functions.rectifier import rectify


def explode_elements(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Explode a vector column into a zero-based ``pos`` and a ``value`` cast to double.

    The vector column is dropped. Null and empty vectors produce no rows.
    """
    # A plain posexplode makes Spark add a size filter, which computes a derived vector twice.
    return (
        vectors.select("*", posexplode_outer(vector_col).alias("pos", "value"))
        .filter(col("pos").isNotNull())
        .withColumn("value", col("value").cast("double"))
        .drop(vector_col)
    )


def rectified_elements(vectors: DataFrame) -> DataFrame:
    """Explode ``embedding`` and apply ReLU. NaN, +infinity and nulls are preserved."""
    return explode_elements(vectors).withColumn("value", rectify(col("value")))


def finite_activations(vectors: DataFrame) -> DataFrame:
    """Explode ``embedding``, keep the finite elements and apply ReLU."""
    value = col("value")
    return (
        explode_elements(vectors)
        .filter(is_finite(value))
        .withColumn("value", rectify(value))
    )


def split_signs(vectors: DataFrame) -> DataFrame:
    """Return a row per element x, with ``plus_value`` = max(0, x) and ``minus_value`` = max(0, -x).

    Both are non-negative and their difference is x, so the split is lossless.
    """
    value = col("value")
    return (
        explode_elements(vectors)
        .withColumns({"plus_value": rectify(value), "minus_value": rectify(-value)})
        .drop("value")
    )
