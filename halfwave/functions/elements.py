"""Predicates on float elements and vectors that handle nulls, NaN and infinities.

Spark orders NaN above every other number, so ``x > 0`` alone is true for NaN. These functions
centralize the handling of that rule.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_size, lit


def float_literal(value: float) -> Column:
    """Return a 32-bit literal. A plain Python number would promote float operands to double."""
    return lit(value).cast("float")


def is_finite(element: Column) -> Column:
    """Return whether an element is neither NaN nor infinite, or null for a null element."""
    return F.abs(element) < float_literal(math.inf)


def is_active(element: Column) -> Column:
    """Return whether an element is finite and positive, or null for a null element."""
    return (element > float_literal(0)) & (element < float_literal(math.inf))


def all_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null with no null, NaN or infinite elements. Never null."""
    # Unlike forall, array_contains supports codegen. It returns null given nulls and no match.
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, float_literal(value))
        for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_complete(vector: Column | str, dim: int) -> Column:
    """Return whether a vector has exactly ``dim`` elements, all finite. Never null."""
    if dim < 1:
        raise ValueError(f"dim must be at least 1, got {dim}")
    return (array_size(vector) == dim) & all_finite(vector)
