"""The rectified linear unit (ReLU), max(0, x), as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import transform, when, zip_with

from halfwave.functions.elements import float_literal


def is_zeroed(element: Column) -> Column:
    """Return whether ReLU maps an element to zero: false for NaN, null for null."""
    return element <= float_literal(0)


def rectify(element: Column) -> Column:
    """Apply ReLU to a float or double, preserving its type.

    Values at or below zero become +0.0, including -0.0 and negative infinity. NaN and null
    propagate so invalid input stays visible; ``greatest`` would mask nulls and keep -0.0.
    """
    return when(is_zeroed(element), float_literal(0)).otherwise(element)


def relu(vector: Column | str) -> Column:
    """Apply ReLU element-wise, preserving the vector's length, order and element type."""
    return transform(vector, rectify)


def relu_gradient(inputs: Column | str, gradient: Column | str) -> Column:
    """Backpropagate a gradient through the ReLU applied to ``inputs``.

    The result is +0.0 where the input is at or below zero, null where it is null, and the upstream
    gradient elsewhere. Both vectors must have the same length.
    """
    return zip_with(
        inputs,
        gradient,
        lambda x, grad: when(is_zeroed(x), float_literal(0)).when(x.isNotNull(), grad),
    )
