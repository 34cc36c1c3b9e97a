"""Standard normal values that any system with MD5 can reproduce.

The value at ``(seed, row, pos)`` is derived from the MD5 of the string ``<seed>:<row>:<pos>``. Hex
digits 1-8 and 9-16, parsed as the integers a and b, give ``u = (a + 0.5) / 2^32`` and
``v = (b + 0.5) / 2^32``. The value is ``sqrt(-2 ln u) * cos(2 pi v)``, rounded to float32.

The formula is implemented both as Spark column expressions and as a NumPy weight matrix.
"""

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    cos,
    lit,
    log,
    md5,
    sequence,
    sqrt,
    substring,
    transform,
)

from halfwave.functions.normal import split_to_uniforms


def portable_normal(seed: int, row: Column | str, pos: Column | str) -> Column:
    """Return the normal sample at a row and position, using only built-in expressions."""
    return _normal_from_digest(_digest(seed, row, pos))


def portable_vector(seed: int, row: Column | str, dim: int) -> Column:
    """Return a row's first ``dim`` normal samples as a float array."""
    if dim < 1:
        raise ValueError(f"dim must be at least 1, got {dim}")
    positions = sequence(lit(0), lit(dim - 1))
    # Spark does no subexpression elimination in lambdas, so one pass would hash everything twice.
    return transform(
        transform(positions, lambda pos: _digest(seed, row, pos)), _normal_from_digest
    )


def portable_weights(seed: int, input_positions: range, n_outputs: int) -> np.ndarray:
    """Build a weight matrix with one row per input position, upcast to double.

    The weight from input ``p`` to output ``j`` is the value at ``(seed, j, p)``.
    """
    digests = b"".join(
        hashlib.md5(
            b"%d:%d:%d" % (seed, output_index, pos), usedforsecurity=False
        ).digest()
        for pos in input_positions
        for output_index in range(n_outputs)
    )
    u, v = split_to_uniforms(np.frombuffer(digests, ">u8")[::2])
    weights = (np.sqrt(-2 * np.log(u)) * np.cos(2 * math.pi * v)).astype(np.float32)
    return weights.astype(np.float64).reshape(len(input_positions), n_outputs)


def _digest(seed: int, row: Column | str, pos: Column | str) -> Column:
    return md5(concat_ws(":", lit(str(seed)), row, pos))


def _normal_from_digest(digest: Column) -> Column:
    u, v = (
        (conv(substring(digest, first_digit, 8), 16, 10).cast("long") + 0.5) / 2**32
        for first_digit in (1, 9)
    )
    return (sqrt(-2 * log(u)) * cos(2 * math.pi * v)).cast("float")
