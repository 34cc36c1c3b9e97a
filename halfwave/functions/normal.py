"""Reproducible bulk sampling from the standard normal distribution, and the normal CDF.

Spark's ``randn`` depends on partitioning. Here every value is a pure function of a row's 64-bit
key and a position (counter-based generation; Salmon et al., 2011), so results are independent of
task retries, cluster size and row order.

Use ``halfwave.functions.portable`` when other systems need to reproduce the values.
"""

import math
import secrets

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, signum, xxhash64

from halfwave.functions.batches import positions_within_runs, row_slices

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# The scale and the coefficients of formula 26.2.17 in Abramowitz and Stegun (1964).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# Small enough for each chunk's intermediate arrays to fit in the CPU cache.
_VALUES_PER_STEP = 1 << 15


def resolve_seed(seed: int | None) -> int:
    """Validate and return ``seed``, or generate a random one for all tasks in the run to share."""
    if seed is None:
        return secrets.randbits(63)
    if not -(2**63) <= seed < 2**63:
        raise ValueError(f"seed must fit in a signed 64-bit integer, got {seed}")
    return seed


def row_key(seed: Column | int, *id_columns: Column | str) -> Column:
    """Hash a seed and a row's identifying columns into a 64-bit RNG key."""
    return xxhash64(lit(seed).cast("long"), *id_columns)


def split_to_uniforms(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert the high and low 32 bits of uint64 words to uniforms in the open interval (0, 1)."""
    return ((words >> 32) + 0.5) * 2.0**-32, ((words & 0xFFFFFFFF) + 0.5) * 2.0**-32


def standard_normals(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sample ``lengths[i]`` floats for each row key ``keys[i]``, concatenated in row order."""
    chunks = [np.empty(0, np.float32)]
    for rows in row_slices(lengths, _VALUES_PER_STEP):
        n_pairs = (lengths[rows] + 1) // 2
        words = _random_words(
            np.repeat(keys[rows], n_pairs), positions_within_runs(n_pairs) + 1
        )
        padding_indices = (2 * n_pairs.cumsum() - 1)[lengths[rows] % 2 == 1]
        chunks.append(np.delete(_box_muller(words), padding_indices))
    return np.concatenate(chunks)


def normal_cdf(t: Column) -> Column:
    """Approximate the standard normal CDF at ``t`` to within 1e-7."""
    k = 1 / (1 + _TAIL_SCALE * F.abs(t))
    series = lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        series = (series + coefficient) * k
    tail = exp(-t * t / 2) / math.sqrt(2 * math.pi) * series
    return 0.5 + signum(t) * (0.5 - tail)


def _random_words(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    words = keys.view(np.uint64) ^ (counters.view(np.uint64) * _GAMMA)
    words = (words ^ (words >> 30)) * _MIX_1
    words = (words ^ (words >> 27)) * _MIX_2
    return words ^ (words >> 31)


def _box_muller(words: np.ndarray) -> np.ndarray:
    """Generate two independent standard normal floats per word (Box and Muller, 1958).

    The tangent half-angle identities give both cosine and sine from a single trigonometric call.
    """
    u, v = split_to_uniforms(words)
    tangent = np.tan(math.pi * v)
    tangent_sq = tangent * tangent
    scale = np.sqrt(-2 * np.log(u)) / (1 + tangent_sq)
    return np.stack(
        [scale * (1 - tangent_sq), scale * 2 * tangent], axis=1, dtype=np.float32
    )
