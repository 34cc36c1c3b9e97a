"""Noisy ReLU, max(0, x + noise), from Nair and Hinton (2010)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from halfwave.functions.batches import from_ragged, to_ragged
from halfwave.functions.elements import is_finite
from halfwave.functions.normal import resolve_seed, row_key, standard_normals
from halfwave.operators.layers import with_layer_scalars
from halfwave.operators.revisions import REVISION_KEY, deduplicate_revisions


def rectify_with_noise(
    vectors: DataFrame, layers: DataFrame, seed: int | None = None
) -> DataFrame:
    """Add Gaussian noise scaled by the layer's ``noise_std`` to each revision, then apply ReLU.

    Returns ``(vec_id, revision, noise_std, noise, embedding)``. ``noise`` is the unscaled sample,
    which depends only on the seed, id and revision. A missing, negative or non-finite
    ``noise_std`` is treated as 0. NaNs, null elements and null vectors are preserved.
    """
    revisions = deduplicate_revisions(
        vectors.select(*REVISION_KEY, "layer_id", "embedding")
    )
    raw_std = col("noise_std")
    noise_std = when(is_finite(raw_std) & (raw_std > 0), raw_std).otherwise(0.0)
    perturb_udf = arrow_udf(_perturb, "noise array<float>, embedding array<float>")
    perturbed = perturb_udf(
        "embedding", "noise_std", row_key(resolve_seed(seed), *REVISION_KEY)
    )
    return (
        with_layer_scalars(revisions, layers, "noise_std")
        .withColumn("noise_std", noise_std)
        .withColumn("perturbed", perturbed)
        .select(*REVISION_KEY, "noise_std", "perturbed.*")
    )


def _perturb(vectors: pa.Array, strengths: pa.Array, keys: pa.Array) -> pa.Array:
    inputs, lengths = to_ragged(vectors)
    noise = standard_normals(keys.to_numpy(), lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        sums = (inputs + np.repeat(strengths.to_numpy(), lengths) * noise).astype(
            np.float32
        )
    null_mask = vectors.flatten().is_null().to_numpy(zero_copy_only=False)
    rectified = pa.array(np.where(sums <= 0, 0, sums), mask=null_mask)
    return pa.StructArray.from_arrays(
        [
            from_ragged(values, lengths, vectors.is_null())
            for values in (noise, rectified)
        ],
        ["noise", "embedding"],
    )
