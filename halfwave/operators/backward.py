"""The ReLU backward pass over stored gradients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, isnull, lit, pmod, when, xxhash64

from halfwave.functions.rectifier import relu_gradient
from halfwave.operators.key_filter import KeyBloomFilter
from halfwave.operators.revisions import REVISION_KEY, deduplicate_revisions
from halfwave.session import salt_count


def backpropagate_gradients(gradients: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each gradient to its input vector and return ``(grad_id, status, input_gradient)``.

    ``status`` is 'no_match' if no input has that id and revision, 'bad_shape' if either array is
    null or their lengths differ, and 'ok' otherwise. Only 'ok' rows have an ``input_gradient``.
    """
    same_shape = array_size("embedding") == array_size("gradient")
    status = (
        when(isnull("matched"), "no_match")
        .when(same_shape, "ok")
        .otherwise("bad_shape")
    )
    return join_with_inputs(gradients, vectors).select(
        "grad_id",
        status.alias("status"),
        when(same_shape, relu_gradient("embedding", "gradient")).alias(
            "input_gradient"
        ),
    )


def join_with_inputs(
    gradients: DataFrame, vectors: DataFrame, *columns: str
) -> DataFrame:
    """Left-join deduplicated gradients to vectors, adding ``embedding``, ``columns``, ``matched``.

    The join key may be skewed toward a few vectors, so gradients are salted by ``grad_id``. A
    vector is replicated only for the salts its gradients use, so at most once per gradient.
    """
    salt = pmod(xxhash64("grad_id"), lit(salt_count(gradients.sparkSession)))
    salted_keys = gradients.select(*REVISION_KEY, salt.alias("salt")).distinct()
    candidate_vectors = _prefilter_by_gradient_keys(
        vectors.select(*REVISION_KEY, "embedding", *columns), gradients
    )
    inputs = (
        deduplicate_revisions(candidate_vectors)
        .join(salted_keys, REVISION_KEY)
        .withColumn("matched", lit(True))
    )
    # Force a sort-merge join: Spark's size estimates ignore array lengths, so it could otherwise
    # broadcast a table that is too large.
    return (
        gradients.dropDuplicates(["grad_id"])
        .withColumn("salt", salt)
        .join(inputs.hint("merge"), [*REVISION_KEY, "salt"], "left")
    )


def _prefilter_by_gradient_keys(vectors: DataFrame, gradients: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop most vectors without a gradient at scan time."""
    digest = xxhash64(*(col(name).cast("long") for name in REVISION_KEY))
    return KeyBloomFilter(gradients, digest).candidates(vectors, digest)
