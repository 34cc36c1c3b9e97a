"""Lookup joins that tolerate key skew, where a single key may account for most rows.

The lookup table has a unique ``key`` of type long, and a ``value`` holding one or a few numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from halfwave.llm.columns import unused_column_name
from halfwave.session import salt_count
from halfwave.sinks.publish import materialize

# With a key and a few numbers per row, this keeps a broadcast below 20 MB.
MAX_BROADCAST_KEYS = 200_000


def lookup(
    rows: DataFrame, name: str, key: Column, lookup_df: DataFrame, spread: Column
) -> DataFrame:
    """Add the lookup value for each row's ``key`` as the column ``name``, or null if unmatched.

    The lookup table is materialized and counted. A small table is broadcast to avoid shuffling
    ``rows``; a larger one falls back to ``salted_lookup``.
    """
    materialized = materialize(lookup_df.select("key", "value"), "lookup")
    if materialized.count() > MAX_BROADCAST_KEYS:
        return salted_lookup(rows, name, key, materialized, spread)
    return _join_lookup(rows, name, key, broadcast(materialized))


def salted_lookup(
    rows: DataFrame, name: str, key: Column, lookup_df: DataFrame, spread: Column
) -> DataFrame:
    """Like ``lookup``, but with a salted join and no broadcast, so keys and values may be any type.

    The salt is a hash of ``spread``. Each distinct (key, salt) pair is looked up once, and the rows
    then join on the salted key, so no shuffle sends all of a hot key's rows to one partition.
    """
    salt = pmod(xxhash64(spread), lit(salt_count(rows.sparkSession)))
    salted_key = struct(key.alias("key"), salt.alias("salt"))
    distinct_keys = rows.select(salted_key.alias("cell")).select("cell.*").distinct()
    salted_lookup_df = distinct_keys.join(lookup_df, "key").select(
        struct("key", "salt").alias("key"), "value"
    )
    return _join_lookup(rows, name, salted_key, salted_lookup_df)


def _join_lookup(
    rows: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    key_name = unused_column_name(rows, "lookup_key")
    value_name = unused_column_name(rows, "lookup_value")
    renamed = lookup_df.select(
        col("key").alias(key_name), col("value").alias(value_name)
    )
    joined = rows.withColumn(key_name, key).join(renamed, key_name, "left")
    return joined.withColumn(name, col(value_name)).drop(key_name, value_name)
