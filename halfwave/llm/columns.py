"""Column expressions for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sentinel for a null id. Sorts after all other ids.
MISSING_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and a hash of ``text``."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MISSING_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("digest"))


def uniform_draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
