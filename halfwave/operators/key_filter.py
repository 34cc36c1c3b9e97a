"""Identify rows that can't match a join key at scan time, to avoid shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter has at most 2**20 words, which caps its broadcast at 16 MB of values.
_INDEX_BITS = 20
_WORD = "_key_filter_word"
_BITS = "_key_filter_bits"


class KeyBloomFilter:
    """A blocked Bloom filter built from the 64-bit hash ``digest`` of each row in ``keys``.

    Each key sets three bits of one 64-bit word (Putze et al., 2007). With ten million keys, the
    false positive rate is about 1 in 15. It grows with more keys; there are no false negatives.
    """

    def __init__(self, keys: DataFrame, digest: Column) -> None:
        keys_by_word = keys.groupBy(_word_index(digest).alias(_WORD))
        self._words = keys_by_word.agg(bit_or(_bit_mask(digest)).alias(_BITS))

    def candidates(self, rows: DataFrame, digest: Column) -> DataFrame:
        """Return the rows whose ``digest`` may be in the filter."""
        return self._join(rows, digest, "left_semi")

    def strangers(self, rows: DataFrame, digest: Column) -> DataFrame:
        """Return the rows that are definitely not in the filter (all but the ``candidates``)."""
        return self._join(rows, digest, "left_anti")

    def _join(self, rows: DataFrame, digest: Column, how: str) -> DataFrame:
        words, mask = self._words, _bit_mask(digest)
        might_contain = (_word_index(digest) == words[_WORD]) & (
            mask.bitwiseAND(words[_BITS]) == mask
        )
        return rows.join(broadcast(words), might_contain, how)


def _word_index(digest: Column) -> Column:
    return shiftrightunsigned(digest, 64 - _INDEX_BITS)


def _bit_mask(digest: Column) -> Column:
    positions = (
        shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    return bit1.bitwiseOR(bit2).bitwiseOR(bit3)
