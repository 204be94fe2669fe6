"""Prefiltering of a large table before a highly selective join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. The false positive rate is 5% at five million keys.
WORDS = 1 << 19
BITS_PER_KEY = 3


def bloom_filter_rows(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` that match ``keys`` on the ``on`` columns, plus false positives.

    The join key types must match on both sides. A bounded-size Bloom filter is broadcast, so ``df``
    is not shuffled. False positives increase with the number of keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    masks = (F.call_function("shiftleft", one, position) for position in bit_positions)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(key_mask).alias("filter_bits")
    )
    might_contain = (F.col("filter_word") == word_index) & (
        F.col("filter_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
