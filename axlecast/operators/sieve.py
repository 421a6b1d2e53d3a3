"""Bloom filtering of a large table before it is shuffled for a selective join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# The filter has at most this many 64-bit words however many keys there are, so it can always be broadcast.
BLOOM_FILTER_WORDS = 2**19
BITS_PER_KEY = 2


def bloom_prefilter(
    df: DataFrame, wanted: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Apply a blocked Bloom filter of the keys in ``wanted``. False positives remain, so an exact join must follow."""
    key_hash = xxhash64(*join_keys)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bit_mask = lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit_position = (
            shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        )
        bit_mask = bit_mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    build_keys = wanted.select(
        *(
            col(key).try_cast(df.schema[key].dataType.simpleString())
            for key in join_keys
        )
    )
    bloom_filter = build_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
