"""Bloom filtering to drop non-matching rows before a join shuffles them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from cepmill.skew.limits import max_broadcast_bytes

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**21
# In-memory size of one filter row: null bitmap, word index and bitmask.
_BYTES_PER_WORD = 24


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, build_count: int, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose join `keys` appear in `build_df`, plus some false positives.

    Uses a broadcast Bloom filter in which each key sets two bits of one word. Its size is capped,
    so the false positive rate rises for a very large `build_df`. Follow it with an exact join.
    """
    max_words = min(_MAX_WORDS, max_broadcast_bytes(df.sparkSession) // _BYTES_PER_WORD)
    if max_words < 1:
        return df
    word_index = pmod(
        xxhash64(*keys), lit(min(max_words, build_count // _KEYS_PER_WORD + 1))
    )
    one = lit(1).cast("long")
    bit_positions = (pmod(F.hash(lit(seed), *keys), lit(64)) for seed in range(2))
    first_bit, second_bit = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return (
        df.withColumn("_word", word_index)
        .join(broadcast(bloom_df), "_word")
        .filter(col("_bits").bitwiseAND(bitmask) == bitmask)
        .drop("_word", "_bits")
    )
