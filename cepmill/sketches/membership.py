"""A split-block Bloom filter stored as a table, so that it can be built and read in parallel.

Each row is one block of eight 64-bit words. A code hashes to one block and sets one bit in each of
its words (Putze, Sanders and Singler, 2007).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from cepmill.scratch import materialize_with_metrics
from cepmill.skew.joins import LookupTable

_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_BLOOM_FILTER_SCHEMA = "blocks int, block int, " + ", ".join(
    f"{word} bigint" for word in _WORD_COLUMNS
)
# About 2.1 bytes per code, with a false positive rate of about 0.1%.
_CODES_PER_BLOCK = 32
_BLOCKS_PER_FILE = 100_000


def write_bloom_filter(codes: DataFrame, path: str) -> None:
    """Write a Bloom filter of every `zipcode` in `codes` to a new directory."""
    codes, metrics = materialize_with_metrics(codes.select("zipcode"), count=count("*"))
    num_blocks = max(1, math.ceil(metrics["count"] / _CODES_PER_BLOCK))
    words = [bit_or(_bit_mask(word)).alias(word) for word in _WORD_COLUMNS]
    blocks = codes.groupBy(_block(num_blocks).alias("block")).agg(*words)
    num_files = math.ceil(num_blocks / _BLOCKS_PER_FILE)
    blocks.withColumn("blocks", lit(num_blocks)).repartition(
        num_files, "block"
    ).write.parquet(path)


def with_maybe_known(codes: DataFrame, path: str) -> DataFrame:
    """Add `maybe_known` from the filter at `path`. False means the `zipcode` is definitely new."""
    bloom_filter = codes.sparkSession.read.schema(_BLOOM_FILTER_SCHEMA).parquet(path)
    metadata = bloom_filter.select("blocks").first()
    maybe_known = isnotnull(_WORD_COLUMNS[0])
    for word in _WORD_COLUMNS:
        maybe_known &= col(word).bitwiseAND(_bit_mask(word)) != 0
    return (
        LookupTable(bloom_filter.drop("blocks"), "block")
        .attach_to(
            codes.withColumn("block", _block(metadata.blocks if metadata else 1))
        )
        .select(*codes.columns, maybe_known.alias("maybe_known"))
    )


def _block(num_blocks: int) -> Column:
    return pmod(xxhash64("zipcode"), lit(num_blocks)).cast("int")


def _bit_mask(word: str) -> Column:
    return expr(f"shiftleft(1L, int(xxhash64('{word}', zipcode) & 63))")
