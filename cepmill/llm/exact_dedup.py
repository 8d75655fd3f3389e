"""Exact deduplication using deterministic content ids.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(`name`). Adjacent ids are then paired and ranked in the same way, level by level, until each
document has a single id. Ids are derived by comparing content, so they cannot collide.

Identical blocks are first reduced to one representative per source partition (`home`). Only
representatives are sorted by content, so a heavily duplicated text does not cause task skew.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cepmill.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    iter_chunks,
    expand_ranges,
    factorize,
)
from cepmill.llm.corpus import collapse_whitespace, prepare_texts, exclude_ids
from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.joins import salted_join

_BLOCKS_SCHEMA = (
    "home long, doc_id long, width long, position long, local long, piece binary"
)
_CHUNK_BYTES = 8 * 2**20
# A content id packs, from high to low bits: the block's rank in its bucket, the bucket, the level.
_BUCKETS = 2**20
_MAX_LEVELS = 64


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Returns one row per document with `doc_id`, its content id as `identity`, the group's smallest
    id as `keep_id`, `group_size` and `kept`. Null and empty texts form one group. Rows are
    deduplicated by id, those with a null id are dropped, and other columns are ignored.
    """
    normalised = prepare_texts(docs).withColumn(
        "text", collapse_whitespace(col("text"))
    )
    content_ids = _assign_content_ids(normalised, block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.min("doc_id").alias("first"), count("*").alias("count")
    )
    duplicates = materialize(groups.filter(col("count") > 1))
    keep_id = coalesce("first", "doc_id")
    return salted_join(
        content_ids, duplicates, ["identity"], key_counts=duplicates
    ).select(
        "doc_id",
        "identity",
        keep_id.alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Keep the document with the smallest id for each distinct text, preserving all columns."""
    return exclude_ids(
        docs, find_exact_duplicates(docs, block_bytes).filter(~col("kept"))
    )


def _assign_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return `doc_id` and `identity`, merging each document's blocks until its `width` is 1."""
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    # Sort so that a retried task picks the same representatives.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    blocks = sorted_texts.mapInArrow(
        partial(_split_into_blocks, size=block_bytes), _BLOCKS_SCHEMA
    )
    is_complete = col("width") == 1
    results = []
    for level in range(_MAX_LEVELS):
        pairs, metrics = materialize_with_metrics(
            _pair_adjacent_blocks(_name(blocks, level)), open=count_if(~is_complete)
        )
        results.append(
            pairs.filter(is_complete).select(
                "doc_id", pairs.local.left.alias("identity")
            )
        )
        if not metrics["open"]:
            break
        blocks = pairs.filter(~is_complete).withColumn(
            "width", shiftright(col("width") + 1, 1)
        )
    return reduce(DataFrame.unionByName, results)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Blocks sharing a `local` id are equal; only the first has the bytes.

    `home` is the task's partition id. Only blocks repeated in a chunk are cached for the next one.
    """
    cached_blocks = pa.array([], pa.large_binary())
    cached_ids = np.empty(0, np.int64)
    next_id = 0
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        data, offsets = to_byte_buffer(chunk["text"])
        block_counts = np.maximum(-(-np.diff(offsets) // size), 1)
        positions = expand_ranges(np.zeros_like(block_counts), block_counts)
        starts = np.repeat(offsets[:-1], block_counts) + positions * size
        blocks = from_byte_buffer(data, np.append(starts, len(data)))

        all_blocks = pa.concat_arrays([cached_blocks, blocks])
        new_ids = next_id + np.arange(len(blocks))
        codes = factorize(all_blocks)
        _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
        unique_ids = np.concatenate([cached_ids, new_ids])[first_idx]
        local_ids = unique_ids[codes[len(cached_blocks) :]]
        cached_blocks = all_blocks.take(first_idx[counts > 1])
        cached_ids = unique_ids[counts > 1]
        next_id += len(blocks)
        yield pa.record_batch(
            {
                "home": np.full(len(blocks), TaskContext.get().partitionId()),
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), block_counts),
                "width": np.repeat(block_counts, block_counts),
                "position": positions,
                "local": local_ids,
                "piece": pc.if_else(local_ids == new_ids, blocks, None).cast(
                    pa.binary()
                ),
            }
        )


def _name(blocks: DataFrame, level: int) -> DataFrame:
    """Rank representatives by content and propagate their ids to duplicates in the same `home`.

    The hash only distributes the sort across tasks; distinct blocks in a bucket get distinct ranks.
    """
    is_representative = isnotnull("piece")
    bucket_hash = when(is_representative, xxhash64("piece")).otherwise(
        xxhash64("doc_id", "position")
    )
    rank = dense_rank().over(
        Window.partitionBy("bucket").orderBy(asc_nulls_last("piece"))
    )
    content_id = (rank.cast("long") * _BUCKETS + col("bucket")) * _MAX_LEVELS + level
    return (
        blocks.withColumn("bucket", pmod(bucket_hash, lit(_BUCKETS)))
        .withColumn("name", when(is_representative, content_id))
        .drop("bucket", "piece")
        .repartition("home")
        .withColumn("name", F.max("name").over(Window.partitionBy("home", "local")))
    )


def _pair_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Build the next level's blocks without a shuffle. A leftover last id is paired with null."""
    is_left = col("position") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    # Take the representative from the longest document, since completed ones skip the next level.
    dedup_window = Window.partitionBy("home", "local").orderBy(
        desc("width"), "doc_id", "position"
    )
    return (
        blocks.groupBy(
            "home", "doc_id", "width", shiftright("position", 1).alias("position")
        )
        .agg(pair.alias("local"))
        .withColumn("piece", when(row_number().over(dedup_window) == 1, col("local")))
    )
