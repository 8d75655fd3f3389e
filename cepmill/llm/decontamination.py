"""Benchmark decontamination using suffix arrays over the training documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. The corpus is not shuffled. Instead, the benchmark is sent
to the tasks in size-bounded blocks, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cepmill.llm import arrays
from cepmill.llm.corpus import prepare_texts, exclude_ids
from cepmill.llm.suffix_array import SuffixArray
from cepmill.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts
from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.ranking import first_per_key

_MATCH_TYPE = "struct<start: long, length: long, item_id: string, item_start: long>"
_MATCHES_SCHEMA = f"doc_id long, n_words long, matches array<{_MATCH_TYPE}>"
_MIN_SHARD_BYTES = 2 * 2**20
_SEPARATOR = -1


def find_verbatim_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find every passage that a document shares with an item of `benchmark` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Matches are
    maximal and span at least `window` words, or the entire item if it is shorter.

    Returns one row per document with `doc_id`, `n_words` and sorted `matches` (start, length,
    item_id as a string, item_start). Offsets and lengths are in words. Null texts match nothing.
    Duplicate items count once, and items without an id are reported with a null id. Documents are
    deduplicated by id, those with a null id are dropped, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = prepare_texts(docs)
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items, metrics = materialize_with_metrics(
        items.filter(isnotnull("text")).distinct(), size=F.sum(octet_length("text"))
    )
    num_blocks = math.ceil((metrics["size"] or 1) / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        return texts.mapInArrow(
            partial(
                _search_shards, items=_BenchmarkBlock(block_items.toArrow(), window)
            ),
            _MATCHES_SCHEMA,
        )

    if num_blocks == 1:
        return search_block(0)
    block_results = reduce(
        DataFrame.unionByName, (materialize(search_block(n)) for n in range(num_blocks))
    )
    matches = sort_array(flatten(collect_list("matches")))
    return block_results.groupBy("doc_id", "n_words").agg(matches.alias("matches"))


def flag_contamination(matches: DataFrame, max_words_per_hit: int = 20) -> DataFrame:
    """Flag contaminated documents in the output of `find_verbatim_matches`.

    Adds `n_hit`, the number of words covered by any match; the sorted, non-null matching
    `item_ids`; `longest_match`; and `contaminated`, which is true when the fraction of matched
    words is at least 1 / `max_words_per_hit`.
    """
    doc_matches = col("matches")
    hit_count = col("n_hit")
    return matches.withColumns(
        {
            "n_hit": _count_covered_words(doc_matches),
            "item_ids": sort_array(array_distinct(array_compact(doc_matches.item_id))),
            "longest_match": coalesce(array_max(doc_matches.length), lit(0)),
        }
    ).withColumn(
        "contaminated",
        (hit_count > 0) & (max_words_per_hit * hit_count >= col("n_words")),
    )


def longest_match_per_item(matches: DataFrame) -> DataFrame:
    """Return each item's longest match from `find_verbatim_matches`, taking the first on ties."""
    exploded = matches.select("doc_id", inline("matches"))
    return first_per_key(
        exploded, ["item_id"], [-exploded.length, "doc_id", "start", "item_start"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_words_per_hit: int = 20
) -> DataFrame:
    """Drop the documents flagged by `flag_contamination`, preserving all columns."""
    flagged = flag_contamination(
        find_verbatim_matches(docs, benchmark, window), max_words_per_hit
    )
    return exclude_ids(docs, flagged.filter("contaminated"))


class _BenchmarkBlock:
    """A tokenized block of benchmark items, with a separator after each item."""

    def __init__(self, table: pa.Table, window: int):
        words = TokenizedTexts.of(table["text"].combine_chunks(), LOWER_ALPHANUMERIC)
        self.size = len(words.data)
        self.ids = table["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary()
        self.tokens = np.insert(words.ids(), words.bounds[1:], _SEPARATOR)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        min_lengths = np.minimum(words.counts(), window)
        suffix_counts = np.where(min_lengths > 0, words.counts() - min_lengths + 1, 0)
        self.suffixes = arrays.expand_ranges(self.bounds[:-1], suffix_counts)
        self.least = np.repeat(min_lengths, suffix_counts)


def _search_shards(
    batches: Iterator[pa.RecordBatch], items: _BenchmarkBlock
) -> Iterator[pa.RecordBatch]:
    """Search each shard for the entire block. Shards grow with the block to amortize that cost."""
    for shard in arrays.iter_chunks(
        batches, size=max(_MIN_SHARD_BYTES, items.size // 2)
    ):
        words = TokenizedTexts.of(shard["text"], LOWER_ALPHANUMERIC)
        # Out-of-vocabulary words end any match, so collapse each run of them to one separator.
        word_ids = (
            pc.index_in(words.values(), items.vocabulary)
            .fill_null(_SEPARATOR)
            .to_numpy()
        )
        tokens = np.insert(word_ids, words.bounds[1:], _SEPARATOR)
        positions = np.flatnonzero((tokens >= 0) | (np.roll(tokens, 1) >= 0))
        index = SuffixArray(tokens[positions])
        query_pos, index_pos, length = index.maximal_matches(
            items.tokens, items.suffixes, items.least
        )

        bounds = words.bounds + np.arange(len(words.bounds))
        row_idx = np.searchsorted(bounds, positions[index_pos], side="right") - 1
        item_idx = np.searchsorted(items.bounds, query_pos, side="right") - 1
        matches = pa.StructArray.from_arrays(
            [
                positions[index_pos] - bounds[row_idx],
                length,
                items.ids.take(item_idx),
                query_pos - items.bounds[item_idx],
            ],
            ["start", "length", "item_id", "item_start"],
        )
        order = pc.sort_indices(
            pa.record_batch(
                [row_idx, *matches.flatten()], ["row", *matches.type.names]
            ),
            [(name, "ascending") for name in ("row", *matches.type.names)],
            null_placement="at_start",
        )
        doc_matches = arrays.lists_by_row(
            np.sort(row_idx), matches.take(order), len(shard)
        )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts(),
                "matches": doc_matches,
            }
        )


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.start + match.length)
        word_count = acc.words + max_end - greatest(acc.reach, match.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("reach")), merge_match
    ).words
