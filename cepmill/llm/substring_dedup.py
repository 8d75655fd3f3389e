"""Exact substring deduplication, using recompression symbols to find repeated passages.

1. Recompression assigns an anchor symbol to each window of words; identical windows get the same
   anchor. Consecutive windows usually share one and form a segment (see the `stretches` column).
2. Anchors are counted across the corpus. A segment whose anchor occurs once has no duplicates.
3. The words of the remaining segments are shuffled by anchor and their windows compared exactly.
   Segments with a hot anchor are split into single windows and shuffled by content hash instead.
4. The first occurrence of each window is kept, and the words of later ones are removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from cepmill.llm import arrays
from cepmill.llm.corpus import prepare_texts
from cepmill.llm.recompression import MAX_WINDOW, compute_window_anchors
from cepmill.llm.words import TokenizedTexts
from cepmill.scratch import save
from cepmill.skew.joins import salted_join

_RANGES_SCHEMA = "doc_id long, start long, windows long"
_SEGMENTS_SCHEMA = f"{_RANGES_SCHEMA}, anchor long, uses long"
_EXCERPTS_SCHEMA = f"{_RANGES_SCHEMA}, key long, words binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)
# Size limit of the per-task cache used to deduplicate excerpts before the shuffle.
_MAX_CACHE_SIZE = 200_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, hot_uses: int = 2000
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII
    whitespace and compared verbatim, and all windows are evaluated against the original input.
    Anchors with more than `hot_uses` occurrences are spread across tasks to mitigate skew; this
    does not affect the result.

    Returns one row per document with `doc_id`, the remaining `text` with its original spacing,
    `n_words`, `n_removed`, and the `removed` ranges of word positions (end exclusive). Null text
    becomes an empty string, and texts shorter than a window are unchanged. Rows with a null id are
    dropped, ids are deduplicated, and other columns are ignored.
    """
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has 2 to {MAX_WINDOW} words")
    texts = prepare_texts(docs)
    candidates = _find_shared_segments(texts, window, hot_uses)
    duplicates = (
        texts.join(candidates, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_extract_excerpts, window=window), _EXCERPTS_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(partial(_find_duplicate_windows, window=window), _RANGES_SCHEMA)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "windows")).alias("repeats"))
    )
    # Both joins reuse the same shuffle of `texts`.
    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_ranges, window=window), _RESULT_SCHEMA
    )


def _find_shared_segments(texts: DataFrame, window: int, hot_uses: int) -> DataFrame:
    """Return each document's `stretches`: the sorted segments whose anchor occurs more than once."""
    segments = save(
        texts.mapInArrow(
            partial(_split_into_segments, window=window), _SEGMENTS_SCHEMA
        ),
        "stretches",
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("uses").alias("count"))
    shared_anchors = save(anchor_counts.filter(col("count") > 1), "shared-anchors")
    segment = struct(
        "start", "windows", "anchor", (col("count") > hot_uses).alias("is_hot")
    )
    segments_by_doc = (
        salted_join(
            segments.drop("uses"),
            shared_anchors,
            ["anchor"],
            "inner",
            key_counts=shared_anchors,
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list(segment)).alias("stretches"))
    )
    return save(segments_by_doc, "shared-stretches")


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows with the same anchor into segments.

    `uses` counts the anchor's occurrences in a segment, which can exceed one in periodic text.
    """
    for chunk in arrays.iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        starts = words.window_starts(window)
        anchors, positions = (
            column[starts] for column in compute_window_anchors(words.hashes(), window)
        )
        first = arrays.run_starts(anchors, words.rows()[starts])
        boundaries = np.append(first, len(starts))
        anchor_counts = np.diff(
            np.searchsorted(arrays.run_starts(anchors, positions), boundaries)
        )
        ranges = _to_row_ranges(chunk, words, starts[first], np.diff(boundaries))
        yield pa.record_batch(
            ranges | {"anchor": anchors[first].view(np.int64), "uses": anchor_counts}
        )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract each segment's words. Duplicates already seen by this task get null `words`."""
    seen: set[bytes] = set()
    for chunk in arrays.iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        starts, window_counts, keys, is_hot = _split_hot_segments(
            chunk["stretches"], words
        )
        data = words.data.tobytes()
        new_excerpts = []
        is_new = np.zeros(len(starts), bool)
        spans = zip(
            words.offsets[starts].tolist(),
            words.offsets[starts + window_counts + window - 1].tolist(),
        )
        for index, (start, end) in enumerate(spans):
            if (excerpt := data[start:end]) not in seen:
                seen.add(excerpt)
                new_excerpts.append(excerpt)
                is_new[index] = True
                if is_hot[index]:
                    keys[index] = xxhash.xxh3_64_intdigest(excerpt) >> 1
        if len(seen) > _MAX_CACHE_SIZE:
            seen.clear()

        new_ranges = _to_row_ranges(chunk, words, starts[is_new], window_counts[is_new])
        yield pa.record_batch(
            new_ranges
            | {"key": keys[is_new], "words": pa.array(new_excerpts, pa.binary())}
        )
        is_duplicate = arrays.coverage_mask(
            starts[~is_new], (starts + window_counts)[~is_new], len(words)
        )
        duplicate_ranges = _to_row_ranges(
            chunk, words, *arrays.find_true_runs(is_duplicate)
        )
        null_words = pa.nulls(len(duplicate_ranges["doc_id"]), pa.binary())
        yield pa.record_batch(
            duplicate_ranges | {"key": duplicate_ranges["doc_id"], "words": null_words}
        )


def _split_hot_segments(
    segment_lists: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, ...]:
    """Split hot segments into single windows; return starts, window counts, anchors and hot flags."""
    starts, window_counts = _to_chunk_ranges(segment_lists, words)
    segments = segment_lists.flatten()
    is_hot = segments.field("is_hot").to_numpy(zero_copy_only=False)
    split_counts = np.where(is_hot, window_counts, 1)
    columns = (
        np.where(is_hot, 1, window_counts),
        segments.field("anchor").to_numpy(),
        is_hot,
    )
    return arrays.expand_ranges(starts, split_counts), *(
        np.repeat(column, split_counts) for column in columns
    )


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of windows that duplicate an earlier one. Identical windows share a key."""
    for chunk in arrays.iter_group_chunks(batches, "key", "words"):
        yield chunk.filter(chunk["words"].is_null()).select(
            ["doc_id", "start", "windows"]
        )
        if not len(chunk := chunk.filter(chunk["words"].is_valid())):
            continue
        words = TokenizedTexts.of(chunk["words"])
        starts = words.window_starts(window)
        window_ids = arrays.factorize(
            arrays.rows_to_binary(sliding_window_view(words.ids(), window)[starts])
        )
        is_duplicate = np.zeros(len(words), bool)
        is_duplicate[starts] = (
            np.diff(np.maximum.accumulate(window_ids), prepend=-1) == 0
        )
        range_starts, window_counts = arrays.find_true_runs(is_duplicate)
        ranges = _to_row_ranges(chunk, words, range_starts, window_counts)
        ranges["start"] += chunk["start"].to_numpy()[words.rows()[range_starts]]
        yield pa.record_batch(ranges)


def _remove_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by duplicate windows, along with their trailing whitespace."""
    for chunk in arrays.iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        starts, window_counts = _to_chunk_ranges(chunk["repeats"], words)
        is_removed = arrays.coverage_mask(
            starts, starts + window_counts + window - 1, len(words)
        )
        rows = words.rows()
        boundaries = np.append(arrays.run_starts(is_removed, rows), len(words))
        first = boundaries[:-1][is_removed[boundaries[:-1]]]
        end = boundaries[1:][is_removed[boundaries[:-1]]]
        row = rows[first]

        data, text_offsets = arrays.to_byte_buffer(chunk["text"])
        word_offsets = np.append(words.source_starts(), len(data))
        lengths = (
            np.minimum(word_offsets[end], text_offsets[row + 1]) - word_offsets[first]
        )
        drop_indices = arrays.expand_ranges(word_offsets[first], lengths)
        deduped_text = arrays.from_byte_buffer(
            np.delete(data, drop_indices),
            text_offsets - drop_indices.searchsorted(text_offsets),
        )
        spans = [first - words.bounds[row], end - words.bounds[row]]
        removed = pa.StructArray.from_arrays(spans, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": deduped_text.cast(pa.binary()).view(pa.string()),
                "n_words": words.counts(),
                "n_removed": arrays.range_sums(is_removed, words.bounds),
                "removed": arrays.lists_by_row(row, removed, len(chunk)),
            }
        )


def _to_row_ranges(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Convert window ranges from chunk-relative to row-relative positions."""
    row = np.searchsorted(words.bounds, starts, side="right") - 1
    doc_ids = chunk["doc_id"].to_numpy()
    return {
        "doc_id": doc_ids[row],
        "start": starts - words.bounds[row],
        "windows": window_counts,
    }


def _to_chunk_ranges(
    range_lists: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-row range lists to chunk-relative positions; the inverse of `_to_row_ranges`."""
    ranges = range_lists.flatten()
    row_offsets = np.repeat(
        words.bounds[:-1], range_lists.value_lengths().fill_null(0).to_numpy()
    )
    return (
        row_offsets + ranges.field("start").to_numpy(),
        ranges.field("windows").to_numpy(),
    )
