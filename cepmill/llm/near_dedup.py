"""Near-duplicate detection using MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Candidate pairs are never materialized as rows. Documents are grouped into bounded-size `tiles`, and
each task compares the documents within a tile and emits only the edges that merge components. There
are two passes:

1. Compare each document with the pivot it shares the most buckets with. This connects nearly all of
   a duplicate cluster, regardless of its size, with one comparison per member.
2. In buckets that still contain multiple components, compare every cross-component pair in its
   first shared band. Bucket sizes are not capped. In hot buckets caused by boilerplate,
   `overlap_bound` first proves that most of the documents cannot match each other.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from cepmill.llm import arrays
from cepmill.llm.components import connected_components
from cepmill.llm.corpus import prepare_texts, include_ids, exclude_ids
from cepmill.llm.odd_sketches import Banding, ShingleSets
from cepmill.llm.overlap_bound import find_distinctive_documents
from cepmill.llm.words import LOWER_CASE, TokenizedTexts
from cepmill.scratch import materialize, save
from cepmill.skew.joins import salted_join
from cepmill.skew.limits import repartition_for_parallelism

_SKETCHES_SCHEMA = "doc_id long, n_shingles long, load long, whole long, bands array<long>, sketch binary"
_CANDIDATES_SCHEMA = "tile long, doc_id long, component long, partners array<long>"
_PAIR_BATCH_SIZE = 2**14
# Minimum size in bytes counted per document, which also bounds the number of rows per tile.
_MIN_LOAD = 2**12
# Each extra tile replicates the pivot only once, so its followers can be split into small blocks.
_FOLLOWERS_PER_TILE = 32
# Above this many blocks of unconnected documents, counting shingles is cheaper than comparing pairs.
_HOT_BUCKET_BLOCKS = 8
# Tile sides. Documents on the same side are not compared, unless that side is `_BOTH`.
_BOTH, _LEFT, _RIGHT = 0, 1, -1


def find_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8, tile_bytes: int = 2**20
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least `threshold`.

    Each document is represented by its set of word n-grams of length `shingle`, with ASCII letters
    lowercased; a shorter text forms a single shingle. Every edge is verified on the full sets, and
    the false negative rate for a pair exactly at the threshold is about 3e-6. Results do not depend
    on `tile_bytes`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    cluster) and `kept`. Null texts and texts without words never match. Rows with a null id are
    dropped, ids are deduplicated, and other columns are ignored.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    banding = Banding.for_threshold(threshold)
    texts = prepare_texts(docs)
    sketch_batches = partial(_compute_sketches, shingle=shingle, banding=banding)
    sketches = save(texts.mapInArrow(sketch_batches, _SKETCHES_SCHEMA), "odd-sketches")

    # Identical shingle sets have the same edges, so only one representative goes through LSH.
    nonempty = sketches.filter(col("n_shingles") > 0)
    fingerprint = struct("whole", xxhash64("sketch")).alias("bucket")
    exact_matches = _find_shared_buckets(
        nonempty.select("doc_id", "load", fingerprint)
    ).drop("bucket")
    representatives = nonempty.join(
        exact_matches.filter("doc_id != pivot"), "doc_id", "left_anti"
    )
    banded = _find_shared_buckets(
        representatives.select(
            "doc_id", "load", posexplode("bands").alias("band", "bucket")
        )
    )
    members = exact_matches.unionByName(banded.drop("band", "bucket"))
    candidates = include_ids(texts, members.select("doc_id").distinct())
    candidates = materialize(candidates.join(sketches, "doc_id"))

    find_edges = partial(
        _find_component_edges, suspects=candidates, shingle=shingle, banding=banding
    )
    pivot_components = connected_components(
        find_edges(_build_pivot_tiles(members, tile_bytes))
    )
    labelled = _with_component(banded, pivot_components)
    remaining_edges = find_edges(
        _build_bucket_tiles(labelled, candidates, shingle, threshold, tile_bytes)
    )
    clustered = _with_component(
        sketches, connected_components(remaining_edges.union(pivot_components))
    )
    return clustered.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("component") == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns."""
    return exclude_ids(
        docs, find_near_duplicates(docs, shingle, threshold).filter(~col("kept"))
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of non-singleton buckets, each with its bucket's `pivot`.

    The pivot is chosen by id hash, so it most likely belongs to the bucket's largest cluster.
    """
    pivot = min_by("doc_id", xxhash64("doc_id")).alias("pivot")
    buckets = entries.groupBy("bucket").agg(count("*").alias("count"), pivot)
    shared = materialize(buckets.filter(col("count") > 1))
    return materialize(
        salted_join(entries, shared, ["bucket"], "inner", shared).drop("count")
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _build_pivot_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build tiles with a pivot on one side and a block of its followers on the other.

    A document follows the pivot it shares the most buckets with.
    """
    followers = materialize(
        members.filter("doc_id != pivot")
        .groupBy("doc_id", "load", "pivot")
        .count()
        .groupBy("doc_id", "load")
        .agg(F.max(struct("count", "pivot")).getField("pivot").alias("pivot"))
    )
    min_blocks = greatest(F.sum("load") / tile_bytes, count("*") / _FOLLOWERS_PER_TILE)
    n_blocks = ceil(min_blocks).alias("blocks")
    pivot_stats = materialize(
        followers.groupBy("pivot").agg(count("*").alias("count"), n_blocks)
    )
    tile = xxhash64("pivot", _hash_to_block(col("blocks"))).alias("tile")
    endpoints = stack(lit(2), col("doc_id"), lit(_LEFT), col("pivot"), lit(_RIGHT))
    return (
        salted_join(followers, pivot_stats, ["pivot"], "inner", pivot_stats)
        .select(tile, endpoints.alias("doc_id", "side"))
        .distinct()
        .withColumns({"component": col("doc_id"), "band": lit(0)})
    )


def _build_bucket_tiles(
    members: DataFrame,
    texts: DataFrame,
    shingle: int,
    threshold: float,
    tile_bytes: int,
) -> DataFrame:
    """Build tiles covering every pair in a bucket that could still merge two components.

    Documents with the same `party` do not need to be compared. `party` is the component id, or null
    for all distinctive documents in hot buckets (see `overlap_bound`).
    """
    members = members.withColumn("party", col("component"))
    buckets = _plan_bucket_layout(members, tile_bytes)
    hot_buckets = buckets.filter(col("outside") > _HOT_BUCKET_BLOCKS)
    if not hot_buckets.isEmpty():
        hot_docs = salted_join(
            members, hot_buckets, ["bucket"], "left_semi", hot_buckets
        )
        hot_docs = hot_docs.select("doc_id", "component").distinct()
        hot_docs = repartition_for_parallelism(hot_docs, "doc_id").join(
            texts.select("doc_id", "text"), "doc_id"
        )
        distinctive = find_distinctive_documents(
            hot_docs, shingle, _to_fraction(threshold)
        )
        flagged = members.join(
            distinctive.withColumn("apart", lit(True)), "doc_id", "left"
        )
        members = flagged.withColumn("party", when(isnull("apart"), col("component")))
        buckets = _plan_bucket_layout(members, tile_bytes)
    return _block_pairs(members, buckets)


def _plan_bucket_layout(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Compute block counts for each bucket that contains multiple `party` groups.

    `heaviest` is the largest group by load, `inside` is its block count, and `outside` is the block
    count for the remaining documents.
    """
    group_stats = members.groupBy("bucket", "party").agg(
        count("*").alias("count"), F.sum("load").alias("load")
    )
    outside_blocks = ceil((F.sum("load") - F.max("load")) / tile_bytes)
    return materialize(
        group_stats.groupBy("bucket")
        .agg(
            F.sum("count").alias("count"),
            F.max(struct("load", "party")).party.alias("heaviest"),
            outside_blocks.alias("outside"),
            ceil(F.max("load") / tile_bytes).alias("inside"),
        )
        .filter(col("outside") > 0)
    )


def _block_pairs(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except those within its largest `party` group.

    That group's blocks are numbered after those of the other documents. A tile is a pair of blocks.
    """
    n_outside, n_inside, block, other = map(
        col, ("outside", "inside", "block", "other")
    )
    in_largest = col("party").eqNullSafe(col("heaviest"))
    block_id = when(in_largest, n_outside + _hash_to_block(n_inside)).otherwise(
        _hash_to_block(n_outside)
    )
    n_paired_blocks = when(in_largest, n_outside).otherwise(n_outside + n_inside)
    return (
        salted_join(members, buckets, ["bucket"], "inner", buckets)
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            xxhash64("bucket", least(block, other), greatest(block, other)).alias(
                "tile"
            ),
            "doc_id",
            when(block < other, _LEFT)
            .when(block > other, _RIGHT)
            .otherwise(_BOTH)
            .alias("side"),
            "component",
            "band",
        )
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _find_component_edges(
    tiles: DataFrame, suspects: DataFrame, shingle: int, banding: Banding
) -> DataFrame:
    """Return edges (a, b) between components.

    Text is shuffled to a tile only for documents that pass the sketch filter.
    """

    def colocate_by_tile(rows: DataFrame, *columns: str) -> DataFrame:
        joined = rows.join(suspects.select("doc_id", *columns), "doc_id")
        return repartition_for_parallelism(joined, "tile").sortWithinPartitions(
            "tile", "doc_id"
        )

    sketched = colocate_by_tile(tiles, "n_shingles", "bands", "sketch")
    screened = sketched.mapInArrow(
        partial(_screen_candidates, banding=banding), _CANDIDATES_SCHEMA
    )
    verify = partial(_verify_candidates, shingle=shingle, threshold=banding.threshold)
    return colocate_by_tile(screened, "text").mapInArrow(verify, "a long, b long")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"], LOWER_CASE)
        sets = ShingleSets.of(words, shingle)
        band_keys, sketches = banding.summarize(sets)
        offsets = np.arange(0, band_keys.size + 1, banding.bands, np.int32)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sets.sizes(),
                "load": np.maximum(np.diff(words.offsets[words.bounds]), _MIN_LOAD),
                "whole": sets.fingerprints().view(np.int64),
                "bands": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
                "sketch": arrays.rows_to_binary(sketches).cast(pa.binary()),
            }
        )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], banding: Banding
) -> Iterator[pa.RecordBatch]:
    """Yield documents in pairs that pass the sketch filter, each with its higher-id `partners`."""
    for chunk in arrays.iter_group_chunks(batches, "tile", "sketch"):
        n_rows = len(chunk)
        band_keys = chunk["bands"].flatten().to_numpy().reshape(n_rows, -1)
        sketches = (
            arrays.to_byte_buffer(chunk["sketch"])[0]
            .view(np.uint64)
            .reshape(n_rows, -1)
        )
        band = chunk["band"].to_numpy()
        pairs = _generate_candidate_pairs(chunk, banding.threshold)
        screened_pairs = []
        for pair_batch in np.array_split(
            pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1
        ):
            similar = pair_batch[
                :, banding.similarity(*sketches[pair_batch]) >= banding.least_estimate()
            ]
            first_shared_band = np.equal(*band_keys[similar]).argmax(axis=1)
            screened_pairs.append(similar[:, first_shared_band >= band[similar[0]]])
        a, b = np.concatenate(screened_pairs, axis=1)
        partners = arrays.lists_by_row(a, chunk["doc_id"].take(b), n_rows)
        rows = chunk.select(["tile", "doc_id", "component"]).append_column(
            "partners", partners
        )
        yield rows.take(np.union1d(a, b))


def _generate_candidate_pairs(chunk: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the row pairs to compare per tile, skipping connected pairs and applying a size filter."""
    tile, side, component, sizes = (
        chunk[name].to_numpy() for name in ("tile", "side", "component", "n_shingles")
    )
    rows = np.arange(len(chunk))
    n_following = np.searchsorted(tile, tile, side="right") - rows - 1
    a, b = pairs = np.stack(
        [np.repeat(rows, n_following), arrays.expand_ranges(rows + 1, n_following)]
    )
    a, b = pairs = pairs[:, (side[a] * side[b] <= 0) & (component[a] != component[b])]
    smaller = np.minimum(sizes[a], sizes[b])
    larger = np.maximum(sizes[a], sizes[b])
    return pairs[:, _meets_threshold(smaller, larger, threshold)]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], shingle: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity, skipping pairs connected by earlier edges."""
    for chunk in arrays.iter_group_chunks(batches, "tile", "text"):
        sets = ShingleSets.of(TokenizedTexts.of(chunk["text"], LOWER_CASE), shingle)
        tile, ids, component = (
            chunk[name].to_numpy() for name in ("tile", "doc_id", "component")
        )
        tile_ends = np.searchsorted(tile, tile, side="right")
        sizes = sets.sizes()
        labels = component.copy()
        edges = []
        for row in np.flatnonzero(chunk["partners"].value_lengths()):
            partners = chunk["partners"][row].values.to_numpy()
            candidates = row + np.searchsorted(ids[row : tile_ends[row]], partners)
            if not len(candidates := candidates[labels[candidates] != labels[row]]):
                continue
            overlap = sets.shared(row, candidates)
            matches = candidates[
                _meets_threshold(
                    overlap, sizes[row] + sizes[candidates] - overlap, threshold
                )
            ]
            for matched_label in set(labels[matches]):
                edges.append((labels[row], matched_label))
                labels[labels == matched_label] = labels[row]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _meets_threshold(
    part: np.ndarray, whole: np.ndarray, threshold: float
) -> np.ndarray:
    """Check part / whole >= threshold in integer arithmetic, so pairs exactly at the threshold pass."""
    ratio = _to_fraction(threshold)
    return part * ratio.denominator >= whole * ratio.numerator


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(str(threshold)).limit_denominator()
