"""An exact similarity join for strings within edit distance two, without a cross join.

Each known (reference) string is split into five blocks. Two edits affect at most two blocks, so a
matching typed (input) string contains the other three unchanged, at nearly the same offsets.
Hashing those three turns the search into an equi-join. This is the pigeonhole filter of Pass-Join
(Li, Deng, Wang and Feng, VLDB 2011), with more blocks so that a common prefix such as "rua " is not
enough to cause a collision.

Strings in a bucket differ only in their unhashed remainder (`rest`), so hot buckets are split
recursively by applying the same method to the remainder. Strings are compared only in buckets where
the number of comparisons per string is bounded. A length and character prefilter rejects most pairs
so cheaply that only very large buckets are worth splitting.
"""

import functools
import itertools
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bitwise_not,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    left,
    levenshtein,
    lit,
    pmod,
    sequence,
    shiftleft,
    substr,
    when,
    xxhash64,
)

from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import repartition_for_parallelism

MAX_EDITS = 2

_BLOCKS = 5
# Maximum number of strings per side for one salted join key (a tile).
_TILE = 2_000
# Approximate cost of shuffling a string to a tile and comparing it, relative to one signature.
_REPLICATION_COST = 4
_ALPHABET = string.ascii_lowercase + string.digits


class _BlockSplit(NamedTuple):
    """Two block ranges left out of a signature, and the typed string's offset after each."""

    start1: int
    end1: int
    start2: int
    end2: int
    shift1: int
    shift2: int


def _generate_splits() -> Iterator[_BlockSplit]:
    for first, second in itertools.combinations(range(_BLOCKS), 2):
        if second == first + 1:
            for shift in range(-MAX_EDITS, MAX_EDITS + 1):
                yield _BlockSplit(first, first, first, second + 1, 0, shift)
        else:
            for shift, extra_shift in itertools.product((-1, 0, 1), repeat=2):
                yield _BlockSplit(
                    first, first + 1, second, second + 1, shift, shift + extra_shift
                )


_TYPED_SPLITS = tuple(_generate_splits())
_KNOWN_SPLITS = tuple(
    split for split in _TYPED_SPLITS if split.shift1 == split.shift2 == 0
)


def fuzzy_join(
    typed: DataFrame,
    known: DataFrame,
    on: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return all `typed_text` and `known_text` pairs with equal `on` keys and at most two `edits`.

    `extra_columns` are passed through from `known` to avoid a second join. They must have a single
    value for each combination of join keys and text.
    """

    def init_buckets(rows: DataFrame, text: str, *other_columns: str) -> DataFrame:
        deduplicated = rows.select(*on, text, *other_columns).dropDuplicates(
            [*on, text]
        )
        return materialize(
            deduplicated.withColumns({"bucket": xxhash64(*on), "rest": col(text)})
        )

    candidates = _generate_candidate_pairs(
        init_buckets(typed, "typed_text"),
        init_buckets(known, "known_text", *extra_columns),
        on,
    )
    edits = when(
        _edit_distance_prefilter(), levenshtein("typed_text", "known_text", MAX_EDITS)
    )
    return (
        functools.reduce(DataFrame.unionByName, candidates)
        .select(*on, "typed_text", "known_text", *extra_columns, edits.alias("edits"))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _edit_distance_prefilter() -> Column:
    """Build a predicate that prunes pairs using cheap lower bounds on edit distance.

    An edit changes the length by at most one and removes at most one distinct character. Both
    bounds are computed on `rest`, since matching strings share a bucket in which their remainders
    are also within the edit threshold.
    """
    typed_mask = col("typed_letters")
    known_mask = col("known_letters")
    lower_bounds = (
        F.abs(col("typed_length") - col("known_length")),
        bit_count(typed_mask.bitwiseAND(bitwise_not(known_mask))),
        bit_count(known_mask.bitwiseAND(bitwise_not(typed_mask))),
    )
    return greatest(*lower_bounds) <= MAX_EDITS


def _char_bitmask(text: Column) -> Column:
    """Return a bitmask of the lowercase ASCII letters and digits in `text`, ignoring all others."""
    bits = (
        shiftleft(text.contains(char).cast("long"), n)
        for n, char in enumerate(_ALPHABET)
    )
    return functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _generate_candidate_pairs(
    typed: DataFrame, known: DataFrame, on: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the candidate pairs of each pass, splitting hot buckets until none remain.

    Each pass shrinks the remainder to about two fifths, so even the worst case needs few passes.
    """
    for depth in itertools.count():
        buckets = LookupTable(_find_shared_buckets(typed, known), "bucket")
        typed = buckets.attach_to(typed, "inner")
        known = buckets.attach_to(known, "inner")
        yield _pair_up(typed.filter(~col("crowded")), known.filter(~col("crowded")), on)
        if buckets.rows.filter("crowded").isEmpty():
            return
        typed = _materialize_hot_buckets(typed, "typed_text")
        known = _materialize_hot_buckets(known, "known_text")
        if depth:
            typed, known = _strip_common_prefix(typed, known)
        typed = _signatures(typed, _TYPED_SPLITS)
        known = _signatures(known, _KNOWN_SPLITS)


def _materialize_hot_buckets(rows: DataFrame, text: str) -> DataFrame:
    hot_rows = rows.filter("crowded").drop("crowded", "typed_tiles", "known_tiles")
    return materialize(repartition_for_parallelism(hot_rows, "bucket", text))


def _strip_common_prefix(
    typed: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip the longest common prefix of each bucket's known strings, e.g. numbered streets.

    A common prefix does not affect edit distance, but would keep several buckets hot in every
    later pass. Typed strings without the prefix are matched against an unstripped copy.
    """
    first, last = F.min("rest"), F.max("rest")
    prefix_lengths = F.filter(
        sequence(lit(0), F.length(first)), lambda n: last.startswith(left(first, n))
    )
    prefix = left(first, array_max(prefix_lengths)).alias("start")
    prefixes = LookupTable(known.groupBy("bucket").agg(prefix), "bucket")
    stripped_columns = {
        "bucket": xxhash64("bucket"),
        "rest": substr("rest", F.length("start") + 1),
    }
    has_prefix = col("rest").startswith(col("start"))

    typed = prefixes.attach_to(typed, "inner")
    without_prefix = typed.filter(~has_prefix).drop("start")
    unstripped = LookupTable(
        without_prefix.select("bucket").distinct(), "bucket"
    ).attach_to(known, "left_semi")
    return (
        typed.filter(has_prefix)
        .withColumns(stripped_columns)
        .drop("start")
        .unionByName(without_prefix),
        prefixes.attach_to(known, "inner")
        .withColumns(stripped_columns)
        .drop("start")
        .unionByName(unstripped),
    )


def _signatures(rows: DataFrame, splits: Sequence[_BlockSplit]) -> DataFrame:
    """Emit one row per split, with the signature hash in `bucket` and the remainder in `rest`."""
    remainder, length = col("rest"), col("length")
    known_length = length - col("shift2")

    def block_offset(block_column: str) -> Column:
        return (col(block_column) * known_length / _BLOCKS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return remainder.substr(start + 1, end - start)

    start1 = block_offset("start1")
    end1 = block_offset("end1") + col("shift1")
    start2 = block_offset("start2") + col("shift1")
    end2 = block_offset("end2") + col("shift2")
    segments = (
        substring(lit(0), start1),
        substring(end1, start2),
        substring(end2, length),
    )
    signature = {
        "bucket": xxhash64("bucket", known_length, "start1", "end2", *segments),
        "rest": concat(substring(start1, end1), substring(start2, end2)),
    }
    splits_array = expr(
        "array({})".format(", ".join(f"struct{tuple(split)}" for split in splits))
    )
    return (
        rows.withColumn("length", F.length(remainder))
        .select("*", inline(splits_array).alias(*_BlockSplit._fields))
        .filter((known_length >= 0) & (start1 <= end1) & (start2 <= end2))
        .withColumns(signature)
        .drop("length", *_BlockSplit._fields)
    )


def _find_shared_buckets(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Return buckets on both sides, flagged `crowded` if splitting is cheaper than comparing."""
    members = typed.select("bucket").unionByName(
        known.select("bucket", F.length("rest").alias("rest_length")),
        allowMissingColumns=True,
    )
    typed_count = count_if(isnull("rest_length"))
    known_count = count("rest_length")
    typed_tiles = ceil(typed_count / _TILE)
    known_tiles = ceil(known_count / _TILE)
    replica_count = typed_count * known_tiles + known_count * typed_tiles
    signature_count = typed_count * len(_TYPED_SPLITS) + known_count * len(
        _KNOWN_SPLITS
    )
    can_split = F.max("rest_length") > MAX_EDITS
    return (
        members.groupBy("bucket")
        .agg(
            (can_split & (replica_count * _REPLICATION_COST > signature_count)).alias(
                "crowded"
            ),
            typed_tiles.alias("typed_tiles"),
            known_tiles.alias("known_tiles"),
        )
        .filter((col("typed_tiles") > 0) & (col("known_tiles") > 0))
    )


def _pair_up(typed: DataFrame, known: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join on `bucket`, salting buckets that are large on either side to spread them over tasks."""

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.select(
            *rows.drop("rest", "crowded", "typed_tiles", "known_tiles").columns,
            F.length("rest").alias(f"{side}_length"),
            _char_bitmask(col("rest")).alias(f"{side}_letters"),
            pmod(xxhash64(f"{side}_text"), col(f"{side}_tiles")).alias(f"{side}_tile"),
            explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    join_keys = ["bucket", "typed_tile", "known_tile", *on]
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it could broadcast.
    known = salt_and_replicate(known, "known", "typed").hint("merge")
    return repartition_for_parallelism(
        salt_and_replicate(typed, "typed", "known"), *join_keys
    ).join(known, join_keys)
