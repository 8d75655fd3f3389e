"""Approximate distinct counts, frequent codes and overlap between sources."""

import functools
import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    stack,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
)

from cepmill.functions.instants import utc_date
from cepmill.operators.codes import with_clean_code
from cepmill.sketches.merging import MERGE_GROUP, with_merge_group

DAILY_SKETCHES_SCHEMA = "day date, source_rows bigint, codes binary"

# 8,192 registers: 4 KB and a standard error of about 1%.
_HLL_BITS = 13
# 16,384 hashes: a standard error of under 1% of the union.
_THETA_BITS = 14


def build_daily_sketches(source: DataFrame, column: str, time_column: str) -> DataFrame:
    """Build a HyperLogLog sketch of codes per UTC `day`, plus an exact count of rows with codes."""
    sketch = hll_sketch_agg("zipcode", _HLL_BITS)
    return (
        _prepare_sketch_input(source, column)
        .groupBy(utc_date(col(time_column)).alias("day"), MERGE_GROUP)
        .agg(count("*").alias("source_rows"), sketch.alias("codes"))
        .groupBy("day")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            hll_union_agg("codes").alias("codes"),
        )
    )


def estimate_distinct_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct codes per day, per month and overall from daily sketches."""
    merged = hll_union_agg("codes")
    # An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of codes.
    aggregates = (
        coalesce(F.sum("source_rows"), lit(0)).alias("source_rows"),
        hll_sketch_estimate(hll_union(merged, merged)).alias("distinct_codes"),
    )
    periods = stack(lit(2), lit("day"), "day", lit("month"), trunc("day", "month"))
    by_period = daily_sketches.select("*", periods.alias("grain", "period_start"))
    total = daily_sketches.agg(lit("total").alias("grain"), *aggregates)
    return (
        by_period.groupBy("grain", "period_start")
        .agg(*aggregates)
        .unionByName(total, allowMissingColumns=True)
    )


def estimate_frequent_codes(
    source: DataFrame, column: str, min_share: float = 0.001
) -> DataFrame:
    """Return every code found in at least `min_share` of rows with a code, with `estimated_rows`.

    Counts are never underestimated, and are overestimated by at most 0.27 * `min_share` of all
    rows, so codes slightly below the threshold may also be returned.
    """
    max_tracked = lit(math.ceil(10 / min_share))
    k = lit(math.ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("zipcode"), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        _prepare_sketch_input(source, column)
        .groupBy(MERGE_GROUP)
        .agg(sketch.alias("sketch"), count("*").alias("total_rows"))
        # Group by a constant so an empty source yields no rows; a global combine would fail.
        .groupBy(lit(True))
        .agg(merged.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(inline(top_k).alias("zipcode", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )


def estimate_overlaps(raw_codes: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct codes in each source pair's union and intersection with theta sketches."""
    partial_sketches = [
        _prepare_sketch_input(df, "raw_code")
        .groupBy(MERGE_GROUP)
        .agg(theta_sketch_agg("zipcode", _THETA_BITS).alias("sketch"))
        .withColumn("source", lit(name))
        for name, df in raw_codes.items()
    ]

    def get_sketch(name: str) -> Column:
        return theta_union_agg(when(col("source") == name, col("sketch")), _THETA_BITS)

    def estimate_pair_overlap(a: str, b: str) -> Column:
        union = theta_sketch_estimate(
            theta_union(get_sketch(a), get_sketch(b), _THETA_BITS)
        )
        intersection = theta_sketch_estimate(
            theta_intersection(get_sketch(a), get_sketch(b))
        )
        return struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            union.alias("union_codes"),
            least(intersection, union).alias("shared_codes"),
        )

    pairs = array(
        *itertools.starmap(
            estimate_pair_overlap, itertools.combinations(sorted(raw_codes), 2)
        )
    )
    sketches = functools.reduce(DataFrame.unionByName, partial_sketches)
    return sketches.agg(pairs.alias("pairs")).select(inline("pairs"))


def _prepare_sketch_input(source: DataFrame, column: str) -> DataFrame:
    return with_merge_group(
        with_clean_code(source, column).filter(isnotnull("zipcode"))
    )
