"""Reports on postal code quality and dimension coverage for each source.

Every report takes `raw_codes`, which maps a source name to its `select_raw_codes` output. Each
source is pre-aggregated, so later steps process one row per distinct value or code.
"""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    length,
    lit,
    regexp_replace,
    when,
)

from cepmill.operators.batches import BATCH_SIZE
from cepmill.operators.codes import (
    DAILY_QUOTA,
    count_rows_by_code,
    exclude_known,
    with_code_index,
)
from cepmill.operators.resolve import CodeResolver, get_unresolved_invalid_codes
from cepmill.scratch import materialize
from cepmill.skew.ranking import top_per_key

MAX_PATTERN_LENGTH = 20


def profile_code_patterns(raw_codes: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct values per pattern (digit = 9, letter = A), e.g. "AAA 99999-999"."""
    raw = col("raw_code")
    masked = regexp_replace(regexp_replace(raw, "[0-9]", "9"), "[A-Za-z]", "A")
    pattern = when(length(raw) > MAX_PATTERN_LENGTH, "long").otherwise(masked)
    pattern_counts = (
        _summarize_per_source(raw_codes, lambda df: df.groupBy("raw_code").count())
        .groupBy("source_name", pattern.alias("shape"))
        .agg(F.sum("count").alias("source_rows"), count(raw).alias("distinct_values"))
    )
    pattern_counts = materialize(pattern_counts)
    totals = pattern_counts.groupBy("source_name").agg(
        F.sum("source_rows").alias("total")
    )
    return pattern_counts.join(broadcast(totals), "source_name").select(
        *pattern_counts.columns, (col("source_rows") / col("total")).alias("row_share")
    )


def measure_coverage(
    raw_codes: Mapping[str, DataFrame], addresses: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Count rows and codes per source and status: resolved, invalid, pending or missing a code."""
    source_total = F.sum("source_rows").over(Window.partitionBy("source_name"))
    return (
        CodeResolver(addresses, invalid)
        .resolve(_count_codes_per_source(raw_codes))
        .groupBy("source_name", "status")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            count("zipcode").alias("distinct_codes"),
        )
        .withColumn("row_share", col("source_rows") / source_total)
    )


def rank_invalid_codes(
    raw_codes: Mapping[str, DataFrame],
    addresses: DataFrame,
    invalid: DataFrame,
    top_n: int = 100,
) -> DataFrame:
    """Return each source's `top_n` invalid codes by row count, with their number of `sources`."""
    source_count = count("*").over(Window.partitionBy("zipcode")).cast("int")
    invalid_counts = (
        _count_codes_per_source(raw_codes)
        .join(get_unresolved_invalid_codes(addresses, invalid), "zipcode", "left_semi")
        .withColumn("sources", source_count)
    )
    order_by = [desc("source_rows"), "zipcode"]
    return top_per_key(
        invalid_counts, ["source_name"], order_by, top_n, "code_rank"
    ).select(
        "source_name", "zipcode", "code_rank", "source_rows", "spellings", "sources"
    )


def count_unreachable(
    raw_codes: Mapping[str, DataFrame],
    addresses: DataFrame,
    invalid: DataFrame,
    cap: int = DAILY_QUOTA,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Count each source's pending codes by outcome (`fate`) under `refresh_table_in_batches`.

    A code is either "looked_up" or skipped on every run: "beyond_cap" if the source has at least
    `cap` smaller codes, or "short_batch" if it falls in an incomplete batch.
    """
    codes = _count_codes_per_source(raw_codes).filter(isnotnull("zipcode"))
    codes = with_code_index(materialize(codes), ["source_name"], "among_all")
    pending = materialize(exclude_known(codes, addresses, invalid))

    within_cap = col("among_all") < cap
    batch_window = Window.partitionBy(
        "source_name", floor(col("position") / batch_size)
    )
    outcome = (
        when(~within_cap, "beyond_cap")
        .when(count_if(within_cap).over(batch_window) < batch_size, "short_batch")
        .otherwise("looked_up")
    )
    return (
        with_code_index(pending, ["source_name"])
        .withColumn("fate", outcome)
        .groupBy("source_name", "fate")
        .agg(count("*").alias("codes"), F.sum("source_rows").alias("source_rows"))
    )


def _count_codes_per_source(raw_codes: Mapping[str, DataFrame]) -> DataFrame:
    return _summarize_per_source(
        raw_codes, lambda df: count_rows_by_code(df, "raw_code")
    )


def _summarize_per_source(
    raw_codes: Mapping[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    summaries = [
        summarize(df).withColumn("source_name", lit(name))
        for name, df in raw_codes.items()
    ]
    return functools.reduce(DataFrame.unionByName, summaries)
