"""Compare the skew-handling utilities with plain Python reference implementations."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from cepmill.operators.resolve import CodeResolver
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, ROWS_PER_TASK
from cepmill.skew.medians import exact_medians
from cepmill.skew.ordering import OrderedGroups
from cepmill.skew.ranking import top_per_key
from tests.support import (
    make_single_column_df,
    make_df,
    max_partition_rows,
    physical_plan,
    session_settings,
    values,
)

SCHEMA = "key string, id int, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot"] * 200 + [None] * 61 + [f"cold{n % 20}" for n in range(70)]
    rng.shuffle(keys)
    return [(key, n, float(rng.randrange(40))) for n, key in enumerate(keys)]


def collect_groups(rows) -> dict:
    groups = defaultdict(list)
    for key, *fields in rows:
        groups[key].append(fields)
    return groups


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, tight_limits, how):
    facts_df = make_df(spark, SCHEMA, rows)
    lookup_df = make_df(
        spark, "key string, tag int", [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4)]
    )
    joined_df = LookupTable(lookup_df, "key").attach_to(facts_df, how)
    assert values(joined_df, "*") == values(facts_df.join(lookup_df, "key", how), "*")


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_join_spreads_exact_duplicates_across_partitions(
    spark, tight_limits, key
):
    constant_key = when(col("id") >= 0, key).cast("string")
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        constant_key.alias("key")
    )
    lookup_table = LookupTable(
        make_df(spark, "key string, tag int", [("hot", 1)]), "key"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_table.attach_to(duplicates_df)
        partition_counts_df = joined_df.groupBy(spark_partition_id(), "tag").count()
        assert max(values(partition_counts_df, "count")) < 6400 / 3


def test_table_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    lookup_df = make_df(spark, "key string, text string", [("hot", "x" * 1000)])
    for threshold, is_small in (("2000", True), ("1000", False)):
        with session_settings(spark, {"spark.cepmill.maxBroadcastBytes": threshold}):
            assert LookupTable(lookup_df, "key").is_small == is_small


def test_sliced_windows_match_unsliced_windows(spark, rows, tight_limits):
    ordered_groups = (
        OrderedGroups.of(make_df(spark, SCHEMA, rows), ["key"], ["id"])
        .with_previous("previous", when(col("value") > 20, col("value")))
        .with_running_sum("sum", col("value"))
        .with_running_max("max", col("value"))
    )
    assert "_slice" in physical_plan(ordered_groups.rows)
    expected = []
    for group_rows in collect_groups(rows).values():
        ids, group_values = zip(*group_rows)
        lagged_values = [
            None,
            *(value if value > 20 else None for value in group_values),
        ]
        expected += zip(
            ids, lagged_values, accumulate(group_values), accumulate(group_values, max)
        )
    assert values(ordered_groups.rows, "id", "previous", "sum", "max") == sorted(
        expected
    )


def test_rank_based_medians_are_exact(spark, rows, tight_limits):
    input_df = make_df(spark, SCHEMA, rows).withColumn("id", col("id").cast("double"))
    medians_df = exact_medians(input_df, ["key"], ["id", "value"])
    expected = {
        (key, len(group_rows), *map(statistics.median, zip(*group_rows)))
        for key, group_rows in collect_groups(rows).items()
    }
    assert set(values(medians_df, "key", "group_size", "id", "value")) == expected


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_rows_per_key(spark, rows, threshold):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_per_key(
            make_df(spark, SCHEMA, rows), ["key"], [desc("value"), "id"], 3
        )
        actual = values(top_df, "id", "rank")
    expected = [
        (row_id, rank)
        for group_rows in collect_groups(rows).values()
        for rank, (row_id, _) in enumerate(
            sorted(group_rows, key=lambda r: (-r[1], r[0]))[:3], 1
        )
    ]
    assert actual == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_deliveries_are_resolved_with_bounded_partition_size(spark, broadcast_bytes):
    codes = ["01310100" if n % 10 == 0 else str(20_000_000 + n) for n in range(3000)]
    deliveries_df = make_df(
        spark, "delivery_id long, postal_code string", list(enumerate(codes)) * 2
    )
    stored_dfs = [
        make_single_column_df(spark, "zipcode string", code)
        for code in ("01310100", "20000001")
    ]
    statuses = {"01310100": "resolved", "20000001": "invalid"}
    settings = {
        MAX_BROADCAST_BYTES: broadcast_bytes,
        MAX_GROUP_ROWS: "20",
        ROWS_PER_TASK: "150",
    }
    with session_settings(spark, settings):
        resolved_df = CodeResolver(*stored_dfs).resolve_deliveries(deliveries_df)
        assert values(resolved_df, "delivery_id", "status") == [
            (n, statuses.get(code, "pending")) for n, code in enumerate(codes)
        ]
        assert max_partition_rows(resolved_df) <= 150
