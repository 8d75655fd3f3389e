"""Compare sketch estimates and samples with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    lit,
    timestamp_seconds,
    when,
)

from cepmill.dataset import DataSet
from cepmill.reports.dimension import stratified_sample
from cepmill.reports.queries import address_review_sample
from cepmill.sketches import queries
from cepmill.sketches.codes import (
    estimate_overlaps,
    estimate_distinct_by_period,
    estimate_frequent_codes,
    build_daily_sketches,
)
from cepmill.sketches.distances import estimate_quantiles
from cepmill.sketches.membership import with_maybe_known, write_bloom_filter
from tests.support import fetch_sql_rows, values


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def make_code_range_df(spark, start: int, end: int, col_name: str = "raw_code"):
    return spark.range(start, end).select(
        (col("id") + 10**7).cast("string").alias(col_name)
    )


def test_distinct_estimates_ignore_duplicates_formatting_and_row_order(spark):
    def get_estimates(source_df) -> list[int]:
        timestamped_df = source_df.withColumn("loaded_at", timestamp_seconds(lit(0)))
        periods_df = estimate_distinct_by_period(
            build_daily_sketches(timestamped_df, "raw_code", "loaded_at")
        )
        return values(periods_df, "distinct_codes")

    codes_df = make_code_range_df(spark, 0, 30_000)
    prefixed_df = codes_df.select(concat(lit("CEP "), "raw_code"))
    baseline = get_estimates(codes_df.coalesce(1))
    assert baseline == pytest.approx([30_000] * 3, rel=0.05)
    assert get_estimates(codes_df.union(prefixed_df).repartition(5)) == baseline


def assert_frequency_estimates(rows, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    estimates = {row.zipcode: row.estimated_rows for row in rows}
    assert {row.total_rows for row in rows} == {total}
    assert {
        code for code, count in exact_counts.items() if count * 1000 >= total
    } <= set(estimates)
    for code, estimate in estimates.items():
        assert (
            exact_counts[code] * 2000
            >= total
            >= abs(estimate - exact_counts[code]) * 2000
        )


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    code = (
        when(row_id % 1000 < 3, row_id % 1000)
        .when(row_id % 2500 == 4, 4)
        .otherwise(row_id)
    )
    source_df = spark.range(300_000).select((code + 10**7).alias("cep"))
    exact_counts = Counter(map(str, source_df.toArrow()["cep"].to_pylist()))
    assert_frequency_estimates(
        estimate_frequent_codes(source_df, "cep").collect(), exact_counts
    )


def test_source_overlap(spark, folder):
    codes_sql = "SELECT source_name, list(zipcode) FROM source_values WHERE zipcode > '' GROUP BY 1"
    codes_by_source = dict(fetch_sql_rows(codes_sql, folder))
    estimates = queries.approx_source_overlap(spark, folder).collect()
    assert len(estimates) == 3
    for name_a, name_b, union_size, intersection_size in estimates:
        a = set(codes_by_source[name_a])
        b = set(codes_by_source[name_b])
        assert name_a < name_b and 0 <= intersection_size <= union_size
        assert (
            max(abs(union_size - len(a | b)), abs(intersection_size - len(a & b)))
            <= 0.05 * len(a | b) + 2
        )


def test_overlap_of_large_and_empty_sources(spark):
    code_ranges = {"a": (0, 200_000), "b": (150_000, 300_000), "none": (0, 0)}
    sources = {
        name: make_code_range_df(spark, *bounds) for name, bounds in code_ranges.items()
    }
    estimates = [n for row in values(estimate_overlaps(sources), "*") for n in row[2:]]
    assert estimates == pytest.approx(
        [300_000, 50_000, 200_000, 0, 150_000, 0], abs=7000
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    path = tmp_path / "filter"
    write_bloom_filter(make_code_range_df(spark, 0, 200_000, "zipcode"), str(path))
    assert sum(file.stat().st_size for file in path.iterdir()) <= 4 * 200_000
    membership_df = with_maybe_known(
        make_code_range_df(spark, 0, 400_000, "zipcode"), str(path)
    )
    hits = (
        membership_df.groupBy(col("zipcode") < "10200000")
        .agg(count_if("maybe_known"))
        .collect()
    )
    assert dict(hits)[True] == 200_000 and dict(hits)[False] < 1000


def test_quantile_accuracy_for_small_groups_and_unevenly_partitioned_large_group(spark):
    sizes = [*range(1, 30), 199, 200, 201, 300_000]
    ids_df = spark.range(0, 1000, numPartitions=3).union(spark.range(1000, 300_000))
    groups_df = ids_df.withColumn("size", explode(lit(sizes))).filter("id < size")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = estimate_quantiles(
        groups_df, "size", col("id") + 1.0, quantiles
    ).collect()
    assert sorted(row[:2] for row in estimates) == [(size, size) for size in sizes]
    for size, _, *ranks in estimates:
        for q, rank in zip(quantiles.values(), ranks):
            assert (
                math.floor((q - 0.002) * size) <= rank <= math.ceil((q + 0.002) * size)
            )


def test_review_sample_represents_every_stratum(spark, folder):
    addresses = fetch_sql_rows(
        "SELECT zipcode, state, openstreetmap_flag FROM addresses", folder
    )
    strata = {code: (state, flag) for code, state, flag in addresses}
    sizes = Counter(strata.values())
    sample = address_review_sample(spark, folder).collect()
    sample_counts = Counter(strata[code] for code in {row.zipcode for row in sample})
    assert sample_counts == {stratum: min(size, 20) for stratum, size in sizes.items()}
    assert all(
        row.stratum_size == sizes[row.state, row.openstreetmap_flag] for row in sample
    )
    assert sum(row.weight for row in sample) == pytest.approx(len(strata))


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    addresses_df = DataSet(spark, data_dir)["addresses"]
    baseline = values(stratified_sample(addresses_df, 5, seed=1), "zipcode")
    assert (
        values(stratified_sample(addresses_df.repartition(7), 5, seed=1), "zipcode")
        == baseline
    )
    assert values(stratified_sample(addresses_df, 5, seed=2), "zipcode") != baseline


def test_sample_is_uniform_within_stratum(spark):
    stratum_cols = {"state": lit("SP"), "openstreetmap_flag": lit(True)}
    addresses_df = make_code_range_df(spark, 0, 100_000, "zipcode").withColumns(
        stratum_cols
    )
    sample = values(stratified_sample(addresses_df, 2000, seed=0), "zipcode")
    for digit_index in (3, 7):
        assert all(
            150 < count < 250
            for count in Counter(code[digit_index] for code in sample).values()
        )
