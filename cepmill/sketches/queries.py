"""Entry points that run each approximate query on a data set."""

from pyspark.sql import DataFrame, SparkSession

from cepmill.dataset import DataSet
from cepmill.operators.codes import distinct_codes, get_known_codes
from cepmill.sketches.codes import (
    DAILY_SKETCHES_SCHEMA,
    estimate_overlaps,
    estimate_distinct_by_period,
    estimate_frequent_codes,
    build_daily_sketches,
)
from cepmill.sketches.distances import drop_distance_quantiles
from cepmill.sketches.membership import with_maybe_known, write_bloom_filter
from cepmill.sources.tables import ParquetTable


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct codes from them by day, by month and overall."""
    data = DataSet(spark, data_dir)
    sketches = ParquetTable(spark, data.output("daily_sketches"), DAILY_SKETCHES_SCHEMA)
    sketches.append(
        build_daily_sketches(data["deliveries"], "postal_code", "loaded_at")
    )
    return estimate_distinct_by_period(sketches.read())


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely default and placeholder codes: those in at least 0.1% of delivery rows."""
    return estimate_frequent_codes(
        DataSet(spark, data_dir)["deliveries"], "postal_code"
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many codes each pair of sources shares."""
    return estimate_overlaps(DataSet(spark, data_dir).raw_codes())


def approx_known_code_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of all known codes and test the delivery codes against it."""
    data = DataSet(spark, data_dir)
    path = data.output("known_code_filter")
    write_bloom_filter(get_known_codes(data["addresses"], data["invalid_codes"]), path)
    return with_maybe_known(distinct_codes(data["deliveries"], "postal_code"), path)


def approx_drop_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-state quantiles of the distance between drop points and stored coordinates."""
    data = DataSet(spark, data_dir)
    return drop_distance_quantiles(data["deliveries"], data["addresses"])
