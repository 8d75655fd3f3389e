"""Entry points that run each report on a data set."""

from pyspark.sql import DataFrame, SparkSession

from cepmill.dataset import DataSet
from cepmill.reports.deliveries import count_by_place, find_spikes, measure_lag
from cepmill.reports.dimension import (
    daily_growth,
    find_stale_fields,
    find_violations,
    invalid_codes_per_month,
    measure_completeness,
    stratified_sample,
)
from cepmill.reports.sources import (
    count_unreachable,
    measure_coverage,
    profile_code_patterns,
    rank_invalid_codes,
)


def source_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the code formats used by each source."""
    return profile_code_patterns(DataSet(spark, data_dir).raw_codes())


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each source is resolved, invalid, pending or missing a code."""
    data = DataSet(spark, data_dir)
    return measure_coverage(data.raw_codes(), data["addresses"], data["invalid_codes"])


def top_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's top 100 invalid codes by number of affected rows."""
    data = DataSet(spark, data_dir)
    return rank_invalid_codes(
        data.raw_codes(), data["addresses"], data["invalid_codes"]
    )


def unreachable_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending codes never reached if a refresh caps its input and skips partial batches."""
    data = DataSet(spark, data_dir)
    return count_unreachable(data.raw_codes(), data["addresses"], data["invalid_codes"])


def invalid_codes_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid codes by source table and month."""
    return invalid_codes_per_month(DataSet(spark, data_dir)["invalid_codes"])


def dimension_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses and invalid codes added per local day, including days with no inserts."""
    data = DataSet(spark, data_dir)
    return daily_growth(data["addresses"], data["invalid_codes"])


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that violate an integrity rule in the addresses or invalid codes table."""
    data = DataSet(spark, data_dir)
    return find_violations(data["addresses"], data["invalid_codes"])


def stale_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields of the insert-only dimension that have since changed in the directory."""
    data = DataSet(spark, data_dir)
    return find_stale_fields(data["addresses"], data["postal_directory"])


def dimension_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure address completeness per city, per state and overall."""
    return measure_completeness(DataSet(spark, data_dir)["addresses"])


def address_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible address sample per state and coordinate source for manual review."""
    return stratified_sample(DataSet(spark, data_dir)["addresses"], size, seed)


def bad_code_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a channel's missing or invalid codes spike relative to earlier days."""
    data = DataSet(spark, data_dir)
    return find_spikes(data["deliveries"], data["addresses"], data["invalid_codes"])


def resolution_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per day, the lag between a delivery and the ingestion of its address."""
    data = DataSet(spark, data_dir)
    return measure_lag(data["deliveries"], data["addresses"])


def deliveries_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll deliveries up to district, city, state and country."""
    data = DataSet(spark, data_dir)
    return count_by_place(data["deliveries"], data["addresses"])
