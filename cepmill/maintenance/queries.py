"""Entry points that run the maintenance jobs on copies of a dataset's tables."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cepmill.dataset import DataSet, as_of_clock
from cepmill.functions.instants import LOCAL_ZONE
from cepmill.maintenance.addresses import (
    apply_geocoder_coordinates,
    preload_directory,
    upsert_addresses,
)
from cepmill.maintenance.changes import UPDATED, with_change_outcome
from cepmill.maintenance.directory import merge_responses
from cepmill.maintenance.invalid_codes import deduplicate_invalid_codes, revalidate
from cepmill.maintenance.snapshots import publish_snapshot

END_OF_NOVEMBER = datetime(2023, 12, 1, tzinfo=ZoneInfo(LOCAL_ZONE))


def preload_whole_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all directory records that are not stored yet, and return the address table."""
    data = DataSet(spark, data_dir)
    table = data.copy_of("addresses")
    preload_directory(table, data.lookups(), as_of_clock)
    return table.read()


def upsert_changed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert addresses for the delivery postal codes, and return the address table."""
    data = DataSet(spark, data_dir)
    table = data.copy_of("addresses")
    deliveries = data["deliveries"]
    changes = upsert_addresses(
        table, deliveries, "postal_code", data.lookups(), as_of_clock
    )
    return with_change_outcome(table.read(), changes)


def upgrade_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill newly available geocoder coordinates, and return the address table."""
    data = DataSet(spark, data_dir)
    table = data.copy_of("addresses")
    changes = apply_geocoder_coordinates(table, data["gazetteer"])
    addresses = with_change_outcome(table.read(), changes)
    return addresses.withColumn("upgraded", col("outcome") == UPDATED).drop("outcome")


def revalidate_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate all invalid codes, and move wrongly rejected ones into the address table."""
    data = DataSet(spark, data_dir)
    invalid = data.copy_of("invalid_codes")
    addresses = data.copy_of("addresses")
    return revalidate(invalid, addresses, data.lookups(), as_of_clock)


def compact_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and return the invalid-code table, keeping the earliest row per code."""
    table = DataSet(spark, data_dir).copy_of("invalid_codes")
    code_counts = deduplicate_invalid_codes(table).select("zipcode", "copies")
    return table.read().join(code_counts, "zipcode")


def merge_responses_into_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged responses into the local directory, and return it."""
    data = DataSet(spark, data_dir)
    table = data.copy_of("postal_directory")
    changes = merge_responses(table, data["directory_responses"])
    return with_change_outcome(table.read(), changes)


def publish_dimension_snapshot(
    spark: SparkSession, data_dir: str, cut_off: datetime = END_OF_NOVEMBER
) -> DataFrame:
    """Publish and return a month-end snapshot of the address dimension."""
    data = DataSet(spark, data_dir)
    snapshot = publish_snapshot(data["addresses"], cut_off, data.output("snapshot"))
    return snapshot.read().drop("state_folder")
