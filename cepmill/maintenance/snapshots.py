"""Publish snapshots of the address dimension for reporting tools."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from cepmill.functions.instants import to_utc, ingestion_timestamp
from cepmill.functions.text import is_non_empty
from cepmill.sources.tables import ParquetTable

SNAPSHOT_SCHEMA = (
    "zipcode string, street string, street_range string, district string, city string, "
    "state string, latitude decimal(38,9), longitude decimal(38,9), openstreetmap_flag boolean, "
    "ingested_at timestamp, state_folder string"
)


def publish_snapshot(
    addresses: DataFrame, cut_off: datetime, path: str
) -> ParquetTable:
    """Publish the addresses ingested before `cut_off`, partitioned by state.

    Republishing to the same path replaces the snapshot atomically. The returned table's
    `locations()` gives the folder that tools should read.
    """
    snapshot_df = addresses.withColumns(
        {
            "ingested_at": ingestion_timestamp(),
            "state_folder": _safe_partition_value(col("state")),
        }
    ).filter(col("ingested_at") < lit(to_utc(cut_off)))
    # Unlike hashing by state, range partitioning spreads a large state over many tasks and files.
    sort_columns = ("state_folder", "zipcode")
    snapshot = ParquetTable(
        addresses.sparkSession, path, SNAPSHOT_SCHEMA, partition_by="state_folder"
    )
    snapshot.replace(
        snapshot_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    )
    return snapshot


def _safe_partition_value(state: Column) -> Column:
    """Return a path-safe partition value. The original value remains in the `state` column."""
    return (
        when(~is_non_empty(state), "no-state")
        .when(state.rlike(r"\A[A-Z]{2}\z"), state)
        .otherwise(concat(lit("other-"), F.hex(xxhash64(state))))
    )
