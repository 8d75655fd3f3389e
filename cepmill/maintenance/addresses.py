"""Synchronize the address table with the directory and the gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cepmill.dimension import insert_addresses
from cepmill.functions.instants import Clock, ingestion_time_columns, system_clock
from cepmill.maintenance.changes import (
    UPDATED,
    apply_changes,
    detect_changes,
    repartition_by_code,
)
from cepmill.operators.codes import distinct_codes
from cepmill.operators.enrich import (
    Lookups,
    coalesce_coordinates,
    deduplicate_directory,
    lookup_coordinates,
    to_addresses,
)
from cepmill.schemas import ADDRESS_TEXT_FIELDS
from cepmill.sources.tables import ParquetTable, Table


def preload_directory(
    table: Table, lookups: Lookups, clock: Clock = system_clock
) -> int:
    """Insert all directory records missing from the address table, and return their count."""
    missing_records = deduplicate_directory(lookups.directory).join(
        table.read(), "zipcode", "left_anti"
    )
    return insert_addresses(
        table, to_addresses(missing_records, lookups.gazetteer), clock()
    )


def upsert_addresses(
    table: ParquetTable,
    source: DataFrame,
    column: str,
    lookups: Lookups,
    clock: Clock = system_clock,
) -> DataFrame:
    """Insert a source's new addresses, and update those whose directory text fields changed.

    Returns the changed rows with their `outcome`.
    """
    records = deduplicate_directory(lookups.directory).join(
        distinct_codes(source, column), "zipcode"
    )
    version = table.version()
    existing = repartition_by_code(table.read())
    incoming = to_addresses(records, lookups.gazetteer).withColumns(
        ingestion_time_columns(clock())
    )
    return apply_changes(
        table,
        version,
        existing,
        detect_changes(incoming, existing, ADDRESS_TEXT_FIELDS),
    )


def apply_geocoder_coordinates(table: ParquetTable, gazetteer: DataFrame) -> DataFrame:
    """Replace directory coordinates with geocoder coordinates where these are now available.

    Text fields and ingestion timestamps are preserved. Returns the changed rows.
    """
    version, existing = table.version(), table.read()
    candidates = lookup_coordinates(
        existing.filter(~col("openstreetmap_flag")), gazetteer
    )
    geocoded = coalesce_coordinates(candidates).filter("openstreetmap_flag")
    changes = geocoded.withColumn("outcome", lit(UPDATED))
    return apply_changes(table, version, repartition_by_code(existing), changes)
