"""Revalidation and deduplication of the invalid-code table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cepmill.dimension import insert_addresses
from cepmill.functions.instants import Clock, system_clock
from cepmill.operators.enrich import Lookups, enrich
from cepmill.operators.responses import FOUND
from cepmill.schemas import ADDRESS_FIELDS
from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.joins import LookupTable
from cepmill.sources.tables import ParquetTable, Table

ALREADY_STORED = "already_stored"
RESTORED = "restored"
STILL_INVALID = "still_invalid"


def revalidate(
    invalid: ParquetTable,
    addresses: Table,
    lookups: Lookups,
    clock: Clock = system_clock,
) -> DataFrame:
    """Move codes found in the directory or address table out of the invalid-code table.

    Returns each code's `outcome`, its `removed_rows` and, if restored, its new address. Addresses
    are inserted first, so a failure between the two writes leaves a code in both tables instead
    of losing it. The next run removes the stale invalid entry.
    """
    version = invalid.version()
    entries = invalid.read()
    code_counts = entries.filter(isnotnull("zipcode")).groupBy("zipcode").count()
    stored_codes = addresses.read().select("zipcode", lit(True).alias("_stored"))
    outcome = (
        when(col("_stored"), ALREADY_STORED)
        .when(col("status") == FOUND, RESTORED)
        .otherwise(STILL_INVALID)
    )
    revalidated = enrich(
        code_counts.join(stored_codes, "zipcode", "left"), lookups
    ).select(
        "zipcode",
        outcome.alias("outcome"),
        when(outcome == STILL_INVALID, 0).otherwise(col("count")).alias("removed_rows"),
        *(when(outcome == RESTORED, col(name)).alias(name) for name in ADDRESS_FIELDS),
    )
    is_restored = col("outcome") == RESTORED
    revalidated, metrics = materialize_with_metrics(
        revalidated, restored=count_if(is_restored)
    )

    if metrics["restored"]:
        insert_addresses(addresses, revalidated.filter(is_restored), clock())
    codes_to_remove = LookupTable(
        revalidated.filter(col("removed_rows") > 0).select("zipcode"), "zipcode"
    )
    if codes_to_remove.row_count:
        invalid.replace(codes_to_remove.attach_to(entries, "left_anti"), version)
    return revalidated


def deduplicate_invalid_codes(invalid: ParquetTable) -> DataFrame:
    """Rewrite the table, keeping the earliest row per code and dropping null keys.

    Returns the deduplicated rows with each code's original row count in `copies`.
    """
    sort_key = struct(
        "ingestion_date",
        "ingestion_hour",
        isnull("table_origin").alias("last"),
        "table_origin",
    )
    version = invalid.version()
    deduplicated = materialize(
        invalid.read()
        .filter(isnotnull("zipcode"))
        .groupBy("zipcode")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .select("zipcode", "first.*", "copies")
        .select("zipcode", "table_origin", "ingestion_date", "ingestion_hour", "copies")
    )
    invalid.replace(deduplicated, version)
    return deduplicated
