"""Enrich codes by joining to the directory and gazetteer instead of making one call per code."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    min_by,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from cepmill.functions.coordinates import to_coordinate
from cepmill.functions.text import geocode_query, null_if_token
from cepmill.operators.responses import FOUND, NOT_FOUND
from cepmill.schemas import (
    ADDRESS_TEXT_FIELDS,
    COORDINATE_FIELDS,
    GAZETTEER_SCHEMA,
    POSTAL_DIRECTORY_SCHEMA,
    RECORD_FIELDS,
)
from cepmill.skew.joins import LookupTable

log = logging.getLogger(__name__)


class CodeLookup(Protocol):
    """Lookup backend for a refresh: `Lookups` for tables, or `Providers` for live services."""

    def look_up(self, codes: DataFrame) -> DataFrame:
        """Add the lookup `status` and, if found, the address for each distinct `zipcode`."""

    def reload(self) -> None:
        """Pick up newly added data. Streaming jobs call this before each micro-batch."""


@dataclass(frozen=True)
class Lookups:
    """Lookup tables: a full export of the postal directory and the stored geocoder results.

    An empty directory marks every code as invalid. This logs a warning, or raises if
    `refuse_empty` is set.
    """

    directory: DataFrame
    gazetteer: DataFrame
    refuse_empty: bool = False

    def __post_init__(self):
        """Validate both tables to fail fast, before the source is scanned."""
        for name, table, schema in (
            ("directory", self.directory, POSTAL_DIRECTORY_SCHEMA),
            ("gazetteer", self.gazetteer, GAZETTEER_SCHEMA),
        ):
            missing = set(StructType.fromDDL(schema).names) - set(table.columns)
            if missing:
                raise ValueError(f"the {name} lacks the columns {sorted(missing)}")
        if self.refuse_empty:
            self._check_not_empty()

    def look_up(self, codes: DataFrame) -> DataFrame:
        """Return the lookup result for each distinct code; see `enrich`."""
        self._check_not_empty()
        return enrich(codes, self)

    def reload(self) -> None:
        """Refresh both tables' file listings, which a DataFrame caches when it is created."""
        for table in (self.directory, self.gazetteer):
            table._jdf.queryExecution().analyzed().refresh()

    def _check_not_empty(self) -> None:
        if self.directory.isEmpty():
            message = "the directory is empty, and would mark every code as invalid"
            if self.refuse_empty:
                raise ValueError(message)
            log.warning(message)


def deduplicate_directory(directory: DataFrame) -> DataFrame:
    """Return one directory row per code. Rows sharing a code are assumed to be identical."""
    return directory.select("zipcode", *RECORD_FIELDS).dropDuplicates(["zipcode"])


def select_best_places(gazetteer: DataFrame) -> DataFrame:
    """Return the best match per `query_text`: `match_rank`, `hit_latitude` and `hit_longitude`."""
    coordinates = [
        min_by(name, "match_rank").alias(f"hit_{name}") for name in COORDINATE_FIELDS
    ]
    best_rank = F.min("match_rank").alias("match_rank")
    return gazetteer.groupBy("query_text").agg(best_rank, *coordinates)


def with_query_text(records: DataFrame) -> DataFrame:
    """Add each record's geocoder query as `query_text`."""
    query = geocode_query(col("zipcode"), col("street"), col("city"))
    return records.withColumn("query_text", query)


def lookup_directory(codes: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each distinct code's directory record and a `status` of "found" or "not_found"."""
    records = deduplicate_directory(directory).withColumn("status", lit(FOUND))
    return codes.join(records, "zipcode", "left").fillna({"status": NOT_FOUND})


def lookup_coordinates(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add `query_text` and left join the best gazetteer match for that exact text."""
    return with_query_text(records).join(
        select_best_places(gazetteer), "query_text", "left"
    )


def clean_record(records: DataFrame) -> DataFrame:
    """Normalize directory records: cast coordinates to decimal and convert null tokens to null."""
    text_columns = {name: null_if_token(col(name)) for name in ADDRESS_TEXT_FIELDS}
    coordinates = {name: to_coordinate(col(name)) for name in COORDINATE_FIELDS}
    return records.withColumns(text_columns | coordinates)


def coalesce_coordinates(records: DataFrame) -> DataFrame:
    """Overwrite both coordinates where `lookup_coordinates` found a match, and flag those rows.

    Latitude and longitude always come from the same source, even if one matched value is invalid.
    """
    has_match = isnotnull("match_rank")
    coordinates = {
        name: when(has_match, to_coordinate(col(f"hit_{name}"))).otherwise(col(name))
        for name in COORDINATE_FIELDS
    }
    return records.withColumns({**coordinates, "openstreetmap_flag": has_match}).drop(
        "match_rank", "hit_latitude", "hit_longitude"
    )


def to_addresses(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Convert directory records to address rows. Geocoder queries use the uncleaned text."""
    return coalesce_coordinates(clean_record(lookup_coordinates(records, gazetteer)))


def enrich(codes: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the lookup `status` and, if found, the address for each distinct code.

    Other columns of `codes` are preserved. When there are few codes, as in most runs, both lookup
    tables are filtered during the scan to avoid shuffling them in full.
    """
    requested = LookupTable(codes, "zipcode")
    if requested.is_small:
        lookups = _filter_lookups(lookups, requested.rows)
    records = lookup_directory(requested.rows, lookups.directory)
    geocoded = lookup_coordinates(records, lookups.gazetteer)
    rank_if_found = when(col("status") == FOUND, col("match_rank"))
    addresses = coalesce_coordinates(
        clean_record(geocoded.withColumn("match_rank", rank_if_found))
    )
    return addresses.drop("query_text")


def find_pending_geocoder_queries(lookups: Lookups, addresses: DataFrame) -> DataFrame:
    """Return the `query_text` of directory records in neither `addresses` nor the gazetteer."""
    queries = (
        with_query_text(lookups.directory).select("zipcode", "query_text").distinct()
    )
    known_queries = lookups.gazetteer.select("query_text").distinct()
    return (
        queries.join(addresses, "zipcode", "left_anti")
        .join(known_queries, "query_text", "left_anti")
        .select("zipcode", "query_text")
    )


def _filter_lookups(lookups: Lookups, codes: DataFrame) -> Lookups:
    """Filter both lookup tables to a small set of codes with a broadcast semi join.

    Query text starts with its code, so the first word serves as the join key for both tables.
    """
    keys = broadcast(codes.select(substring_index("zipcode", " ", 1).alias("_word")))

    def prune(table: DataFrame, column: str) -> DataFrame:
        return table.join(
            keys, substring_index(column, " ", 1) == col("_word"), "left_semi"
        )

    return Lookups(
        prune(lookups.directory, "zipcode"), prune(lookups.gazetteer, "query_text")
    )
