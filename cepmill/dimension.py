"""The address dimension: a table of addresses and a table of invalid codes, keyed by code."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cepmill import schemas
from cepmill.functions.instants import ingestion_time_columns
from cepmill.functions.text import null_if_token
from cepmill.operators.codes import exclude_known, find_pending
from cepmill.sources.tables import CatalogTable, ParquetTable, Table, insert_if_absent


@dataclass(frozen=True)
class Dimension:
    """The two target tables of a refresh. Codes found in either need no further lookup."""

    addresses: Table
    invalid: Table

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> Dimension:
        """Return a dimension backed by a folder, which need not exist yet."""
        return cls(
            ParquetTable(spark, f"{path}/addresses", schemas.ADDRESSES_SCHEMA),
            ParquetTable(spark, f"{path}/invalid_codes", schemas.INVALID_CODES_SCHEMA),
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, addresses: str, invalid: str) -> Dimension:
        """Return a dimension backed by two catalog tables, which need not exist yet."""
        return cls(
            CatalogTable(spark, addresses, schemas.ADDRESSES_SCHEMA),
            CatalogTable(spark, invalid, schemas.INVALID_CODES_SCHEMA),
        )

    @classmethod
    def clone(
        cls, spark: SparkSession, addresses: str, invalid: str, path: str
    ) -> Dimension:
        """Create a dimension at `path` by cloning two Parquet tables."""
        return cls(
            ParquetTable.clone(
                spark, addresses, f"{path}/addresses", schemas.ADDRESSES_SCHEMA
            ),
            ParquetTable.clone(
                spark, invalid, f"{path}/invalid_codes", schemas.INVALID_CODES_SCHEMA
            ),
        )

    def pending(
        self,
        source_df: DataFrame,
        column: str,
        cap: int | None = None,
        cap_first: bool = False,
    ) -> DataFrame:
        """Return the distinct source codes that are in neither table; see `find_pending`."""
        addresses = self.addresses.read()
        invalid = self.invalid.read()
        return find_pending(source_df, column, addresses, invalid, cap, cap_first)

    def unknown(self, codes: DataFrame) -> DataFrame:
        """Return the rows of `codes` whose `zipcode` is in neither table."""
        return exclude_known(codes, self.addresses.read(), self.invalid.read())


def insert_addresses(table: Table, addresses: DataFrame, now: datetime) -> int:
    """Insert new addresses with their ingestion time and return the inserted row count.

    `addresses` must have one row per code.
    """
    return _insert_with_ingestion_time(table, addresses, now, "zipcode")


def insert_invalid(table: Table, codes: DataFrame, now: datetime) -> int:
    """Insert new invalid codes with their origin and ingestion time, and return the count.

    `codes` must have one row per code.
    """
    return _insert_with_ingestion_time(table, codes, now, "zipcode", "table_origin")


def union_with_target(addresses: DataFrame, invalid: DataFrame) -> DataFrame:
    """Union both tables, adding a `target` column set to "address" or "invalid"."""
    combined_df = addresses.withColumn("target", lit("address")).unionByName(
        invalid.withColumn("target", lit("invalid")), allowMissingColumns=True
    )
    ingestion_columns = ("ingestion_date", "ingestion_hour")
    return combined_df.select(
        "target", "zipcode", *schemas.ADDRESS_FIELDS, "table_origin", *ingestion_columns
    )


def _insert_with_ingestion_time(
    table: Table, df: DataFrame, now: datetime, *text_columns: str
) -> int:
    cleaned_columns = {name: null_if_token(col(name)) for name in text_columns}
    timestamped_df = df.withColumns(cleaned_columns | ingestion_time_columns(now))
    return insert_if_absent(table, timestamped_df, keys_are_unique=True)
