"""Access to a dataset: a folder with one Parquet table per entry in `schemas.TABLE_SCHEMAS`.

Named queries treat the dataset as read-only. Jobs that write use a copy in the session's shared
scratch folder.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cepmill import schemas
from cepmill.dimension import Dimension, union_with_target
from cepmill.operators.codes import select_raw_codes
from cepmill.operators.enrich import Lookups
from cepmill.scratch import new_scratch_path
from cepmill.sources.filesystem import HadoopFolder
from cepmill.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# The dataset's fixed as-of time, which keeps ingestion timestamps deterministic across runs.
AS_OF = datetime(2024, 1, 2, 1, 30, 0, 120_000, timezone.utc)

# The main postal code column and fully qualified name of each source table.
CODE_COLUMNS = {
    "accounts": "cep",
    "deliveries": "postal_code",
    "pickup_points": "cep_number",
}
ORIGINS = {
    "accounts": "demo.crm.accounts",
    "deliveries": "demo.logistics.deliveries",
    "pickup_points": "demo.logistics.pickup_points",
}


def as_of_clock() -> datetime:
    """Return `AS_OF`, for use as a fixed clock."""
    return AS_OF


class DataSet:
    """The tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.path_of(name)
        )

    def __contains__(self, name: str) -> bool:
        return HadoopFolder(self._spark, self.path_of(name)).exists()

    def lookups(self) -> Lookups:
        """Return the postal directory and gazetteer lookup tables."""
        return Lookups(self["postal_directory"], self["gazetteer"])

    def raw_codes(self) -> dict[str, DataFrame]:
        """Select the main code column of each source table as `raw_code`."""
        return {
            name: select_raw_codes(self[name], column)
            for name, column in CODE_COLUMNS.items()
        }

    def source_tables(self) -> dict[str, DataFrame]:
        """Read the source tables that exist, inferring their schemas from the files."""
        existing_names = [name for name in CODE_COLUMNS if name in self]
        return {
            name: self._spark.read.parquet(self.path_of(name))
            for name in existing_names
        }

    def output(self, label: str) -> str:
        """Return a new scratch path for query output."""
        path = new_scratch_path(self._spark, label)
        log.info("writing %s to %s", label, path)
        return path

    def copy_of(self, name: str) -> ParquetTable:
        """Create a writable clone of one table."""
        source_path = self.path_of(name)
        schema = schemas.TABLE_SCHEMAS[name]
        return ParquetTable.clone(self._spark, source_path, self.output(name), schema)

    def copy_of_dimension(self, path: str | None = None) -> Dimension:
        """Create writable clones of the address table and the invalid-code table."""
        source_paths = self.path_of("addresses"), self.path_of("invalid_codes")
        return Dimension.clone(
            self._spark, *source_paths, path or self.output("dimension")
        )

    def path_of(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._path}/{name}.parquet"


def read_inserted_rows(dimension: Dimension) -> DataFrame:
    """Read the rows inserted into a cloned dimension back from its files."""
    return union_with_target(
        dimension.addresses.read_appended(), dimension.invalid.read_appended()
    )
