"""Refresh and routing queries that run against a dataset and copies of its dimension."""

import contextlib
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnull

from cepmill.dataset import (
    AS_OF,
    CODE_COLUMNS,
    ORIGINS,
    DataSet,
    read_inserted_rows,
    as_of_clock,
)
from cepmill.dimension import Dimension, union_with_target
from cepmill.operators.batches import BATCH_SIZE
from cepmill.operators.codes import DAILY_QUOTA, find_pending
from cepmill.plans.answers import refresh_responses
from cepmill.plans.many_sources import (
    refresh_requested_tables,
    refresh_requests,
    refresh_schedule,
)
from cepmill.plans.refresh import (
    dispatch_batches,
    refresh_lists,
    refresh_table,
    refresh_table_in_batches,
    with_origin,
)
from cepmill.plans.routing import write_enriched_deliveries, write_routed_requests
from cepmill.schemas import ADDRESS_FIELDS
from cepmill.sources.tables import Table


def refresh_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all new codes from deliveries and return every row of both dimension tables."""
    dataset = DataSet(spark, data_dir)
    dimension = dataset.copy_of_dimension()
    refresh_table(
        *_get_source(dataset, "deliveries"), dataset.lookups(), dimension, as_of_clock
    )
    return union_with_target(dimension.addresses.read(), dimension.invalid.read())


def refresh_capped_run(
    spark: SparkSession, data_dir: str, cap: int = DAILY_QUOTA
) -> DataFrame:
    """Look up the lowest pending codes, up to the daily quota, and return the inserted rows."""
    dataset = DataSet(spark, data_dir)
    dimension = dataset.copy_of_dimension()
    refresh_table(
        *_get_source(dataset, "deliveries"),
        dataset.lookups(),
        dimension,
        as_of_clock,
        cap
    )
    return read_inserted_rows(dimension)


def refresh_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of both dimension tables from accounts and return their rows."""
    dataset = DataSet(spark, data_dir)
    dimension = Dimension.in_folder(spark, dataset.output("dimension"))
    refresh_table(
        *_get_source(dataset, "accounts"), dataset.lookups(), dimension, as_of_clock
    )
    return read_inserted_rows(dimension)


def refresh_in_full_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh using only full batches and return the inserted rows with their `batch_id`."""
    dataset = DataSet(spark, data_dir)
    dimension = dataset.copy_of_dimension()
    result = refresh_table_in_batches(
        *_get_source(dataset, "deliveries"),
        dataset.lookups(),
        dimension,
        dataset.output("outbox"),
        as_of_clock
    )
    code_batches = result.batches.select(explode("codes").alias("zipcode"), "batch_id")
    inserted = read_inserted_rows(dimension)
    return inserted.join(code_batches, "zipcode").select(*inserted.columns, "batch_id")


def refresh_from_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all logged list requests and return the inserted rows."""
    dataset = DataSet(spark, data_dir)
    dimension = dataset.copy_of_dimension()
    refresh_lists(dataset["lookup_requests"], dataset.lookups(), dimension, as_of_clock)
    return read_inserted_rows(dimension)


def refresh_scheduled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily schedule as one job and return the inserted rows."""
    dataset = DataSet(spark, data_dir)
    dimension = dataset.copy_of_dimension()
    specs = dataset["source_specs"]
    tables = dataset.source_tables()
    refresh_schedule(specs, tables, dataset.lookups(), dimension, as_of_clock)
    return read_inserted_rows(dimension)


def refresh_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables from the raw directory response log and return the inserted rows."""
    dataset = DataSet(spark, data_dir)
    dimension = dataset.copy_of_dimension()
    responses = dataset["directory_responses"]
    failed_path = dataset.output("failed_codes")
    refresh_responses(
        responses, dataset["gazetteer"], dimension, failed_path, as_of_clock
    )
    return read_inserted_rows(dimension)


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the two writes of a refresh, then rerun it twice.

    The first rerun, an hour later, recovers using only persisted state. The second is a no-op.
    Returns the rows inserted across all attempts.
    """
    dataset = DataSet(spark, data_dir)
    path = dataset.output("dimension")
    inputs = (*_get_source(dataset, "deliveries"), dataset.lookups())

    dimension = dataset.copy_of_dimension(path)
    with contextlib.suppress(_SimulatedOutageError):
        failing_dimension = replace(
            dimension, invalid=_UnwritableTable(dimension.invalid)
        )
        refresh_table(*inputs, failing_dimension, as_of_clock)

    def restart(hours_later: int) -> None:
        now = AS_OF.replace(microsecond=0) + timedelta(hours=hours_later)
        refresh_table(*inputs, Dimension.in_folder(spark, path), lambda: now)

    restart(hours_later=1)
    restart(hours_later=2)
    return read_inserted_rows(dimension)


def run_table_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all logged table requests and return per-source insert counts."""
    dataset = DataSet(spark, data_dir)
    requests = dataset["lookup_requests"]
    tables = dataset.source_tables()
    dimension = dataset.copy_of_dimension()
    result = refresh_requested_tables(
        requests, tables, dataset.lookups(), dimension, as_of_clock
    )
    accepted = isnull("refusal").alias("accepted")
    count_columns = ("distinct_codes", "new_addresses", "new_invalid")
    return result.sources.select(
        "table_origin", "code_column", "requests", accepted, *count_columns
    )


def refresh_from_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all logged table and list requests in arrival order and return the inserted rows."""
    dataset = DataSet(spark, data_dir)
    requests = dataset["lookup_requests"]
    tables = dataset.source_tables()
    dimension = dataset.copy_of_dimension()
    refresh_requests(requests, tables, dataset.lookups(), dimension, as_of_clock)
    return read_inserted_rows(dimension)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw requests as table, list or rejected requests."""
    dataset = DataSet(spark, data_dir)
    routed = write_routed_requests(
        dataset["lookup_requests"], dataset.output("requests")
    )
    return routed.select(
        "request_id", "route", "table_origin", "code_column", "total_codes"
    )


def dispatch_pending_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write the pending codes from deliveries and accounts as JSON list requests."""
    dataset = DataSet(spark, data_dir)

    def get_pending_codes(table_name: str) -> DataFrame:
        source, column, origin = _get_source(dataset, table_name)
        codes = find_pending(
            source, column, dataset["addresses"], dataset["invalid_codes"]
        )
        return with_origin(codes, origin)

    all_pending = get_pending_codes("deliveries").unionByName(
        get_pending_codes("accounts")
    )
    return dispatch_batches(all_pending, dataset.output("outbox"), batch_size)


def enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deliveries with their stored address and quarantine the unmatched ones."""
    dataset = DataSet(spark, data_dir)
    written = write_enriched_deliveries(
        dataset["deliveries"],
        dataset["addresses"],
        dataset["invalid_codes"],
        dataset.output("deliveries"),
    )
    return written.select("delivery_id", "zipcode", "status", *ADDRESS_FIELDS)


def _get_source(dataset: DataSet, table_name: str) -> tuple[DataFrame, str, str]:
    return dataset[table_name], CODE_COLUMNS[table_name], ORIGINS[table_name]


class _SimulatedOutageError(OSError):
    """Injected write failure used to exercise recovery."""


@dataclass(frozen=True)
class _UnwritableTable:
    """Table wrapper that delegates reads and fails every write."""

    table: Table

    def exists(self) -> bool:
        return self.table.exists()

    def version(self) -> int | None:
        return self.table.version()

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, rows: DataFrame, read_version: int | None = None) -> int:
        raise _SimulatedOutageError("the table takes no writes")
