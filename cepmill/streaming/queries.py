"""Run the streaming jobs by replaying dataset tables in micro-batches, including a restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cepmill.dataset import ORIGINS, DataSet, read_inserted_rows, as_of_clock
from cepmill.streaming.arrivals import StreamingJob, replay
from cepmill.streaming.deliveries import (
    enriched_table,
    hourly_quality_table,
    start_enrichment,
    start_hourly_quality,
)
from cepmill.streaming.refresh import start_list_refresh, start_table_refresh
from cepmill.streaming.responses import (
    error_burst_table,
    lookup_state_table,
    filter_outages,
    start_error_bursts,
    start_lookup_state,
)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both dimension tables from the deliveries stream and return the inserted rows."""
    dataset = DataSet(spark, data_dir)
    dimension = dataset.copy_of_dimension()
    job = partial(
        start_table_refresh,
        column="postal_code",
        origin=ORIGINS["deliveries"],
        lookups=dataset.lookups(),
        dimension=dimension,
        clock=as_of_clock,
    )
    _replay(dataset, job, "deliveries", "delivery_id", "postal_code")
    return read_inserted_rows(dimension)


def stream_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream of code list requests and return the inserted rows."""
    dataset = DataSet(spark, data_dir)
    lookups = dataset.lookups()
    dimension = dataset.copy_of_dimension()
    job = partial(
        start_list_refresh, lookups=lookups, dimension=dimension, clock=as_of_clock
    )
    _replay(dataset, job, "lookup_requests", "*")
    return read_inserted_rows(dimension)


def stream_enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the deliveries stream with addresses and return the output table."""
    dataset = DataSet(spark, data_dir)
    table = enriched_table(spark, dataset.output("enriched"))
    addresses = dataset["addresses"]
    invalid_codes = dataset["invalid_codes"]
    job = partial(
        start_enrichment, addresses=addresses, invalid=invalid_codes, table=table
    )
    _replay(dataset, job, "deliveries", "delivery_id", "postal_code", "loaded_at")
    return table.read().drop("loaded_date")


def stream_hourly_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postal code quality by hour and channel and return the final counts."""
    dataset = DataSet(spark, data_dir)
    table = hourly_quality_table(spark, dataset.output("hourly_quality"))
    addresses = dataset["addresses"]
    invalid_codes = dataset["invalid_codes"]
    job = partial(
        start_hourly_quality, addresses=addresses, invalid=invalid_codes, table=table
    )
    _replay(
        dataset,
        job,
        "deliveries",
        "delivery_id",
        "postal_code",
        "channel",
        "created_at",
    )
    return table.read()


def stream_lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each code's lookup state from the response stream and return the final states."""
    dataset = DataSet(spark, data_dir)
    table = lookup_state_table(spark, dataset.output("lookup_state"))
    _replay(
        dataset, partial(start_lookup_state, table=table), "directory_responses", "*"
    )
    return table.read()


def stream_provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error bursts in the response stream and return those that qualify as outages."""
    dataset = DataSet(spark, data_dir)
    table = error_burst_table(spark, dataset.output("error_bursts"))
    _replay(
        dataset, partial(start_error_bursts, table=table), "directory_responses", "*"
    )
    return filter_outages(table.read())


def _replay(dataset: DataSet, job: StreamingJob, table: str, *columns: str) -> None:
    source_df = dataset[table].select(*columns)
    replay(source_df.sparkSession, dataset.path_of(table), source_df.schema, job)
