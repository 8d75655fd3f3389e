"""Streaming delivery enrichment and monitoring, using a dimension snapshot taken at startup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from cepmill.functions.instants import SECONDS_PER_HOUR, floor_timestamp, utc_date
from cepmill.operators.codes import with_clean_code
from cepmill.operators.resolve import STATUSES, CodeResolver
from cepmill.scratch import materialize_with_metrics
from cepmill.sources.tables import ParquetTable, UpsertTable
from cepmill.streaming.trigger import Trigger

_ENRICHMENT_COLUMNS = ("city", "state", "latitude", "longitude")


def enriched_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table of `start_enrichment`, partitioned by load date."""
    schema = (
        "delivery_id bigint, zipcode string, status string, city string, state string, "
        "latitude decimal(38,9), longitude decimal(38,9), loaded_date date"
    )
    return ParquetTable(spark, path, schema, partition_by="loaded_date")


def start_enrichment(
    deliveries: DataFrame,
    trigger: Trigger,
    addresses: DataFrame,
    invalid: DataFrame,
    table: ParquetTable,
) -> StreamingQuery:
    """Append each delivery once, with its status and address, however late its duplicates arrive.

    Rows are deduplicated against the output table, which avoids unbounded streaming state. A
    duplicate has the same `loaded_at` as the original, so only the batch's date partitions are read.
    """
    resolver = CodeResolver(addresses, invalid, _ENRICHMENT_COLUMNS)

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df, metrics = materialize_with_metrics(
            batch_df, days=collect_set("loaded_date")
        )
        version = table.version()
        existing_df = table.read(partitions=metrics["days"])
        new_df = incoming_df.dropDuplicates(["delivery_id"]).join(
            existing_df, "delivery_id", "left_anti"
        )
        table.append(resolver.resolve(new_df).hint("rebalance", "loaded_date"), version)

    loaded_date = utc_date(col("loaded_at")).alias("loaded_date")
    cleaned_df = with_clean_code(deliveries, "postal_code").select(
        "delivery_id", "zipcode", loaded_date
    )
    return trigger.start(cleaned_df, append_batch)


def hourly_quality_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that `start_hourly_quality` upserts into."""
    count_fields = ", ".join(f"{name} bigint" for name in ("source_rows", *STATUSES))
    schema = f"hour_start timestamp, channel string, {count_fields}"
    return UpsertTable(spark, path, schema, ["hour_start", "channel"])


def start_hourly_quality(
    deliveries: DataFrame,
    trigger: Trigger,
    addresses: DataFrame,
    invalid: DataFrame,
    table: UpsertTable,
) -> StreamingQuery:
    """Count rows by postal code status, per creation hour and channel.

    Each batch's counts are added to the stored hourly totals, however late the data arrives.
    """
    resolver = CodeResolver(addresses, invalid)
    hour_start = floor_timestamp(col("created_at"), SECONDS_PER_HOUR).alias(
        "hour_start"
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            resolver.resolve(batch_df)
            .groupBy(*table.keys)
            .agg(
                count("*").alias("source_rows"),
                *(
                    count_if(col("status") == status).alias(status)
                    for status in STATUSES
                ),
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("source_rows", *STATUSES)]
        totals = (
            table.with_stored(counts, table.keys).groupBy(*table.keys).agg(*sum_exprs)
        )
        table.upsert(totals, batch_id)

    cleaned_df = with_clean_code(
        deliveries.filter(isnotnull("created_at")), "postal_code"
    )
    return trigger.start(
        cleaned_df.select(hour_start, "channel", "zipcode"), upsert_counts
    )
