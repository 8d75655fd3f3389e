"""Streaming aggregations over postal directory responses, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    some,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cepmill.functions.instants import floor_timestamp, seconds_between
from cepmill.operators.responses import (
    ERROR,
    HTTP_THROTTLED,
    RESPONSE_ORDER,
    parse_responses,
)
from cepmill.scratch import materialize
from cepmill.skew.ordering import OrderedGroups
from cepmill.sources.tables import UpsertTable
from cepmill.streaming.trigger import Trigger


def lookup_state_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for `start_lookup_state`."""
    schema = (
        "zipcode string, status string, returned_code string, answered_at timestamp, "
        "attempts bigint, errors bigint"
    )
    return UpsertTable(spark, path, schema, ["zipcode"])


def start_lookup_state(
    responses: DataFrame, trigger: Trigger, table: UpsertTable
) -> StreamingQuery:
    """Upsert each requested code's latest non-error response, attempt count and error count.

    The state is a max and two counts, so it is independent of arrival order and batch boundaries.
    A code with only error responses has the status "pending".
    """
    is_error = col("status") == ERROR
    valid_response = when(~is_error, struct(*RESPONSE_ORDER, "status", "returned_code"))
    states = (
        parse_responses(responses, fields=())
        .groupBy("zipcode")
        .agg(
            F.max(valid_response).alias("latest"),
            count("*").alias("attempts"),
            count_if(is_error).alias("errors"),
        )
        .select("zipcode", "latest.*", "attempts", "errors")
        .withColumnRenamed("fetched_at", "answered_at")
        .fillna({"status": "pending"})
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful micro-batch must be evaluated exactly once, even if it is a replay.
        table.upsert(materialize(batch_df), batch_id)

    return trigger.start(states, upsert_batch, "update")


def error_burst_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for `start_error_bursts`."""
    schema = "run_id bigint, started_at timestamp, ended_at timestamp, errors bigint, throttled bigint"
    return UpsertTable(spark, path, schema, ["run_id", "started_at"])


def start_error_bursts(
    responses: DataFrame, trigger: Trigger, table: UpsertTable, gap_seconds: int = 10
) -> StreamingQuery:
    """Sessionize each run's failed calls into bursts with gaps of at most `gap_seconds`.

    Short bursts are stored too, since a late-arriving error may extend or merge them; see
    `filter_outages`. A burst merged into an earlier one remains as a tombstone with 0 errors.
    """
    errors = (
        parse_responses(responses, fields=())
        .filter(col("status") == ERROR)
        .select(
            "run_id",
            col("fetched_at").alias("started_at"),
            col("fetched_at").alias("ended_at"),
            lit(1).alias("errors"),
            col("http_status")
            .eqNullSafe(HTTP_THROTTLED)
            .cast("int")
            .alias("throttled"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate: errors in the same `gap_seconds` tumbling window always share a burst.
        window_start = floor_timestamp(col("started_at"), gap_seconds)
        new_spans = _merge_spans(
            batch_df.withColumns({"part": window_start, "changed": lit(True)})
        )
        spans = table.with_stored(new_spans, ["run_id"]).filter(col("errors") > 0)
        table.upsert(_compute_changed_bursts(spans, gap_seconds), batch_id)

    return trigger.start(errors, upsert_batch)


def filter_outages(bursts: DataFrame, min_errors: int = 3) -> DataFrame:
    """Return the bursts that qualify as outages by having at least `min_errors` errors."""
    return bursts.filter(col("errors") >= min_errors)


def _compute_changed_bursts(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize new and stored spans, returning changed bursts and tombstones for merged ones."""
    gap = seconds_between(col("reached_before"), col("started_at"))
    is_within_gap = coalesce(gap <= gap_seconds, lit(False))
    sessionized = (
        OrderedGroups.of(spans, ["run_id"], ["started_at", "changed"])
        .with_running_max("reached", col("ended_at"))
        .with_previous("reached_before", col("reached"))
        .with_running_sum("part", (~is_within_gap).cast("int"))
        .rows
    )
    bursts = _merge_spans(sessionized).filter("changed")
    tombstones = sessionized.filter(is_within_gap & isnull("changed")).select(
        *bursts.columns
    )
    return bursts.unionByName(
        tombstones.withColumns({"errors": lit(0), "throttled": lit(0)})
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    merged = spans.groupBy("run_id", "part").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("errors").alias("errors"),
        F.sum("throttled").alias("throttled"),
        some("changed").alias("changed"),
    )
    return merged.drop("part")
