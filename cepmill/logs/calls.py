"""Failure and rate-limit analysis of directory calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, max_by, struct

from cepmill.functions.instants import seconds_between
from cepmill.operators.responses import (
    ERROR,
    FOUND,
    HTTP_THROTTLED,
    NOT_FOUND,
    RESPONSE_ORDER,
    parse_responses,
)
from cepmill.skew.ordering import OrderedGroups


def find_failed_lookups(
    responses: DataFrame, addresses: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Return codes with no stored address whose calls all failed, flagging those marked invalid."""
    failed_codes = (
        parse_responses(responses, fields=())
        .groupBy("zipcode")
        .agg(
            every(col("status") == ERROR).alias("all_failed"),
            F.count("*").alias("attempts"),
            F.min("fetched_at").alias("first_failed_at"),
            F.max("fetched_at").alias("last_failed_at"),
            max_by("http_status", struct(*RESPONSE_ORDER)).alias("last_http_status"),
        )
        .filter("all_failed")
        .drop("all_failed")
    )
    invalid_flags = (
        invalid.select("zipcode").distinct().withColumn("marked_invalid", lit(True))
    )
    return (
        failed_codes.join(addresses, "zipcode", "left_anti")
        .join(invalid_flags, "zipcode", "left")
        .fillna({"marked_invalid": False})
    )


def audit_runs(responses: DataFrame, min_interval_seconds: float = 1.0) -> DataFrame:
    """Return outcome counts, rate-limit violations and the longest error streak for each run."""
    status = col("status")
    parsed = parse_responses(responses, fields=())
    calls = parsed.select("run_id", *RESPONSE_ORDER, "http_status", "status")
    # Gaps and islands: errors with the same running count of non-error responses are consecutive.
    ordered = (
        OrderedGroups.of(calls, ["run_id"], RESPONSE_ORDER)
        .with_previous("previous_at", col("fetched_at"))
        .with_running_sum("answers_so_far", (status != ERROR).cast("int"))
    )
    interval = seconds_between(col("previous_at"), col("fetched_at"))
    counts = {
        "calls": F.count("*"),
        "found": count_if(status == FOUND),
        "not_found": count_if(status == NOT_FOUND),
        "errors": count_if(status == ERROR),
        "hasty_calls": count_if(interval < min_interval_seconds),
        "throttled": count_if(col("http_status") == HTTP_THROTTLED),
    }
    streak_stats = ordered.rows.groupBy("run_id", "answers_so_far").agg(
        F.min("fetched_at").alias("started_at"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return streak_stats.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        *(F.sum(name).alias(name) for name in counts),
        F.max("errors").alias("longest_error_streak"),
    )
