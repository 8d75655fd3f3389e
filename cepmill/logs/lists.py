"""Duration, quota usage and reconciliation reports for list requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from cepmill.functions.codes import has_zero_prefix, is_well_formed
from cepmill.functions.instants import seconds_between, format_utc
from cepmill.functions.text import NULL_TOKEN
from cepmill.operators.requests import (
    REQUEST_ORDER,
    get_list_requests,
    explode_listed_codes,
)
from cepmill.operators.resolve import INVALID, NO_CODE, PENDING, RESOLVED, CodeResolver
from cepmill.operators.responses import ERROR, get_latest_responses, parse_responses
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable


def summarize_list_requests(requests: DataFrame) -> DataFrame:
    """Return each list request's end time, code count, elapsed time and mean time per code."""
    elapsed = seconds_between(col("received_at"), col("finished_at"))
    return get_list_requests(requests).select(
        "request_id",
        "total_codes",
        format_utc(col("finished_at")).alias("end_time"),
        elapsed.alias("elapsed_seconds"),
        (elapsed / 60).alias("elapsed_minutes"),
        try_divide(elapsed, "total_codes").alias("mean_seconds"),
    )


def classify_listed_codes(
    requests: DataFrame, addresses: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Count listed `elements` per origin as `malformed`, `known`, `repeated` or `needed`.

    A new code counts as needed once, for the origin that listed it first. That origin is found
    with a per-code aggregation, which avoids a global sort.
    """
    raw_code = col("raw_code")
    code = when(is_well_formed(raw_code) & ~has_zero_prefix(raw_code), raw_code)
    code_counts = (
        explode_listed_codes(requests)
        .groupBy("table_origin", code.alias("zipcode"))
        .agg(count("*").alias("elements"), F.min(struct(*REQUEST_ORDER)).alias("first"))
    )
    code_counts = materialize(CodeResolver(addresses, invalid).resolve(code_counts))
    needed_lookups = (
        code_counts.filter(col("status") == PENDING)
        .groupBy("zipcode")
        .agg(
            min_by("table_origin", "first").alias("table_origin"),
            lit(True).alias("needed"),
        )
    )

    def count_elements(*statuses: str) -> Column:
        return F.sum(when(col("status").isin(*statuses), col("elements")).otherwise(0))

    return (
        code_counts.unionByName(needed_lookups, allowMissingColumns=True)
        .groupBy("table_origin")
        .agg(
            F.sum("elements").alias("elements"),
            count_elements(NO_CODE).alias("malformed"),
            count_elements(RESOLVED, INVALID).alias("known"),
            (count_elements(PENDING) - count("needed")).alias("repeated"),
            count("needed").alias("needed"),
        )
    )


def reconcile_list_requests(
    requests: DataFrame, responses: DataFrame, addresses: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Return the `requests` count, `returned_code` and `outcome` for each listed value.

    "stored", "stored_as_other" and "invalid" mean the value was processed successfully.
    "address_unwritten" and "invalid_unwritten" mean a response was received but not persisted.
    "failed" means every call failed, and "never_asked" means the request aborted before the lookup.
    """
    listed_codes = (
        get_list_requests(requests)
        .select(explode(array_distinct("codes")).alias("zipcode"))
        .filter(col("zipcode") != NULL_TOKEN)
        .groupBy("zipcode")
        .agg(count("*").alias("requests"))
    )
    latest_responses = get_latest_responses(
        parse_responses(responses, fields=())
    ).select("zipcode", "returned_code", (col("status") != ERROR).alias("is_answered"))
    codes_with_responses = materialize(
        listed_codes.join(latest_responses, "zipcode", "left")
    )
    stored_codes = addresses.select("zipcode", lit(True)).toDF(
        "returned_code", "is_stored"
    )
    codes_with_status = CodeResolver(addresses, invalid).resolve(codes_with_responses)
    outcome = (
        when(col("status") == RESOLVED, "stored")
        .when(col("is_stored"), "stored_as_other")
        .when(isnotnull("returned_code"), "address_unwritten")
        .when(col("status") == INVALID, "invalid")
        .when(col("is_answered"), "invalid_unwritten")
        .when(~col("is_answered"), "failed")
        .otherwise("never_asked")
    )
    return (
        LookupTable(stored_codes, "returned_code")
        .attach_to(codes_with_status)
        .select("zipcode", "requests", "returned_code", outcome.alias("outcome"))
    )
