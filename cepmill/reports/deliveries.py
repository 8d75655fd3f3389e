"""Delivery reports: missing or invalid code rates, address ingestion lag and volume by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
)

from cepmill.functions.instants import (
    SECONDS_PER_HOUR,
    ingestion_timestamp,
    seconds_between,
    utc_date,
)
from cepmill.operators.resolve import join_deliveries, get_unresolved_invalid_codes
from cepmill.reports.rollups import sum_rollups, roll_up
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable

_PLACE_LEVELS = ("state", "city", "district")


def find_spikes(
    deliveries: DataFrame,
    addresses: DataFrame,
    invalid: DataFrame,
    baseline_days: int = 14,
    factor: int = 2,
    min_bad_count: int = 10,
) -> DataFrame:
    """Compare each channel's daily rate of missing or invalid codes with its trailing baseline.

    A day is a `spike` if it has at least `min_bad_count` such deliveries and its rate exceeds
    `factor` times the baseline rate.
    """
    invalid_codes = get_unresolved_invalid_codes(addresses, invalid).withColumn(
        "rejected", lit(True)
    )
    dated_deliveries = deliveries.filter(isnotnull("created_at")).withColumn(
        "created_date", utc_date(col("created_at"))
    )
    daily_counts = (
        join_deliveries(
            dated_deliveries,
            ["channel", "created_date"],
            LookupTable(invalid_codes, "zipcode"),
        )
        .groupBy("channel", "created_date")
        .agg(
            count("*").alias("delivery_count"),
            count_if(isnull("zipcode") | col("rejected")).alias("bad_count"),
        )
    )
    baseline_window = (
        Window.partitionBy("channel")
        .orderBy(unix_date("created_date"))
        .rangeBetween(-baseline_days, -1)
    )
    bad = col("bad_count")
    total = col("delivery_count")
    baseline_bad = F.sum(bad).over(baseline_window)
    baseline_total = F.sum(total).over(baseline_window)
    # Cross-multiply as decimals to avoid precision loss and overflow.
    decimal_type = "decimal(19,0)"
    above_baseline = (
        bad.cast(decimal_type) * baseline_total
        > baseline_bad.cast(decimal_type) * total * factor
    )
    return daily_counts.select(
        "*",
        (bad / total).alias("bad_rate"),
        (baseline_bad / baseline_total).alias("baseline_rate"),
        coalesce((bad >= min_bad_count) & above_baseline, lit(False)).alias("spike"),
    )


def measure_lag(deliveries: DataFrame, addresses: DataFrame) -> DataFrame:
    """Report, per load date, how many deliveries already had an address and the lag for others."""
    ingestion_times = addresses.select(
        "zipcode", ingestion_timestamp().alias("stored_at")
    )
    lag_hours = seconds_between(col("loaded_at"), col("stored_at")) / SECONDS_PER_HOUR
    wait_hours = when(lag_hours > 0, lag_hours)
    return (
        join_deliveries(
            deliveries, ["loaded_at"], LookupTable(ingestion_times, "zipcode")
        )
        .filter(isnotnull("zipcode"))
        .groupBy(utc_date(col("loaded_at")).alias("loaded_date"))
        .agg(
            count_if(lag_hours <= 0).alias("known_on_arrival"),
            count(wait_hours).alias("waited"),
            count_if(isnull("stored_at")).alias("unresolved"),
            avg(wait_hours).alias("mean_wait_hours"),
            F.max(wait_hours).alias("max_wait_hours"),
        )
    )


def count_by_place(deliveries: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count resolved deliveries, distinct codes and accounts by district, city, state and overall.

    Codes and accounts are rolled up separately, each from its own pre-aggregated table. A single
    rollup with both distinct counts would shuffle every delivery twelve times.
    """
    places = LookupTable(addresses.select("zipcode", *_PLACE_LEVELS), "zipcode")
    resolved = join_deliveries(deliveries, ["account_id"], places, "left_semi")
    usage = materialize(resolved.groupBy("zipcode", "account_id").count())

    code_counts = usage.groupBy("zipcode").agg(F.sum("count").alias("count"))
    code_rollup = roll_up(
        places.attach_to(code_counts, "inner"),
        _PLACE_LEVELS,
        delivery_count=F.sum("count"),
        distinct_codes=count("*"),
    )
    accounts = (
        places.attach_to(usage, "inner").select(*_PLACE_LEVELS, "account_id").distinct()
    )
    account_rollup = roll_up(
        accounts, _PLACE_LEVELS, distinct_accounts=count_distinct("account_id")
    )
    count_columns = ["delivery_count", "distinct_codes", "distinct_accounts"]
    return sum_rollups([code_rollup, account_rollup], _PLACE_LEVELS, count_columns)
