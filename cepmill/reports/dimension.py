"""Reports on the addresses and invalid codes tables: growth, integrity, completeness, sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    rank,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from cepmill.functions.codes import is_well_formed
from cepmill.functions.coordinates import has_valid_coordinates
from cepmill.functions.instants import LOCAL_ZONE, ingestion_timestamp, local_date
from cepmill.functions.text import is_non_empty
from cepmill.operators.enrich import clean_record, deduplicate_directory
from cepmill.reports.rollups import roll_up
from cepmill.schemas import ADDRESS_TEXT_FIELDS
from cepmill.skew.ranking import top_per_key


def daily_growth(
    addresses: DataFrame, invalid: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count rows added per day in `zone`, with running totals. Gaps are filled with zero counts."""
    day = local_date(ingestion_timestamp(), zone).alias("day")
    geocoded = col("openstreetmap_flag")
    inserts = addresses.select(
        day, geocoded, lit(True).alias("is_address")
    ).unionByName(
        invalid.select(day, lit(False).alias("is_address")), allowMissingColumns=True
    )
    daily_counts = inserts.groupBy("day").agg(
        count_if("is_address").alias("addresses"),
        count_if(geocoded).alias("geocoded"),
        count_if(~col("is_address")).alias("invalid"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    day_window = Window.orderBy("day")
    fill_until = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    totals = {
        f"total_{name}": F.sum(name).over(day_window)
        for name in ("addresses", "invalid")
    }
    new_counts = [
        when(col("local_date") == col("day"), col(name))
        .otherwise(0)
        .alias(f"new_{name}")
        for name in ("addresses", "geocoded", "invalid")
    ]
    return (
        daily_counts.withColumns({"until": fill_until, **totals})
        .withColumn("local_date", explode(sequence("day", "until")))
        .select("local_date", *new_counts, *totals)
    )


def invalid_codes_per_month(invalid: DataFrame) -> DataFrame:
    """Count entries per source table and month, with running total, monthly share and rank."""
    monthly = invalid.groupBy(
        "table_origin", trunc("ingestion_date", "month").alias("month_start")
    ).agg(
        count("*").alias("entries"), count_distinct("zipcode").alias("distinct_codes")
    )
    # The windows stay small: their input is already aggregated to one row per table and month.
    running_window = Window.partitionBy("table_origin").orderBy("month_start")
    month_window = Window.partitionBy("month_start")
    return monthly.select(
        "*",
        F.sum("entries").over(running_window).alias("running_entries"),
        (col("entries") / F.sum("entries").over(month_window)).alias("month_share"),
        rank().over(month_window.orderBy(desc("entries"))).alias("month_rank"),
    )


def find_violations(addresses: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return one row per violated integrity rule and code, with its `offending_rows` count."""
    no_latitude = isnull("latitude")
    no_longitude = isnull("longitude")
    address_rules = {
        "no_place": ~is_non_empty(col("city")) | ~is_non_empty(col("state")),
        "no_coordinates": no_latitude & no_longitude,
        "half_coordinates": no_latitude != no_longitude,
        "outside_country": ~no_latitude & ~no_longitude & ~has_valid_coordinates(),
    }
    flags = {"stored": lit(True), **address_rules}
    flagged = addresses.select("zipcode", *_alias_columns(flags)).unionByName(
        invalid.select("zipcode", lit(True).alias("rejected")), allowMissingColumns=True
    )
    counts = {name: count_if(name) for name in ("rejected", *flags)}
    counts_by_code = flagged.groupBy("zipcode").agg(*_alias_columns(counts))

    code = col("zipcode")
    stored_count = col("stored")
    rejected_count = col("rejected")
    key_violations = {
        "null_key": when(code.isNull(), rejected_count),
        "repeated_key": when(code.isNotNull() & (rejected_count > 1), rejected_count),
        "in_both_tables": when(code.isNotNull() & (stored_count > 0), rejected_count),
        "malformed_key": when(~is_well_formed(code), stored_count + rejected_count),
    }
    return (
        counts_by_code.withColumns(key_violations)
        .unpivot(
            "zipcode", [*key_violations, *address_rules], "rule_name", "offending_rows"
        )
        .filter(col("offending_rows") > 0)
        .select("rule_name", "zipcode", "offending_rows")
    )


def find_stale_fields(addresses: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each stored text `field` that differs from the current directory, with both values."""

    def select_text_array(df: DataFrame, name: str) -> DataFrame:
        return df.select("zipcode", array(*ADDRESS_TEXT_FIELDS).alias(name))

    current = select_text_array(
        clean_record(deduplicate_directory(directory)), "current_value"
    )
    return (
        select_text_array(addresses, "stored_value")
        .join(current, "zipcode")
        .withColumn("field", lit(list(ADDRESS_TEXT_FIELDS)))
        .select("zipcode", inline(arrays_zip("field", "stored_value", "current_value")))
        .filter(~col("stored_value").eqNullSafe(col("current_value")))
    )


def measure_completeness(addresses: DataFrame) -> DataFrame:
    """Roll up street, district, coordinate and geocoder coverage by state and city."""
    counts = roll_up(
        addresses,
        ["state", "city"],
        address_count=count("*"),
        with_street=count_if(is_non_empty(col("street"))),
        with_district=count_if(is_non_empty(col("district"))),
        with_coordinates=count_if(isnotnull("latitude") & isnotnull("longitude")),
        geocoded=count_if("openstreetmap_flag"),
    )
    return counts.withColumn("geocoded_share", try_divide("geocoded", "address_count"))


def stratified_sample(addresses: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` addresses per state and coordinate source, with sampling weights.

    Codes with the smallest seeded hashes are selected, so the sample is independent of row order.
    """
    df = addresses.select(
        "zipcode", struct("state", "openstreetmap_flag").alias("stratum")
    )
    sample_hash = xxhash64(lit(seed).cast("long"), "zipcode")
    sampled = top_per_key(df, ["stratum"], [sample_hash, "zipcode"], size)
    stratum_size = col("count")
    return sampled.join(df.groupBy("stratum").count(), "stratum").select(
        "zipcode",
        "stratum.*",
        stratum_size.alias("stratum_size"),
        (stratum_size / least(stratum_size, lit(size))).alias("weight"),
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
