"""Date and time functions that do not depend on the session time zone.

Spark's casts and formatting use the session time zone, so these functions use epoch arithmetic.
"""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# The time zone of the daily schedule.
LOCAL_ZONE = "America/Sao_Paulo"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}\z"

Clock = Callable[[], datetime]


def system_clock() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def to_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC. Raise ValueError for a naive datetime, which is ambiguous."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(timezone.utc)


def ingestion_time_columns(now: datetime) -> dict[str, Column]:
    """Build the `ingestion_date` and `ingestion_hour` columns for rows inserted at `now`."""
    now = to_utc(now)
    return {
        "ingestion_date": lit(now.date().isoformat()).cast("date"),
        "ingestion_hour": lit(now.time().isoformat(timespec="microseconds")),
    }


def ingestion_timestamp() -> Column:
    """Return a row's ingestion timestamp. A malformed `ingestion_hour` defaults to midnight."""
    time_of_day = col("ingestion_hour")

    def parse_field(start: int, length: int = 2) -> Column:
        return substring(time_of_day, start, length).try_cast("long")

    seconds = parse_field(1) * SECONDS_PER_HOUR + parse_field(4) * 60 + parse_field(7)
    micros = when(
        time_of_day.rlike(_TIME_OF_DAY_PATTERN),
        seconds * MICROS_PER_SECOND + parse_field(10, 6),
    )
    midnight_micros = (
        unix_date("ingestion_date").cast("long") * SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return timestamp_micros(midnight_micros + micros.otherwise(0))


def utc_date(timestamp: Column) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the date of a timestamp in `zone`."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def floor_timestamp(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    fields = (
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    formatted = format_string(
        "%s %02d:%02d:%02d", utc_date(timestamp).cast("string"), *fields
    )
    return when(timestamp.isNotNull(), formatted)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
