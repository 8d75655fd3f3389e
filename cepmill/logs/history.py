"""Address change history per postal code (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, struct, when

from cepmill.functions.text import null_if_token
from cepmill.operators.responses import FOUND, RESPONSE_ORDER, parse_responses
from cepmill.skew.ordering import OrderedGroups
from cepmill.sources.tables import ParquetTable

HISTORY_SCHEMA = (
    "zipcode string, version_no int, street string, district string, city string, "
    "valid_from timestamp, valid_to timestamp, responses bigint"
)

_TRACKED_COLUMNS = ("street", "district", "city")


def build_address_history(responses: DataFrame) -> DataFrame:
    """Return one row per period in which the directory returned the same address for a code."""
    address = struct(
        *(null_if_token(col(name)).alias(name) for name in _TRACKED_COLUMNS)
    )
    hits = (
        parse_responses(responses, _TRACKED_COLUMNS)
        .filter(col("status") == FOUND)
        .select(
            col("returned_code").alias("zipcode"),
            *RESPONSE_ORDER,
            address.alias("address")
        )
    )
    has_changed = ~col("address").eqNullSafe(col("previous"))
    versioned = (
        OrderedGroups.of(hits, ["zipcode"], RESPONSE_ORDER)
        .with_previous("previous", col("address"))
        .with_running_sum("own_version", has_changed.cast("int"))
    )
    # A response that opens a version also closes the previous one, so explode it into both groups.
    version = col("own_version")
    versions = when(has_changed & (version > 1), array(version, version - 1)).otherwise(
        array(version)
    )
    is_own_version = col("version_no") == version
    return (
        versioned.rows.withColumn("version_no", explode(versions.cast("array<int>")))
        .groupBy("zipcode", "version_no")
        .agg(
            F.min(when(is_own_version, col("address"))).alias("address"),
            F.min("fetched_at").alias("valid_from"),
            F.min(when(~is_own_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_own_version).alias("responses"),
        )
        .select(
            "zipcode", "version_no", "address.*", "valid_from", "valid_to", "responses"
        )
    )


def write_history(responses: DataFrame, path: str) -> ParquetTable:
    """Rebuild the history table at `path` from the full response log."""
    table = ParquetTable(responses.sparkSession, path, HISTORY_SCHEMA)
    table.replace(build_address_history(responses))
    return table
