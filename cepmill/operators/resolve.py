"""Resolve the postal codes of source rows against the address dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from cepmill.functions.coordinates import has_valid_coordinates
from cepmill.operators.codes import count_rows_by_code, with_clean_code
from cepmill.schemas import COORDINATE_FIELDS
from cepmill.skew.joins import LookupTable

NO_CODE = "no_code"
RESOLVED = "resolved"
INVALID = "invalid"
PENDING = "pending"
STATUSES = (NO_CODE, RESOLVED, INVALID, PENDING)


class CodeResolver:
    """Resolve codes against a snapshot of the dimension, using a skew-aware join for hot keys."""

    def __init__(
        self, addresses: DataFrame, invalid: DataFrame, fields: Sequence[str] = ()
    ):
        resolved = addresses.select("zipcode", lit(RESOLVED).alias("status"), *fields)
        rejected = get_unresolved_invalid_codes(addresses, invalid).withColumn(
            "status", lit(INVALID)
        )
        known_codes = resolved.unionByName(rejected, allowMissingColumns=True)
        self._known = LookupTable(known_codes, "zipcode")

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add the `status` of each row's `zipcode` and, if resolved, the selected address fields."""
        return _fill_missing_status(self._known.attach_to(df))

    def resolve_deliveries(self, deliveries: DataFrame, *columns: str) -> DataFrame:
        """Clean and deduplicate deliveries as in `prepare_deliveries`, and resolve their codes."""
        return _fill_missing_status(join_deliveries(deliveries, columns, self._known))


def get_unresolved_invalid_codes(addresses: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return the distinct invalid codes, excluding any that have since been resolved."""
    codes = invalid.select("zipcode").filter(isnotnull("zipcode")).distinct()
    return codes.join(addresses, "zipcode", "left_anti")


def filter_addresses_in_bounds(addresses: DataFrame, *columns: str) -> DataFrame:
    """Filter addresses to the country's bounding box.

    Returns `zipcode`, `columns` and the coordinates cast to double.
    """
    coordinates = [col(name).cast("double") for name in COORDINATE_FIELDS]
    return addresses.filter(has_valid_coordinates()).select(
        "zipcode", *columns, *coordinates
    )


def prepare_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate deliveries, returning `delivery_id`, the cleaned `zipcode` and `columns`.

    Duplicates in the feed are always exact copies, so they can be dropped before the shuffle.
    """
    cleaned = with_clean_code(deliveries, "postal_code")
    return cleaned.select("delivery_id", "zipcode", *columns).distinct()


def join_deliveries(
    deliveries: DataFrame, columns: Sequence[str], table: LookupTable, how: str = "left"
) -> DataFrame:
    """Prepare deliveries as in `prepare_deliveries` and join them to `table` on `zipcode`.

    Uses one shuffle regardless of the table's size. If hot keys need splitting, their row counts
    are computed from the code column alone.
    """
    cleaned = with_clean_code(deliveries, "postal_code").select(
        "delivery_id", "zipcode", *columns
    )
    counts = count_rows_by_code(deliveries, "postal_code").withColumnRenamed(
        "source_rows", "count"
    )
    return table.attach_to(
        cleaned, how, counts, distinct=True, fact_count=deliveries.count()
    )


def _fill_missing_status(df: DataFrame) -> DataFrame:
    default_status = when(isnull("zipcode"), NO_CODE).otherwise(PENDING)
    return df.withColumn("status", coalesce("status", default_status))
