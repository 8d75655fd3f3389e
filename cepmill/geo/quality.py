"""Data quality checks, imputation and repair for stored coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    median,
    struct,
    substring,
    when,
)

from cepmill.functions.codes import is_well_formed
from cepmill.functions.coordinates import (
    distance_km,
    has_valid_coordinates,
    parse_number,
)
from cepmill.functions.evaluation import evaluate_once
from cepmill.functions.text import is_non_empty
from cepmill.operators.enrich import Lookups, deduplicate_directory, lookup_coordinates
from cepmill.operators.resolve import join_deliveries, filter_addresses_in_bounds
from cepmill.schemas import COORDINATE_FIELDS, DROP_POINT_FIELDS
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable
from cepmill.skew.medians import exact_medians
from cepmill.skew.ranking import first_per_key

_CITY_KEYS = ("state", "city")
_CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")
_HIT_COLUMNS = ("hit_latitude", "hit_longitude")
_PREFIX_LENGTHS = range(3, 8)


def find_coordinate_mismatches(
    lookups: Lookups, threshold_km: float = 1.0
) -> DataFrame:
    """Find zipcodes whose directory and geocoder points are in bounds but over `threshold_km` apart."""
    point = struct(
        *(parse_number(col(name), "double").alias(name) for name in COORDINATE_FIELDS)
    )
    records = (
        deduplicate_directory(lookups.directory)
        .withColumn("point", evaluate_once(point))
        .select("zipcode", "street", "city", "point.*")
    )
    return (
        lookup_coordinates(records, lookups.gazetteer)
        .filter(has_valid_coordinates() & has_valid_coordinates(*_HIT_COLUMNS))
        .select(
            "zipcode",
            "match_rank",
            distance_km(COORDINATE_FIELDS, _HIT_COLUMNS).alias("distance_km"),
        )
        .filter(col("distance_km") > threshold_km)
    )


def measure_accuracy(
    deliveries: DataFrame, addresses: DataFrame, min_drop_points: int = 3
) -> DataFrame:
    """Measure the error of stored coordinates against drop points, per state and coordinate source.

    A zipcode's ground truth is the median of its drop points, if it has at least `min_drop_points`.
    """
    address_lookup = LookupTable(
        filter_addresses_in_bounds(addresses, "state", "openstreetmap_flag"), "zipcode"
    )
    valid_deliveries = deliveries.filter(has_valid_coordinates(*DROP_POINT_FIELDS))
    drop_points = join_deliveries(
        valid_deliveries, DROP_POINT_FIELDS, address_lookup, "left_semi"
    )
    median_points = exact_medians(drop_points, ["zipcode"], DROP_POINT_FIELDS)
    error_m = distance_km(DROP_POINT_FIELDS, COORDINATE_FIELDS) * 1000
    errors = materialize(
        median_points.filter(col("group_size") >= min_drop_points)
        .join(address_lookup.rows, "zipcode")
        .select(
            struct("state", "openstreetmap_flag").alias("group"),
            error_m.alias("error_m"),
        )
    )
    large_error_counts = errors.groupBy("group").agg(
        count_if(col("error_m") > 1000).alias("over_1km")
    )
    return (
        exact_medians(errors, ["group"], ["error_m"])
        .join(large_error_counts, "group")
        .withColumnsRenamed({"group_size": "codes", "error_m": "median_error_m"})
        .select("group.*", "codes", "median_error_m", "over_1km")
    )


def find_outliers(
    addresses: DataFrame,
    min_addresses: int = 5,
    min_distance_km: float = 10,
    factor: float = 5,
) -> DataFrame:
    """Find addresses that are unusually far from their city's median point.

    The distance must exceed both `min_distance_km` and `factor` times the city's median distance.
    """
    with_city = addresses.filter(is_non_empty(col("state")) & is_non_empty(col("city")))
    valid_addresses = filter_addresses_in_bounds(
        with_city, *_CITY_KEYS, "openstreetmap_flag"
    )
    centres = (
        exact_medians(valid_addresses, _CITY_KEYS, COORDINATE_FIELDS)
        .filter(col("group_size") >= min_addresses)
        .withColumnsRenamed(dict(zip(COORDINATE_FIELDS, _CENTRE_COLUMNS)))
    )
    distances = (
        LookupTable(centres, *_CITY_KEYS)
        .attach_to(valid_addresses, "inner")
        .withColumn("distance_km", distance_km(COORDINATE_FIELDS, _CENTRE_COLUMNS))
    )
    median_distances = exact_medians(distances, _CITY_KEYS, ["distance_km"]).select(
        *_CITY_KEYS, col("distance_km").alias("typical_km")
    )
    return (
        LookupTable(median_distances, *_CITY_KEYS)
        .attach_to(distances, "inner")
        .filter(
            col("distance_km")
            > greatest(lit(min_distance_km), factor * col("typical_km"))
        )
        .select(
            "zipcode", *_CITY_KEYS, "openstreetmap_flag", "distance_km", "typical_km"
        )
    )


def estimate_missing_coordinates(addresses: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates with the median of addresses with similar zipcodes.

    The `donors` are the addresses with valid coordinates that share the longest zipcode `prefix`.
    """
    with_valid_code = addresses.filter(is_well_formed(col("zipcode")))
    prefixes = explode(array(*(substring("zipcode", 1, n) for n in _PREFIX_LENGTHS)))
    to_impute = with_valid_code.filter(~has_valid_coordinates()).select(
        "zipcode", prefixes.alias("prefix")
    )
    donors = LookupTable(to_impute.select("prefix").distinct(), "prefix").attach_to(
        filter_addresses_in_bounds(with_valid_code).select(
            prefixes.alias("prefix"), *COORDINATE_FIELDS
        ),
        "left_semi",
    )
    # Zipcodes are unique, so even the shortest prefix has at most 100,000 donors.
    estimates = donors.groupBy("prefix").agg(
        count("*").alias("donors"),
        *(median(name).alias(name) for name in COORDINATE_FIELDS)
    )
    estimate = when(isnotnull("donors"), struct("prefix", "donors", *COORDINATE_FIELDS))
    return (
        to_impute.join(estimates.hint("merge"), "prefix", "left")
        .groupBy("zipcode")
        .agg(F.max(estimate).alias("longest"))
        .select("zipcode", "longest.*")
        .fillna({"donors": 0})
    )


def repair_coordinates(addresses: DataFrame, max_distance_km: float = 50) -> DataFrame:
    """Repair out-of-bounds coordinate pairs that are "swapped" or lack a decimal point ("lost_point").

    A missing decimal point is tried after the first and the second digit. The in-bounds candidate
    nearest to the city's median point is selected, provided it is within `max_distance_km`.
    """
    with_city = addresses.filter(is_non_empty(col("state")) & is_non_empty(col("city")))
    centres = exact_medians(
        filter_addresses_in_bounds(with_city, *_CITY_KEYS),
        _CITY_KEYS,
        COORDINATE_FIELDS,
    )
    centres = centres.drop("group_size").withColumnsRenamed(
        dict(zip(COORDINATE_FIELDS, _CENTRE_COLUMNS))
    )

    def restore_decimal_point(name: str, integer_digits: int) -> Column:
        magnitude = F.abs(name)
        shift = length(floor(magnitude).cast("string")) - integer_digits
        return col(name) / when(magnitude > 180, F.pow(10, shift)).otherwise(1.0)

    def build_repair(error_type: str, latitude: Column, longitude: Column) -> Column:
        return struct(
            lit(error_type), latitude.cast("double"), longitude.cast("double")
        )

    repairs = array(
        build_repair("swapped", col("longitude"), col("latitude")),
        build_repair(
            "lost_point",
            restore_decimal_point("latitude", 1),
            restore_decimal_point("longitude", 2),
        ),
        build_repair(
            "lost_point",
            restore_decimal_point("latitude", 2),
            restore_decimal_point("longitude", 2),
        ),
    )
    candidates = (
        with_city.filter(~has_valid_coordinates())
        .select(
            "zipcode", *_CITY_KEYS, inline(repairs).alias("slip", *COORDINATE_FIELDS)
        )
        .filter(has_valid_coordinates())
    )
    with_distance = (
        LookupTable(centres, *_CITY_KEYS)
        .attach_to(candidates, "inner")
        .select(
            "zipcode",
            "slip",
            *COORDINATE_FIELDS,
            distance_km(COORDINATE_FIELDS, _CENTRE_COLUMNS).alias("city_km")
        )
    )
    nearby_candidates = with_distance.filter(col("city_km") <= max_distance_km)
    return first_per_key(nearby_candidates, ["zipcode"], ["city_km", "slip"])
