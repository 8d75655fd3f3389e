"""Approximate quantiles of the distance between drop points and a code's stored coordinates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile,
    percentile_approx,
    posexplode,
    when,
)

from cepmill.functions.coordinates import distance_km, has_valid_coordinates
from cepmill.operators.codes import with_clean_code
from cepmill.operators.resolve import filter_addresses_in_bounds
from cepmill.schemas import COORDINATE_FIELDS, DROP_POINT_FIELDS
from cepmill.sketches.merging import MERGE_GROUP, with_merge_group
from cepmill.skew.joins import LookupTable

_SUMMARY_POINTS = 500
_ACCURACY = 2000


def drop_distance_quantiles(deliveries: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each state's count of `drops` and estimated p50, p90 and p99 distances in metres."""
    drops = with_clean_code(
        deliveries.filter(has_valid_coordinates(*DROP_POINT_FIELDS)), "postal_code"
    )
    address_lookup = LookupTable(
        filter_addresses_in_bounds(addresses, "state"), "zipcode"
    )
    joined = address_lookup.attach_to(
        drops.select("zipcode", *DROP_POINT_FIELDS), "inner"
    )
    distance_m = distance_km(DROP_POINT_FIELDS, COORDINATE_FIELDS) * 1000
    probabilities = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}
    return estimate_quantiles(
        joined, "state", distance_m, probabilities
    ).withColumnRenamed("count", "drops")


def estimate_quantiles(
    df: DataFrame, key: str, value: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the exact `count` and the named quantiles per key, with a rank error within 0.2%.

    Each merge group summarizes its values as a few hundred evenly spaced quantiles. The final
    quantiles are computed from those points, weighted by the number of rows they represent.
    """
    steps = ", ".join(
        f"{(step + 0.5) / _SUMMARY_POINTS}D" for step in range(_SUMMARY_POINTS)
    )
    points = percentile_approx(value, expr(f"array({steps})"), _ACCURACY)
    quantiles = percentile("point", list(probabilities.values()), col("count"))
    return (
        with_merge_group(df)
        .groupBy(key, MERGE_GROUP)
        .agg(count("*").alias("count"), points.alias("points"))
        .select(key, "count", posexplode("points").alias("step", "point"))
        .groupBy(key)
        .agg(
            F.sum(when(col("step") == 0, col("count"))).alias("count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
