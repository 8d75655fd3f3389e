"""Aggregate origin-destination flows of deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cepmill.functions.coordinates import distance_km
from cepmill.operators.codes import with_clean_code
from cepmill.operators.resolve import prepare_deliveries, filter_addresses_in_bounds
from cepmill.schemas import COORDINATE_FIELDS
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable


def aggregate_state_flows(deliveries: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate delivery counts, route counts and distances by sender and destination state.

    Deliveries are counted per route first, so each distance is computed once.
    """
    locations = LookupTable(filter_addresses_in_bounds(addresses, "state"), "zipcode")

    def join_location(routes: DataFrame, endpoint: str) -> DataFrame:
        # Materialize before a salted join, which scans its input twice: to count, then to join.
        routes = routes if locations.is_small else materialize(routes)
        joined_df = locations.attach_to(
            routes.withColumnRenamed(endpoint, "zipcode"), "inner"
        )
        return joined_df.withColumnsRenamed(
            {name: f"{endpoint}_{name}" for name in locations.rows.columns}
        )

    routes = (
        prepare_deliveries(
            with_clean_code(deliveries, "sender_code", "sender"), "sender"
        )
        .groupBy("sender", col("zipcode").alias("destination"))
        .count()
    )
    coordinate_columns = (
        tuple(f"{endpoint}_{name}" for name in COORDINATE_FIELDS)
        for endpoint in ("sender", "destination")
    )
    return (
        join_location(join_location(routes, "sender"), "destination")
        .withColumn("km", distance_km(*coordinate_columns))
        .groupBy("sender_state", "destination_state")
        .agg(
            F.sum("count").alias("delivery_count"),
            count("*").alias("routes"),
            (F.sum(col("km") * col("count")) / F.sum("count")).alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )
