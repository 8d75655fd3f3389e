"""Entry points for running the geospatial jobs on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from cepmill.dataset import DataSet
from cepmill.geo.centres import compute_city_centres
from cepmill.geo.clusters import cluster_addresses
from cepmill.geo.flows import aggregate_state_flows
from cepmill.geo.geocoding import match_normalized, match_free_text
from cepmill.geo.nearest import find_nearest_pickup_points, reverse_geocode_deliveries
from cepmill.geo.quality import (
    estimate_missing_coordinates,
    find_coordinate_mismatches,
    find_outliers,
    measure_accuracy,
    repair_coordinates,
)


def geocode_folded_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match geocoder results that differ from their record only in case, accents or spacing."""
    return match_normalized(DataSet(spark, data_dir).lookups())


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every directory record, allowing for abbreviated, misspelt and partial text."""
    dataset = DataSet(spark, data_dir)
    labelled_places = (
        dataset["free_text_places"] if "free_text_places" in dataset else None
    )
    return match_free_text(dataset.lookups(), labelled_places)


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from the addresses that share the longest zipcode prefix."""
    return estimate_missing_coordinates(DataSet(spark, data_dir)["addresses"])


def mend_garbled_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair coordinates that were stored swapped or without their decimal point."""
    return repair_coordinates(DataSet(spark, data_dir)["addresses"])


def coordinate_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zipcodes whose geocoder and directory coordinates are more than 1 km apart."""
    return find_coordinate_mismatches(DataSet(spark, data_dir).lookups())


def coordinate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare geocoder and directory coordinates with delivery drop points."""
    dataset = DataSet(spark, data_dir)
    return measure_accuracy(dataset["deliveries"], dataset["addresses"])


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that are unusually far from their city's median point."""
    return find_outliers(DataSet(spark, data_dir)["addresses"])


def reverse_geocode_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each drop point's nearest zipcode within 500 m and compare it with the entered one."""
    dataset = DataSet(spark, data_dir)
    return reverse_geocode_deliveries(dataset["deliveries"], dataset["addresses"])


def nearest_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest pickup points within 5 km of each zipcode."""
    dataset = DataSet(spark, data_dir)
    return find_nearest_pickup_points(dataset["addresses"], dataset["pickup_points"])


def state_flow_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery volume and distance by origin and destination state."""
    dataset = DataSet(spark, data_dir)
    return aggregate_state_flows(dataset["deliveries"], dataset["addresses"])


def cluster_nearby_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zipcodes by transitively linking addresses within 200 m of each other."""
    return cluster_addresses(DataSet(spark, data_dir)["addresses"])


def city_centre_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's geometric median, which minimizes the total distance to its addresses."""
    return compute_city_centres(DataSet(spark, data_dir)["addresses"])
