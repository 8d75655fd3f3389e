"""Data-quality check and repair queries that run against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from cepmill.dataset import DataSet
from cepmill.repair.cities import build_canonical_spellings, find_city_code_ranges
from cepmill.repair.codes import (
    find_nearest_in_sector,
    recover_codes,
    suggest_corrections,
)


def suggest_code_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stored codes as likely typo corrections for each invalid code."""
    dataset = DataSet(spark, data_dir)
    invalid = dataset["invalid_codes"]
    addresses = dataset["addresses"]
    return suggest_corrections(invalid, addresses, dataset["deliveries"], "postal_code")


def recover_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing delivery codes from the delivery note, falling back to the account's code."""
    dataset = DataSet(spark, data_dir)
    return recover_codes(
        dataset["deliveries"], dataset["accounts"], dataset["addresses"]
    )


def nearest_stored_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each unresolved code's city and state from the nearest stored code in its sector."""
    dataset = DataSet(spark, data_dir)
    return find_nearest_in_sector(
        dataset["deliveries"], "postal_code", dataset["addresses"]
    )


def canonical_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the variant spellings of each city to its most common one."""
    return build_canonical_spellings(DataSet(spark, data_dir)["addresses"])


def city_code_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate addresses into code ranges per city."""
    return find_city_code_ranges(DataSet(spark, data_dir)["addresses"])
