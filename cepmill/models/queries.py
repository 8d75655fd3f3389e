"""Entry points that train and apply the models on a dataset. Each classifier logs test metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cepmill.dataset import DataSet
from cepmill.models.address_match import score_match_candidates
from cepmill.models.lookups import score_geocoder_hits, score_invalid_risk
from cepmill.models.zones import assign_zones, weight_codes_by_deliveries
from cepmill.schemas import COORDINATE_FIELDS


def learn_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an address-to-code match classifier on manual reviews, and score all candidates."""
    data = DataSet(spark, data_dir)
    scored = score_match_candidates(
        data["match_reviews"], data["accounts"], data["postal_directory"]
    )
    predicted = (col("score") >= 0.5).alias("predicted")
    return scored.rows.select("review_id", "data_split", "score", predicted)


def learn_invalid_code_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which pending codes are invalid, so likely valid codes can be looked up first."""
    data = DataSet(spark, data_dir)
    addresses = data["addresses"]
    invalid = data["invalid_codes"]
    scored = score_invalid_risk(addresses, invalid, data["deliveries"], "postal_code")
    return scored.rows.select(
        "zipcode", "data_split", "is_invalid", col("score").alias("risk")
    )


def learn_geocoder_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which directory records the geocoder will find, so they can be geocoded first."""
    data = DataSet(spark, data_dir)
    scored = score_geocoder_hits(data["addresses"], data["postal_directory"])
    return scored.rows.select("zipcode", "data_split", "geocoded", "score")


def learn_service_zones(
    spark: SparkSession, data_dir: str, num_zones: int = 20
) -> DataFrame:
    """Cluster the codes in use into compact zones, weighted by delivery count."""
    data = DataSet(spark, data_dir)
    codes = weight_codes_by_deliveries(data["deliveries"], data["addresses"])
    return assign_zones(codes, num_zones).drop(*COORDINATE_FIELDS)
