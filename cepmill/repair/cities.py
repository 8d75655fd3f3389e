"""Canonical spellings and code ranges for the cities in the dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from cepmill.functions.codes import is_well_formed
from cepmill.functions.evaluation import evaluate_once
from cepmill.functions.text import fold, null_if_empty
from cepmill.operators.codes import with_code_index
from cepmill.scratch import materialize

_CITY_KEYS = ("state_key", "city_key")


def build_canonical_spellings(addresses: DataFrame) -> DataFrame:
    """Map each spelling of a city to the most frequent spelling for that city and state."""
    spellings = (
        addresses.groupBy("state", "city")
        .agg(count("*").alias("address_count"))
        .withColumn("city_key", evaluate_once(fold(col("city"))))
        .filter(col("city_key") != "")
    )
    # Each window partition has one row per spelling, so large cities do not cause skew.
    city_window = Window.partitionBy("state", "city_key")
    most_common = min_by("city", struct(-col("address_count"), "city")).over(
        city_window
    )
    return spellings.select(
        "state",
        "city",
        most_common.alias("canonical_city"),
        "address_count",
        count("*").over(city_window).alias("variants"),
    )


def find_city_code_ranges(addresses: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive stored codes that belong to the same city.

    Uses gaps and islands: within a range, a code's global index and its per-city index increase
    together, so their difference identifies the range.
    """
    keys = [
        null_if_empty(fold(col(name))).alias(f"{name}_key")
        for name in ("state", "city")
    ]
    codes = materialize(
        addresses.filter(is_well_formed(col("zipcode")))
        .withColumn("keys", evaluate_once(struct(*keys)))
        .select("zipcode", "keys.*")
        .dropna()
    )
    global_index = with_code_index(codes.select("zipcode"), name="overall")
    indexed = with_code_index(codes, _CITY_KEYS, "in_city").join(
        global_index, "zipcode"
    )
    return (
        indexed.groupBy(*_CITY_KEYS, col("overall") - col("in_city"))
        .agg(
            F.min("zipcode").alias("first_code"),
            F.max("zipcode").alias("last_code"),
            count("*").alias("address_count"),
        )
        .select("first_code", "last_code", *_CITY_KEYS, "address_count")
    )
