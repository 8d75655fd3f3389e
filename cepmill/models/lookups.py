"""Predict directory and geocoder lookup outcomes before making the calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    log1p,
    signum,
    substring,
    substring_index,
    when,
)

from cepmill.functions.codes import CODE_LENGTH, SECTOR_LENGTH, is_well_formed
from cepmill.functions.text import fold, is_non_empty, null_if_token
from cepmill.models.classifier import (
    TRAIN,
    ScoringResult,
    assign_train_test_split,
    train_and_score,
)
from cepmill.operators.codes import find_pending
from cepmill.operators.enrich import deduplicate_directory
from cepmill.operators.resolve import get_unresolved_invalid_codes
from cepmill.schemas import ADDRESS_TEXT_FIELDS

_HOLDOUT_MODULUS = 7
_MIN_PREFIX_LENGTH = 4


def score_invalid_risk(
    addresses: DataFrame, invalid: DataFrame, source: DataFrame, column: str
) -> ScoringResult:
    """Score stored and pending codes by their probability of being invalid.

    Valid codes cluster, so the features are the counts of valid and invalid training codes sharing
    each prefix, plus the trailing digits. Each training code is excluded from its own counts to
    avoid label leakage.
    """

    def with_label(codes: DataFrame, is_invalid: bool | None) -> DataFrame:
        return codes.select(
            "zipcode", lit(is_invalid).cast("boolean").alias("is_invalid")
        )

    codes = (
        with_label(addresses, False)
        .unionByName(with_label(get_unresolved_invalid_codes(addresses, invalid), True))
        .filter(is_well_formed(col("zipcode")))
        .unionByName(with_label(find_pending(source, column, addresses, invalid), None))
        .withColumn("data_split", _assign_data_split("is_invalid", "pending"))
        .withColumn("area", substring("zipcode", 1, _MIN_PREFIX_LENGTH))
    )
    is_train = col("data_split") == TRAIN
    features = {
        f"digit_{position}": substring("zipcode", position, 1)
        for position in range(SECTOR_LENGTH + 1, CODE_LENGTH + 1)
    }
    for length in range(_MIN_PREFIX_LENGTH, CODE_LENGTH):
        # All windows reuse one shuffle by area, and each area has at most 10,000 codes.
        prefix_window = Window.partitionBy("area", substring("zipcode", 1, length))
        for label, has_label in (
            ("valid", ~col("is_invalid")),
            ("invalid", col("is_invalid")),
        ):
            indicator = (is_train & has_label).cast("int")
            leave_one_out_count = F.sum(indicator).over(prefix_window) - indicator
            features[f"{label}_{length}"] = log1p(leave_one_out_count)
            features[f"any_{label}_{length}"] = signum(leave_one_out_count)
    return train_and_score(
        codes.withColumns(features), "is_invalid", list(features), hash_bits=12
    )


def score_geocoder_hits(addresses: DataFrame, directory: DataFrame) -> ScoringResult:
    """Score stored addresses and new directory records by their probability of a geocoder hit.

    The features describe location and street type, since map coverage varies with both.
    """
    label = col("openstreetmap_flag").alias("geocoded")
    existing = addresses.select("zipcode", *ADDRESS_TEXT_FIELDS, label)
    new_records = deduplicate_directory(directory).join(
        addresses, "zipcode", "left_anti"
    )
    new_records = new_records.select(
        "zipcode",
        *(null_if_token(col(name)).alias(name) for name in ADDRESS_TEXT_FIELDS),
    )

    def build_normalized_key(*names: str) -> Column:
        return fold(concat_ws("/", *names))

    features = {
        "street_type": substring_index(build_normalized_key("street"), " ", 1),
        "has_range": is_non_empty(col("street_range")),
        "has_district": is_non_empty(col("district")),
        "state_key": build_normalized_key("state"),
        "city_key": build_normalized_key("state", "city"),
        "region": substring("zipcode", 1, 3),
    }
    examples = (
        existing.unionByName(new_records, allowMissingColumns=True)
        .filter(is_well_formed(col("zipcode")))
        .withColumns({"data_split": _assign_data_split("geocoded", "new"), **features})
        .drop(*ADDRESS_TEXT_FIELDS)
    )
    return train_and_score(
        examples, "geocoded", list(features), hash_bits=15, ridge=5.0
    )


def _assign_data_split(label: str, unlabelled_split: str) -> Column:
    split = assign_train_test_split(col("zipcode").try_cast("int"), _HOLDOUT_MODULUS)
    return when(isnull(label), unlabelled_split).otherwise(split)
