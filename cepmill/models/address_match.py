"""Predict whether a user-entered address matches a candidate code, using manual review labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cepmill.functions.streets import (
    parse_house_number,
    range_problem,
    spell_out,
    without_street_type,
)
from cepmill.functions.text import edit_similarity, null_if_empty, null_if_token
from cepmill.models.classifier import (
    ScoringResult,
    assign_train_test_split,
    train_and_score,
)
from cepmill.operators.enrich import deduplicate_directory
from cepmill.repair.typed_addresses import RANGE_FIELDS, with_parsed_range
from cepmill.skew.joins import LookupTable

_MATCH_COLUMNS = ("street", "city", "state")


def score_match_candidates(
    reviews: DataFrame, accounts: DataFrame, directory: DataFrame
) -> ScoringResult:
    """Score each candidate by how well the account's address matches the directory record.

    Every fifth account is held out for testing, with all its candidates. The account's own codes
    are excluded from the features because they are the values being verified.
    """

    def filter_to_candidates(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(reviews.select(join_key).distinct(), join_key, "left_semi")

    account_addresses = filter_to_candidates(accounts, "account_id").select(
        "account_id",
        parse_house_number(col("house_number")).alias("house_no"),
        *_normalize_match_columns("typed"),
    )
    directory_addresses = with_parsed_range(
        filter_to_candidates(deduplicate_directory(directory), "zipcode")
    ).select("zipcode", *RANGE_FIELDS, *_normalize_match_columns("known"))
    pairs = LookupTable(account_addresses, "account_id").attach_to(reviews)
    pairs = LookupTable(directory_addresses, "zipcode").attach_to(pairs)

    data_split = when(isnull("is_match"), "unlabelled").otherwise(
        assign_train_test_split(col("account_id"), 5)
    )
    features = _build_features()
    examples = pairs.withColumns({"data_split": data_split, **features})
    examples = examples.select("review_id", "data_split", "is_match", *features)
    return train_and_score(examples, "is_match", list(features), hash_bits=12)


def _normalize_match_columns(prefix: str) -> list[Column]:
    return [
        null_if_empty(spell_out(null_if_token(col(name)))).alias(f"{prefix}_{name}")
        for name in _MATCH_COLUMNS
    ]


def _build_features() -> dict[str, Column]:
    """Build the feature columns for a candidate pair.

    Similarities are also bucketed because their effect is nonlinear: a typo matters little, while
    a different name matters a lot.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"typed_{name}"), col(f"known_{name}")

    def to_category(value: Column) -> Column:
        return coalesce(value.cast("string"), lit("unknown"))

    street_similarity = edit_similarity(*get_column_pair("street"))
    name_similarity = edit_similarity(
        *map(without_street_type, get_column_pair("street"))
    )
    account_state, directory_state = get_column_pair("state")
    range_violation = range_problem(col("house_no"), struct(*RANGE_FIELDS))
    return {
        "street_similarity": street_similarity,
        "street_band": to_category(
            floor(greatest(street_similarity, name_similarity) * 10)
        ),
        "city_band": to_category(floor(edit_similarity(*get_column_pair("city")) * 4)),
        "same_state": to_category(account_state == directory_state),
        "house_fit": to_category(
            when(isnotnull("house_no"), coalesce(range_violation, lit("fits")))
        ),
    }
