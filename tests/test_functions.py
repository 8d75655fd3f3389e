import re
import unicodedata
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cepmill.functions.coordinates import (
    distance_km,
    has_valid_coordinates,
    to_coordinate,
)
from cepmill.functions.instants import (
    floor_timestamp,
    ingestion_timestamp,
    ingestion_time_columns,
    local_date,
    format_utc,
)
from cepmill.functions.text import fold, geocode_query
from tests.support import make_single_column_df, make_df, session_settings

UNICODE_CHARS = st.characters(max_codepoint=0x36F) | st.sampled_from("Ếẫ Йё")


def apply_column_function(spark, function, inputs, input_type="string") -> dict:
    df = make_single_column_df(spark, f"value {input_type}", *inputs)
    return dict(df.select("value", function(col("value"))).collect())


@given(st.lists(st.text(UNICODE_CHARS), min_size=40))
def test_fold_matches_unicode_decomposition(spark, texts):
    def reference_fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return re.sub(r"[ \t\n\v\f\r]+", " ", unaccented).strip(" ")

    assert apply_column_function(spark, fold, texts) == {
        text: reference_fold(text) for text in texts
    }


def test_geocode_query_preserves_separators_for_null_parts(spark):
    parts_df = make_df(
        spark, "code string, street string, city string", [("1", None, "C"), ("2", "S")]
    )
    queries_df = parts_df.select(geocode_query(*map(col, parts_df.columns)))
    assert [row[0] for row in queries_df.collect()] == ["1  C", "2 S "]


def test_to_coordinate_parses_only_numeric_strings_to_nine_decimal_places(spark):
    cases = {
        "-0.0000000005": Decimal("-1e-9"),
        " 1e2 ": 100,
        "-999": -999,
        "1" * 29: int("1" * 29),
    }
    cases |= dict.fromkeys(
        [None, "", "n/a", "-23,5", "NaN", "Infinity", "1d", "１２", "1" * 30]
    )
    assert apply_column_function(spark, to_coordinate, cases) == cases


def test_country_bounding_box_is_inclusive(spark):
    points = [
        (-34.0, -74.0),
        (6.0, -28.0),
        (6.1, -50.0),
        (None, -50.0),
        (float("nan"), -50.0),
    ]
    result_df = make_df(spark, "latitude double, longitude double", points).select(
        has_valid_coordinates()
    )
    assert [row[0] for row in result_df.collect()] == [True, True, False, False, False]


def test_one_degree_of_latitude_is_111_km(spark):
    df = make_df(spark, "a double, b double, c double", [(-10.0, -11.0, -50.0)])
    assert df.select(distance_km(("a", "c"), ("b", "c"))).first()[0] == pytest.approx(
        111.194927
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Sao_Paulo", "Europe/Berlin", "Asia/Kathmandu"]
)
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    # 02:30 falls in Berlin's DST gap, and the local date in São Paulo is still the previous day.
    now = datetime(2023, 3, 26, 2, 30, 59, 999_999, timezone.utc)
    ingested_at = ingestion_timestamp()
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        ingestion_df = (
            spark.range(1).withColumns(ingestion_time_columns(now)).drop("id")
        )
        derived_columns = (
            format_utc(ingested_at),
            local_date(ingested_at),
            format_utc(floor_timestamp(ingested_at, 3600)),
        )
        assert tuple(ingestion_df.select("*", *derived_columns).first()) == (
            date(2023, 3, 26),
            "02:30:59.999999",
            "2023-03-26 02:30:59",
            date(2023, 3, 25),
            "2023-03-26 02:00:00",
        )


def test_ingestion_time_columns_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        ingestion_time_columns(datetime(2024, 1, 1))
