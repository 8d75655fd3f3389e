import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, lpad

from cepmill.functions.codes import extract_codes, normalize_code
from cepmill.operators.batches import batch_codes, plan_daily_runs
from cepmill.operators.codes import (
    distinct_codes,
    find_pending,
    with_code_index,
    with_cleaning_verdict,
)
from cepmill.operators.requests import explode_listed_codes
from cepmill.plans.refresh import dispatch_batches, with_origin
from cepmill.sources.files import read_request_lines
from tests.support import make_single_column_df, make_df, values

# Synthetic cases: (raw value, expected normalized code, expected verdict).
POSTAL_CODE_CASES = [
    ("01310-100", "01310100", "whole"),
    ("CEP 01.310-100", "01310100", "whole"),
    ("1310100", "01310100", "padded"),
    ("1000", "00001000", "padded"),
    ("123456789", "12345678", "cut"),
    ("1310100.0", "13101000", "whole"),
    ("999", "00000999", "zero_prefix"),
    ("00000-123", "00000123", "zero_prefix"),
    ("０１３１０１００", "00000000", "zero_prefix"),
    ("", "00000000", "zero_prefix"),
    ("\\N", "00000000", "sentinel"),
    ("00000000", "00000000", "sentinel"),
    (None, None, "sentinel"),
]


def make_spaced_codes_df(spark, count: int):
    code = lpad((col("id") * 3001 + 1000).cast("string"), 8, "0")
    return spark.range(count).select(code.alias("zipcode"))


def test_cleaning_returns_expected_code_and_verdict(spark):
    cleaned = with_cleaning_verdict(
        make_df(spark, "raw string", POSTAL_CODE_CASES), "raw"
    )
    assert set(values(cleaned, "raw", "zipcode", "verdict")) == set(POSTAL_CODE_CASES)
    assert cleaned.filter("kept").count() == 6


@given(st.lists(st.text() | st.text("0123456789-. ٣"), min_size=20, max_size=60))
def test_normalize_code_returns_eight_digits_and_is_idempotent(spark, texts):
    normalized = normalize_code(col("raw"))
    df = make_single_column_df(spark, "raw string", *texts).select(
        "raw", normalized, normalize_code(normalized)
    )
    for raw, code, renormalized in df.collect():
        assert (
            code == renormalized == "".join(re.findall("[0-9]", raw))[:8].rjust(8, "0")
        )


def test_integer_codes_are_zero_padded(spark):
    source = make_single_column_df(spark, "code bigint", 1310100, 1310100, -1, 0, None)
    assert values(distinct_codes(source, "code"), "zipcode") == ["01310100"]


@pytest.mark.parametrize(
    "column_type", ["double", "float", "decimal(10,2)", "array<string>"]
)
def test_rejects_unsupported_column_types(spark, column_type):
    with pytest.raises(TypeError, match="not text or integer"):
        distinct_codes(make_df(spark, f"code {column_type}"), "code")


def test_column_names_are_matched_exactly(spark):
    source = make_single_column_df(spark, "code string", "1310100").toDF("a.b`c")
    assert values(distinct_codes(source, "a.b`c"), "zipcode") == ["01310100"]
    with pytest.raises(ValueError, match="no column"):
        distinct_codes(source, "A.B`C")


@pytest.mark.parametrize(
    "limits, expected",
    [
        ({}, ["00002000", "00004000", "00005000"]),
        ({"cap": 2}, ["00002000", "00004000"]),
        ({"cap": 2, "cap_first": True}, ["00002000"]),
        ({"cap": 0}, []),
    ],
)
def test_find_pending_respects_cap(spark, limits, expected):
    source = make_single_column_df(
        spark, "code string", "5000", "4000", "3000", "2000", "2.000", "1000", None
    )
    addresses = make_single_column_df(spark, "zipcode string", "00001000")
    invalid = make_single_column_df(
        spark, "zipcode string", "00003000", "00003000", None, "00004-000"
    )
    assert (
        values(find_pending(source, "code", addresses, invalid, **limits), "zipcode")
        == expected
    )


def test_extract_codes_requires_non_digit_boundaries(spark):
    note = (
        "101310100 01310-1000 a01.310-100b 20040020-30130.010\n"
        + "x" * 9000
        + "99999999"
    )
    actual = (
        make_single_column_df(spark, "note string", note)
        .select(extract_codes(col("note")))
        .first()[0]
    )
    assert actual == ["01310100", "20040020", "99999999"]


def test_code_index_is_contiguous_across_blocks(spark):
    indexed_codes = values(
        with_code_index(make_spaced_codes_df(spark, 500)), "zipcode", "position"
    )
    assert [position for _, position in indexed_codes] == list(range(500))


@pytest.mark.parametrize(
    "count, drop_partial, sizes",
    [(0, False, []), (99, True, []), (100, True, [100]), (250, False, [100, 100, 50])],
)
def test_batch_sizes(spark, count, drop_partial, sizes):
    batches = batch_codes(
        with_origin(make_spaced_codes_df(spark, count), None), 100, drop_partial
    )
    assert values(batches, "batch_id", "code_count") == list(enumerate(sizes))


def test_dispatch_round_trip_preserves_codes_and_drops_sentinels(spark, tmp_path):
    codes = make_spaced_codes_df(spark, 25)
    origin = 'dé"mo.a\n.b'
    sentinels = make_single_column_df(spark, "zipcode string", None, "\\N", "00000000")
    dispatch_batches(
        with_origin(codes.union(sentinels), origin), str(tmp_path / "out"), size=7
    )
    exploded = explode_listed_codes(read_request_lines(spark, str(tmp_path / "out")))
    expected = [
        (code, n % 7, origin) for n, code in enumerate(values(codes, "zipcode"))
    ]
    assert values(exploded, "raw_code", "pos", "table_origin") == expected


def test_daily_runs_drain_backlog(spark):
    backlog = make_spaced_codes_df(spark, 5).withColumn("source_rows", lit(3))
    runs = plan_daily_runs(backlog, date(2024, 2, 28), quota=2)
    assert values(runs, *runs.columns) == [
        (1, date(2024, 2, 28), "00001000", "00004001", 2, 6, 3),
        (2, date(2024, 2, 29), "00007002", "00010003", 2, 6, 1),
        (3, date(2024, 3, 1), "00013004", "00013004", 1, 3, 0),
    ]
    with pytest.raises(ValueError):
        plan_daily_runs(backlog, date(2024, 2, 28), quota=0)
