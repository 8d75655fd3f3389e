"""Edge-case tests for named queries, using small synthetic tables and hand-computed results."""

import json
import math
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cepmill import schemas
from cepmill.registry import discover_queries
from tests.support import make_arrow_table, assert_same_table, timestamp_at

HOUR, DAY = 3600, 86_400
KM_PER_DEGREE = 6371 * math.pi / 180
A = "11111111"
B = "22222222"
C = "33333333"
D = "44444444"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and asserts its rows. Omitted input tables are empty."""

    def run(query_name: str, expected: list[tuple], **tables: list) -> None:
        for table_name, schema in schemas.TABLE_SCHEMAS.items():
            arrow_table = make_arrow_table(schema, tables.pop(table_name, []))
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        assert not tables
        actual = discover_queries()[query_name](spark, str(tmp_path)).toArrow()
        expected_rows = [
            dict(zip(actual.column_names, row, strict=True)) for row in expected
        ]
        assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))

    return run


def address(code, latitude=None, longitude=-50, **fields) -> dict:
    point = {"latitude": latitude, "longitude": None if latitude is None else longitude}
    coordinates = {
        name: None if v is None else Decimal(str(v)) for name, v in point.items()
    }
    return {"zipcode": code, "openstreetmap_flag": False, **coordinates, **fields}


def stamp(day: int, hour: str = "12:00:00.000000", month: int = 10) -> dict:
    return {"ingestion_date": date(2023, month, day), "ingestion_hour": hour}


def deliveries(*rows) -> list[dict]:
    """Build deliveries with sequential IDs from codes or field dicts, duplicating the first row."""
    fields = [row if isinstance(row, dict) else {"postal_code": row} for row in rows]
    records = [
        {"delivery_id": n, "loaded_at": timestamp_at(0), **row}
        for n, row in enumerate(fields)
    ]
    return [*records, records[0]]


def make_request_row(
    request_id, codes, origin=None, received=0, finished=None
) -> tuple:
    body = json.dumps({"tabela_origem": origin, "ceps": codes})
    return (
        request_id,
        "application/json",
        body,
        timestamp_at(received),
        finished and timestamp_at(finished),
    )


def response(response_id, code, payload_or_status, seconds=0, run=1) -> tuple:
    """Build a directory response row from a JSON payload or the HTTP status of a failed call."""
    status, body = (
        (200, json.dumps(payload_or_status))
        if isinstance(payload_or_status, dict)
        else (payload_or_status, "<html>")
    )
    return response_id, run, code, status, body, timestamp_at(seconds)


def test_list_summaries_keep_negative_durations_and_return_null_mean_for_empty_lists(
    check,
):
    requests = [
        make_request_row(1, [A, A, None], finished=1.5),
        make_request_row(2, [], finished=-6),
    ]
    expected = [
        (1, 3, "2023-10-01 12:00:01", 1.5, 0.025, 0.5),
        (2, 0, "2023-10-01 11:59:54", -6.0, -0.1, None),
        (3, 1, None, None, None, None),
    ]
    check(
        "list_run_summaries",
        expected,
        lookup_requests=[*requests, make_request_row(3, [A])],
    )


def test_only_earliest_request_for_new_code_needs_lookup(check):
    check(
        "wasted_list_lookups",
        [("x", 6, 3, 2, 1, 0), (None, 2, 0, 0, 1, 1), ("X", 1, 0, 0, 1, 0)],
        lookup_requests=[
            make_request_row(3, [None, "00000123", "1111-1111", A, B, C], "x"),
            make_request_row(2, [int(C), C]),
            make_request_row(1, [C], "X", received=1),
            make_request_row(4, [], "idle"),
        ],
        addresses=[address(A)],
        invalid_codes=[(B,), (B,), ("00000123",)],
    )


def test_reconciliation_assigns_first_matching_outcome(check):
    results = {
        "a": {"cep": "z"},
        "b": {"cep": "a"},
        "c": {"cep": "c"},
        "d": {},
        "e": {},
        "f": 500,
    }
    responses = [
        response(n, code, result) for n, (code, result) in enumerate(results.items())
    ]
    check(
        "reconcile_listed_codes",
        [
            ("a", 2, "z", "stored"),
            ("b", 1, "a", "stored_as_other"),
            ("c", 1, "c", "address_unwritten"),
            ("d", 1, None, "invalid"),
            ("e", 1, None, "invalid_unwritten"),
            ("f", 1, None, "failed"),
            ("g", 1, None, "never_asked"),
        ],
        lookup_requests=[
            make_request_row(1, [*"aabcdefg", None, "None"]),
            make_request_row(2, ["a"]),
        ],
        directory_responses=[
            *responses,
            response(-1, "e", {"cep": "a"}),
            response(9, "b", 503, 5),
        ],
        addresses=[address("a")],
        invalid_codes=[("a",), ("c",), ("d",), ("d",)],
    )


def test_retry_queue_only_includes_codes_without_successful_response(check):
    check(
        "retry_queue",
        [
            (A, 3, timestamp_at(0), timestamp_at(5), None, True),
            (D, 1, timestamp_at(0), timestamp_at(0), 200, False),
        ],
        directory_responses=[
            *(response(9, A, 429), response(2, A, None, 5), response(1, A, 500, 5)),
            *(
                response(3, B, {}),
                response(4, B, 500, 9),
                response(5, C, 500),
                response(6, D, 200),
            ),
        ],
        addresses=[address(C)],
        invalid_codes=[(A,), (A,)],
    )


def test_provider_audit_allows_call_interval_of_exactly_one_second(check):
    calls = [(429, 0), ({"cep": A}, 1), (500, 1.999999), (None, 3), ({}, 3), (429, 9)]
    responses = [response(n, A, *call) for n, call in enumerate(calls)]
    expected = [
        (1, timestamp_at(0), 6, 1, 1, 4, 2, 2, 2),
        (2, timestamp_at(0.5), 1, 0, 1, 0, 0, 0, 0),
    ]
    responses = [*reversed(responses), response(9, A, {}, 0.5, run=2)]
    check("provider_run_audit", expected, directory_responses=responses)


def test_reverting_street_name_creates_new_version(check):
    streets = ["Um", "None", None, "Um"]
    responses = [
        response(n, B, {"cep": A, "logradouro": s}, n // 2)
        for n, s in enumerate(streets)
    ]
    expected = [
        (A, 1, "Um", None, None, timestamp_at(0), timestamp_at(0), 1),
        (A, 2, None, None, None, timestamp_at(0), timestamp_at(1), 2),
        (A, 3, "Um", None, None, timestamp_at(1), None, 1),
    ]
    check(
        "address_history",
        expected,
        directory_responses=[*responses, response(9, A, {})],
    )


def test_profile_patterns_count_code_points_and_preserve_non_ascii_characters(check):
    check(
        "source_code_profile",
        [
            ("deliveries", "Aé-9１", 3, 2, 0.75),
            ("deliveries", None, 1, 0, 0.25),
            ("accounts", "📦" * 20, 1, 1, 1 / 3),
            ("accounts", "long", 1, 1, 1 / 3),
            ("accounts", "", 1, 1, 1 / 3),
            ("pickup_points", "-9", 1, 1, 1.0),
        ],
        deliveries=deliveries("aé-1１", "Zé-0１", None),
        accounts=[(1, "📦" * 20), (2, "x" * 21), (3, "")],
        pickup_points=[(1, "", -1)],
    )


def test_code_both_stored_and_invalid_counts_as_resolved(check):
    statuses = [
        ("resolved", 3, 1),
        ("invalid", 1, 1),
        ("pending", 2, 2),
        ("no_code", 2, 0),
    ]
    check(
        "source_coverage",
        [
            ("deliveries", status, row_count, code_count, row_count / 8)
            for status, row_count, code_count in statuses
        ],
        deliveries=deliveries(A, "11111-111", B, C, D, None, "999"),
        addresses=[address(A)],
        invalid_codes=[(A,), (B,), (B,), (None,), ("33333-333",)],
    )


def test_top_100_invalid_codes_break_ties_by_ascending_code(check):
    codes = [f"{50_000_000 + n}" for n in range(101)]
    expected = [
        ("deliveries", codes[100], 1, 3, 2, 2),
        ("accounts", codes[100], 1, 1, 1, 2),
    ]
    expected += [
        ("deliveries", code, n + 2, 1, 1, 1) for n, code in enumerate(codes[:99])
    ]
    expected += [("pickup_points", codes[99], 1, 1, 1, 2)]
    check(
        "top_invalid_codes",
        expected,
        deliveries=deliveries("50000-100", *codes, A),
        accounts=[(1, codes[100])],
        pickup_points=[(1, "", int(codes[99]))],
        addresses=[address(A)],
        invalid_codes=[(code,) for code in (*codes, *codes, A)],
    )


def test_origins_with_equal_entry_counts_share_a_rank(check):
    entries = [
        (A, "x", 1),
        (A, "x", 1),
        (None, "X", 1),
        (B, "X", 1),
        (A, None, 1),
        (B, "x", 3),
    ]
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    check(
        "invalid_codes_by_origin",
        [
            ("x", january, 2, 1, 2, 0.4, 1),
            ("X", january, 2, 1, 2, 0.4, 1),
            (None, january, 1, 1, 1, 0.2, 3),
            ("x", march, 1, 1, 3, 1.0, 1),
        ],
        invalid_codes=[
            (code, origin, date(2023, month, 31)) for code, origin, month in entries
        ],
    )


def test_daily_growth_groups_by_local_date_and_fills_gaps(check):
    counts = [(1, 0, 0, 1, 0), (1, 1, 0, 2, 0), (0, 0, 0, 2, 0), (0, 0, 2, 2, 2)]
    check(
        "dimension_growth_daily",
        [(date(2023, 10, day), *row) for day, row in enumerate(counts, 1)],
        addresses=[
            address(A, **stamp(2, "02:59:59.999999")),
            address(B, **stamp(2, "03:00:00.000000"), openstreetmap_flag=True),
        ],
        invalid_codes=[stamp(5, "24:00:00.000000"), stamp(5, "12:00:00")],
    )


def test_audit_reports_multiple_violations_per_row_and_uses_inclusive_bounds(check):
    city_fields = {"city": "Tibergo", "state": "MG"}
    check(
        "dimension_audit",
        [
            *(
                ("null_key", None, 2),
                ("repeated_key", "x", 2),
                ("in_both_tables", "x", 2),
            ),
            *(
                ("malformed_key", "x", 3),
                ("no_place", "x", 1),
                ("no_coordinates", "x", 1),
            ),
            *(("outside_country", B, 1), ("half_coordinates", C, 1)),
        ],
        addresses=[
            address(A, 6, -74, **city_fields),
            address(B, 6.000000001, **city_fields),
            address(C, 0, None, **city_fields),
            address("x", city="", state="MG"),
        ],
        invalid_codes=[(None,), (None,), ("x",), ("x",), (D,)],
    )


def test_completeness_distinguishes_null_group_keys_from_subtotals(check):
    address_fields = {"street": " ", "district": "", "openstreetmap_flag": True}
    check(
        "dimension_completeness",
        [
            ("city", None, None, 1, 1, 0, 1, 1, 1.0),
            ("city", None, "", 1, 0, 1, 0, 0, 0.0),
            ("state", None, None, 2, 1, 1, 1, 1, 0.5),
            ("total", None, None, 2, 1, 1, 1, 1, 0.5),
        ],
        addresses=[
            address(A, 999, **address_fields),
            address(B, 0, None, city="", district="Centro"),
        ],
    )


def test_stale_fields_treat_directory_null_tokens_as_null(check):
    check(
        "stale_address_fields",
        [
            (A, "street", "Um", "UM"),
            (A, "district", "", None),
            (A, "city", None, "Tibergo"),
        ],
        addresses=[address(A, street="Um", district=""), address(B, street="Dois")],
        postal_directory=[(A, "UM", "None", "None", "Tibergo")] * 2 + [(C, "Três")],
    )


def test_exactly_twice_the_baseline_is_not_a_spike(check):
    # Each case: channel, day offset, bad and good delivery counts, expected baseline and spike flag.
    cases = [
        ("twice", 0, 1, 2, None, False),
        ("twice", 1, 10, 5, 1 / 3, False),
        (None, 0, 1, 2, None, False),
        (None, 14, 10, 4, 1 / 3, True),
        ("few", 0, 0, 1, None, False),
        ("few", 1, 9, 0, 0.0, False),
        ("few", 16, 10, 0, None, False),
    ]
    rows = [
        {"postal_code": code, "channel": channel, "created_at": timestamp_at(day * DAY)}
        for channel, day, bad_count, good_count, _, _ in cases
        for code in [B, None] * (bad_count // 2)
        + [""] * (bad_count % 2)
        + [A] * good_count
    ]
    expected = [
        (
            channel,
            date(2023, 10, 1 + day),
            bad_count + good_count,
            bad_count,
            bad_count / (bad_count + good_count),
            *spike_fields,
        )
        for channel, day, bad_count, good_count, *spike_fields in cases
    ]
    dimension_tables = {"addresses": [address(A)], "invalid_codes": [(A,), (B,)]}
    check(
        "bad_code_spikes", expected, deliveries=deliveries(*rows, B), **dimension_tables
    )


def test_address_ingested_at_delivery_load_time_counts_as_known(check):
    arrivals = [(A, -HOUR), (A, -HOUR / 2), (A, 0), (B, 12 * HOUR), (None, 9 * DAY)]
    check(
        "resolution_lag",
        [
            (date(2023, 10, 1), 1, 2, 0, 0.75, 1.0),
            (date(2023, 10, 2), 0, 0, 1, None, None),
        ],
        deliveries=deliveries(
            *({"postal_code": c, "loaded_at": timestamp_at(s)} for c, s in arrivals)
        ),
        addresses=[address(A, **stamp(1))],
    )


def test_account_in_two_districts_counts_once_at_city_level(check):
    orders = [(A, 7), (A, None), (B, 7), (B, 8), (C, 9)]
    check(
        "deliveries_by_place",
        [
            ("district", "MG", None, None, 2, 1, 1),
            ("district", "MG", None, "", 2, 1, 2),
            ("city", "MG", None, None, 4, 2, 2),
            ("state", "MG", None, None, 4, 2, 2),
            ("total", None, None, None, 4, 2, 2),
        ],
        deliveries=deliveries(
            *({"postal_code": c, "account_id": n} for c, n in orders)
        ),
        addresses=[address(A, state="MG"), address(B, state="MG", district="")],
    )


def test_corrections_rank_by_usage_count_then_code(check):
    stored_codes = [
        "12345670",
        "12345671",
        "12345679",
        "21345678",
        "32145678",
        "1234567",
    ]
    check(
        "suggest_code_corrections",
        [
            ("12345678", "21345678", 1, "transposition", 2),
            ("12345678", "12345679", 2, "substitution", 1),
            ("12345678", "12345670", 3, "substitution", 0),
        ],
        addresses=list(map(address, stored_codes)),
        invalid_codes=[("12345678",), ("12345678",), ("12345670",), (D,)],
        deliveries=deliveries("21345-678", "12345679", *["32145678"] * 3),
    )


def test_recovery_uses_first_stored_code_in_note_and_skips_all_zero_prefix(check):
    notes = ["00000-123 ou 01310-100", f"{D} 22.222-222 {A}", f"9{B}", None]
    rows = [{"note": note, "account_id": 1} for note in notes] + [
        {"account_id": 2},
        {},
        B,
    ]
    check(
        "recover_missing_codes",
        [(0, "01310100", "note"), (1, B, "note"), (2, A, "account"), (3, A, "account")]
        + [(4, None, "none"), (5, None, "none")],
        deliveries=deliveries(*rows),
        accounts=[(1, "11111-111"), (2, "123")],
        addresses=list(map(address, ["00000123", "01310100", A, B])),
    )


def test_nearest_code_stays_within_sector_and_breaks_ties_by_lower_code(check):
    check(
        "nearest_stored_code",
        [
            ("11111015", "11111010", 5, "Low", None),
            ("11111999", "11111020", 979, None, "MG"),
            (B, None, None, None, None),
        ],
        deliveries=deliveries("11111015", "11111999", "11111010", B),
        addresses=[
            address("11111010", city="Low"),
            address("11111020", state="MG"),
            *map(address, ["11112000", "22222-222"]),
        ],
    )


def test_canonical_city_names_break_frequency_ties_lexicographically(check):
    cities = [
        ("MG", "Uba"),
        ("MG", "Ubá"),
        ("MG", "Ubá"),
        (None, "uba"),
        (None, "UBÁ"),
        (None, " "),
    ]
    check(
        "canonical_city_names",
        [
            ("MG", "Uba", "Ubá", 1, 2),
            ("MG", "Ubá", "Ubá", 2, 2),
            (None, "uba", "UBÁ", 1, 2),
            (None, "UBÁ", "UBÁ", 1, 2),
        ],
        addresses=[
            address(str(n), state=s, city=city) for n, (s, city) in enumerate(cities)
        ],
    )


def test_code_ranges_split_only_when_city_changes(check):
    cities = {A: "Ubá", "12000000": "", "15-00000": "Ipa", B: "UBA", C: "Ipa", D: "uba"}
    check(
        "city_code_ranges",
        [(A, B, "mg", "uba", 2), (C, C, "mg", "ipa", 1), (D, D, "mg", "uba", 1)],
        addresses=[
            address(code, state="MG", city=city) for code, city in cities.items()
        ],
    )


def test_geocoder_queries_preserve_separators_and_match_exactly(check):
    check(
        "geocoder_worklist",
        [(A, f"{A}  None"), (B, f"{B} Um ")],
        postal_directory=[
            (A, None, None, None, "None"),
            (B, "Um"),
            (B, "Um"),
            (C, "Um"),
            (D,),
        ],
        gazetteer=[(f"{B} Um", 1, 0.0, 0.0), (f"{C} Um ", 1, 0.0, 0.0)],
        addresses=[address(D)],
    )


def test_folded_matches_order_by_rank_then_text(check):
    ranks = {f"{A} SE": 3, f"{A} se": 2, f"{A} Sé": 2, f"{B} Sé ": 9, f"{B} se": 1}
    check(
        "geocode_folded_matches",
        [(A, f"{A} Sé", 2, 2.0, 0.0)],
        postal_directory=[(A, "Sé"), (A, "Sé"), (B, "Sé"), (C, "Sé")],
        gazetteer=[(*entry, float(n), 0.0) for n, entry in enumerate(ranks.items())],
    )


def test_imputation_uses_longest_prefix_and_interpolated_median(check):
    latitudes = {"11111110": -10, "11111112": -11, "11190000": -30, "1111111": -20}
    check(
        "impute_coordinates",
        [
            (A, "1111111", 2, -10.5, -50.0),
            ("11100000", "111", 3, -11.0, -50.0),
            ("11200000", None, 0, None, None),
        ],
        addresses=[
            *(address(code, latitude) for code, latitude in latitudes.items()),
            *(address(A, 0, 0), address("11100000", -9, None), address("11200000")),
        ],
    )


def test_invalid_top_geocoder_hit_does_not_fall_back_to_next_rank(check):
    latitudes = {A: "-10", B: "-10", C: "-10", D: "-10,0"}
    hits = [
        (A, 2, -10.009),
        (A, 3, -10.0),
        (B, 1, -10.0089),
        (C, 1, 50.0),
        (C, 2, -20.0),
    ]
    check(
        "coordinate_disagreement",
        [(A, 2, 0.009 * KM_PER_DEGREE)],
        postal_directory=[
            (c, *[None] * 5, latitude, "-50") for c, latitude in latitudes.items()
        ]
        * 2,
        gazetteer=[
            (f"{c}  ", rank, latitude, -50.0)
            for c, rank, latitude in [*hits, (D, 1, -20.0)]
        ],
    )


def test_accuracy_requires_three_distinct_deliveries_with_valid_coordinates(check):
    drop_latitudes = {
        C: [-10.0, -10.0, 999.0],
        A: [-10.0, -10.002, -10.004, -30.0],
        B: [-10.011] * 3,
    }
    rows = [
        {"postal_code": code, "drop_latitude": latitude, "drop_longitude": -50.0}
        for code, latitudes in drop_latitudes.items()
        for latitude in latitudes
    ]
    check(
        "coordinate_accuracy",
        [(None, False, 2, 7 * KM_PER_DEGREE, 1)],
        deliveries=deliveries(*rows),
        addresses=[address(code, -10) for code in drop_latitudes],
    )


def test_outliers_exceed_absolute_and_city_relative_distance_thresholds(check):
    latitudes_by_city = {
        "far": [-10, -10.01, -10.02, -10.04, -10.05, -11.03],
        "near": [-10, -10, -10, -10, -10.089],
        "wide": [-9, -10, -10, -11, -14.9],
        "small": [-10, -10, -10, -20],
    }
    check(
        "coordinate_outliers",
        [("far5", "MG", "far", False, KM_PER_DEGREE, 0.02 * KM_PER_DEGREE)],
        addresses=[
            address(f"{city}{n}", latitude, state="MG", city=city)
            for city, latitudes in latitudes_by_city.items()
            for n, latitude in enumerate(latitudes)
        ],
    )


def test_state_flows_are_directional_and_averaged_over_deliveries(check):
    routes = [(A, B), (A, B), (A, C), (B, A), (A, A), (A, D), (None, A)]
    check(
        "state_flow_distances",
        [
            ("MG", None, 3, 2, 2 * KM_PER_DEGREE, 4 * KM_PER_DEGREE),
            (None, "MG", 1, 1, KM_PER_DEGREE, KM_PER_DEGREE),
            ("MG", "MG", 1, 1, 0.0, 0.0),
        ],
        deliveries=deliveries(
            *({"sender_code": s, "postal_code": d} for s, d in routes)
        ),
        addresses=[
            address(A, -10, state="MG"),
            address(B, -11),
            address(C, -14),
            address(D),
        ],
    )
