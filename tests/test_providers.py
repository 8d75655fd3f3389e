"""Tests using fake providers, which make no network requests and log their calls to a file."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from cepmill import (
    Pace,
    Providers,
    refresh_lists,
    refresh_requests,
    refresh_table,
    refresh_with_providers,
    schemas,
)
from cepmill.functions.instants import system_clock
from cepmill.logs.calls import audit_runs, find_failed_lookups
from cepmill.maintenance.directory import merge_responses
from cepmill.sources.providers import open_directory_log, fetch_directory
from cepmill.sources.tables import ParquetTable
from tests.support import make_single_column_df, make_requests_df, values

FAST_RATE_LIMIT = Pace(calls_per_second=10_000, workers=2)


def with_call_log(log_path: Path, provider):
    def logged_provider(key: str):
        with log_path.open("a") as log_file:
            log_file.write(f"{key}\n")
        return provider(key)

    return logged_provider


def read_call_log(log_path: Path) -> list[str]:
    return sorted(log_path.read_text().splitlines())


def test_rate_limit_is_enforced_across_workers(spark, tmp_path):
    log = open_directory_log(spark, str(tmp_path / "log"))
    codes_df = spark.range(60).select(col("id").cast("string").alias("zipcode"))
    fetch_directory(
        codes_df, lambda code: (200, "{}"), log, Pace(calls_per_second=40, workers=4)
    )
    timestamps = [
        fetched_at.timestamp() for fetched_at in values(log.read(), "fetched_at")
    ]
    assert len(timestamps) == 60
    # 21 calls span 20 rate-limit intervals, minus a tolerance for the first call starting late.
    assert (
        min(end - start for start, end in zip(timestamps, timestamps[20:])) >= 16 / 40
    )


def make_crashing_provider(log_path: Path, crash_on_call: int):
    """Return a provider that kills its worker process, without cleanup, on the given call."""

    def provider(code: str):
        if len(log_path.read_text().splitlines()) == crash_on_call:
            os._exit(1)
        return 200, "{}"

    return with_call_log(log_path, provider)


def test_restart_repeats_only_in_flight_call(spark, tmp_path):
    log_path = str(tmp_path / "log")
    rate_limit = Pace(10_000, workers=1, seconds_per_commit=0.005)
    codes_df = spark.range(200).select(
        (col("id") % 100).cast("string").alias("zipcode")
    )
    provider = make_crashing_provider(tmp_path / "calls", 90)
    with pytest.raises(Exception, match="exited unexpectedly"):
        fetch_directory(
            codes_df, provider, open_directory_log(spark, log_path), rate_limit
        )

    log = open_directory_log(spark, log_path)
    assert fetch_directory(codes_df, provider, log, rate_limit) == 11
    assert len(read_call_log(tmp_path / "calls")) == 101
    assert values(log.table.read(), "zipcode") == sorted(map(str, range(100)))


def test_retried_task_skips_persisted_calls(spark, tmp_path, monkeypatch):
    codes_df = make_single_column_df(spark, "zipcode string", *"abcde")
    collect = type(codes_df).collect
    monkeypatch.setattr(
        type(codes_df), "collect", lambda df: collect(df) and collect(df)
    )
    log = open_directory_log(spark, str(tmp_path / "log"))
    fetch_directory(
        codes_df,
        with_call_log(tmp_path / "calls", lambda code: (500, "")),
        log,
        FAST_RATE_LIMIT,
    )
    assert (
        read_call_log(tmp_path / "calls")
        == values(log.read(), "zipcode")
        == list("abcde")
    )


def test_downstream_jobs_can_read_fetched_response_log(spark, dimension, tmp_path):
    responses = {
        "1": (200, '{"cep": "1", "bairro": "Centro"}'),
        "2": (200, "{}"),
        "3": (429, ""),
    }
    log = open_directory_log(spark, str(tmp_path / "log"))
    for _ in range(2):
        fetch_directory(
            make_single_column_df(spark, "zipcode string", *responses),
            responses.get,
            log,
            FAST_RATE_LIMIT,
        )

    assert len(set(values(log.read(), "response_id"))) == 4
    run_counts = values(
        audit_runs(log.read()), "calls", "found", "not_found", "throttled"
    )
    assert run_counts == [(1, 0, 0, 1), (3, 1, 1, 1)]
    failed_df = find_failed_lookups(
        log.read(), dimension.addresses.read(), dimension.invalid.read()
    )
    assert values(failed_df, "zipcode", "attempts") == [("3", 2)]
    directory_table = ParquetTable(
        spark, str(tmp_path / "directory"), schemas.POSTAL_DIRECTORY_SCHEMA
    )
    merge_responses(directory_table, log.read())
    assert values(directory_table.read(), "zipcode", "district") == [("1", "Centro")]


def test_list_refresh_fetches_raw_codes_and_resolves_previously_invalid_code(
    spark, dimension, tmp_path
):
    code_added_marker = tmp_path / "opened"

    def fake_directory(code: str):
        is_known = code_added_marker.exists() and code.replace("-", "") == "10000000"
        return 200, json.dumps({"cep": "10000000"} if is_known else {})

    logged_directory = with_call_log(tmp_path / "codes", fake_directory)
    providers = Providers(
        logged_directory, lambda text: None, str(tmp_path / "answers"), FAST_RATE_LIMIT
    )
    source_df = make_single_column_df(spark, "cep string", "10000000")
    assert (
        refresh_table(source_df, "cep", "p.d.t", providers, dimension).new_invalid == 1
    )

    code_added_marker.touch()
    body = {
        "tabela_origem": "list",
        "ceps": [10000000, "10000-000", " 7", " 7", None, "None"],
    }
    requests_df = make_requests_df(spark, body).withColumn(
        "received_at", lit(system_clock())
    )
    report = refresh_lists(requests_df, providers, dimension)
    assert (report.total_codes, report.new_addresses, report.failed_codes) == (6, 1, 0)
    origins = values(dimension.invalid.read(), "zipcode", "table_origin")
    assert origins == [(" 7", "list"), ("10000000", "p.d.t")]

    refresh_requests(requests_df, {"t": source_df}, providers, dimension)
    assert read_call_log(tmp_path / "codes") == [
        " 7",
        "10000-000",
        "10000000",
        "10000000",
    ]


def test_only_failed_lookups_stay_pending_and_are_retried(spark, dimension, tmp_path):
    recovery_marker = tmp_path / "recovered"

    def fake_directory(code: str):
        if code == "30000000" and not recovery_marker.exists():
            raise TimeoutError
        return 200, (
            "{}"
            if code == "20000000"
            else json.dumps({"cep": code, "logradouro": "Rua"})
        )

    def fake_geocoder(query_text: str):
        if query_text.startswith("4") and not recovery_marker.exists():
            raise TimeoutError
        return None if query_text.startswith("3") else (-20, -45)

    source_df = make_single_column_df(
        spark, "cep string", *(f"{n}0000000" for n in (1, 1, 2, 3, 4))
    )
    providers = Providers(
        with_call_log(tmp_path / "codes", fake_directory),
        with_call_log(tmp_path / "texts", fake_geocoder),
        str(tmp_path / "answers"),
        FAST_RATE_LIMIT,
    )
    report = refresh_with_providers(source_df, "cep", "p.d.t", providers, dimension)
    assert report.failed_codes == 2
    assert values(dimension.addresses.read(), "zipcode") == ["10000000"]
    assert values(dimension.invalid.read(), "zipcode", "table_origin") == [
        ("20000000", "p.d.t")
    ]

    recovery_marker.touch()
    refresh_with_providers(source_df, "cep", "p.d.t", providers, dimension)
    flags = values(dimension.addresses.read(), "zipcode", "openstreetmap_flag")
    assert flags == [("10000000", True), ("30000000", False), ("40000000", True)]
    assert [code[0] for code in read_call_log(tmp_path / "codes")] == list("12334")
    assert [text[0] for text in read_call_log(tmp_path / "texts")] == list("1344")


def test_unserializable_response_fails_only_its_own_code(spark, tmp_path):
    responses = {
        "1": (200, "{}"),
        "2": (200, {"not": "text"}),
        "3": (200, "\ud800"),
        "4": None,
    }
    log = open_directory_log(spark, str(tmp_path / "log"))
    fetch_directory(
        make_single_column_df(spark, "zipcode string", *responses),
        responses.get,
        log,
        FAST_RATE_LIMIT,
    )
    calls_df = log.read().withColumn("failed", isnotnull("failure"))
    assert values(calls_df, "body", "failed") == [(None, True)] * 3 + [("{}", False)]


@pytest.mark.parametrize("limits", [{"calls_per_second": 0}, {"workers": 0}])
def test_rate_limit_settings_must_be_positive(limits):
    with pytest.raises(ValueError):
        Pace(**limits)
