import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from cepmill import (
    Dimension,
    Lookups,
    refresh_lists,
    refresh_requested_tables,
    refresh_requests,
    refresh_responses,
    refresh_schedule,
    refresh_table,
    refresh_table_in_batches,
    schemas,
)
from cepmill.dataset import as_of_clock
from cepmill.plans.routing import write_enriched_deliveries
from cepmill.reports.sources import count_unreachable
from tests.support import (
    timestamp_at,
    make_single_column_df,
    make_df,
    make_requests_df,
    make_small_lookups,
    values,
)

KNOWN_CODES = ["01310100", "20040020", "30130010"]


@pytest.fixture
def lookups(spark):
    return make_small_lookups(spark)


@pytest.fixture
def source(spark):
    return make_single_column_df(
        spark,
        "cep string",
        "1310100",
        "01310-100",
        *KNOWN_CODES,
        "99999999",
        "\\N",
        None
    )


def read_stored_codes(dimension) -> tuple[list, list]:
    addresses_df = dimension.addresses.read()
    invalid_df = dimension.invalid.read()
    return values(addresses_df, "zipcode"), values(invalid_df, "zipcode")


def get_inserted_counts(report) -> tuple[int, int]:
    return report.new_addresses, report.new_invalid


def test_initial_load_inserts_addresses_and_rerun_is_idempotent(
    source, lookups, dimension
):
    report = refresh_table(source, "cep", "p.d.t", lookups, dimension, as_of_clock)
    columns = ("zipcode", "street", "latitude", "longitude", "openstreetmap_flag")
    assert values(dimension.addresses.read(), *columns) == [
        ("01310100", "Rua D'Ávila", Decimal("-23.56"), Decimal("-46.65"), True),
        ("20040020", None, None, Decimal("-43.17"), True),
        ("30130010", None, None, Decimal("-43.900000001"), False),
    ]
    assert values(dimension.invalid.read(), "*") == [
        ("99999999", "p.d.t", date(2024, 1, 2), "01:30:00.120000")
    ]
    summary = report.summary()
    assert (summary["total_codes"], *get_inserted_counts(report)) == (4, 3, 1)
    assert summary["end_time"].startswith("2024-01-02 01:3")
    assert summary["mean_seconds"] * 4 == pytest.approx(summary["elapsed_minutes"] * 60)

    rerun_report = refresh_table(source, "cep", "p.d.t", lookups, dimension)
    assert (
        get_inserted_counts(rerun_report) == (0, 0)
        and rerun_report.summary()["mean_seconds"] is None
    )
    assert read_stored_codes(dimension) == (KNOWN_CODES, ["99999999"])


def test_empty_source_creates_both_tables(spark, source, lookups, dimension):
    refresh_table(source.limit(0), "cep", None, lookups, dimension)
    for table in (dimension.addresses, dimension.invalid):
        assert spark.read.parquet(*table.locations()).dtypes == table.read().dtypes


def test_capped_runs_process_backlog_incrementally(source, lookups, dimension):
    refresh_table(source, "cep", None, lookups, dimension, cap=2)
    assert read_stored_codes(dimension) == (KNOWN_CODES[:2], [])
    refresh_table(source, "cep", None, lookups, dimension, cap=2)
    assert read_stored_codes(dimension) == (KNOWN_CODES, ["99999999"])


def test_strict_batching_counts_skipped_codes(source, lookups, dimension, tmp_path):
    def run_refresh(outbox_name: str):
        outbox_path = str(tmp_path / outbox_name)
        return refresh_table_in_batches(
            source, "cep", "p.d.t", lookups, dimension, outbox_path, cap=3, batch_size=2
        )

    assert run_refresh("first").pending_codes == 3
    assert run_refresh("second").pending_codes == 1
    assert read_stored_codes(dimension) == (KNOWN_CODES[:2], [])

    stored_dfs = dimension.addresses.read(), dimension.invalid.read()
    skipped_df = count_unreachable(
        {"t": source.toDF("raw_code")}, *stored_dfs, cap=3, batch_size=2
    )
    assert values(skipped_df, "fate", "codes") == [
        ("beyond_cap", 1),
        ("short_batch", 1),
    ]


def test_failure_between_writes_causes_no_data_loss_or_duplicates(
    source, lookups, dimension
):
    failing_table = mock.Mock(
        wraps=dimension.invalid, append=mock.Mock(side_effect=OSError)
    )
    with pytest.raises(OSError):
        refresh_table(
            source, "cep", None, lookups, replace(dimension, invalid=failing_table)
        )
    assert read_stored_codes(dimension) == (KNOWN_CODES, [])
    assert get_inserted_counts(
        refresh_table(source, "cep", None, lookups, dimension)
    ) == (0, 1)
    assert get_inserted_counts(
        refresh_table(source, "cep", None, lookups, dimension)
    ) == (0, 0)


def test_dimension_supports_catalog_tables(spark, source, lookups):
    dimension = Dimension.in_catalog(
        spark, "default.address_table", "default.invalid_table"
    )
    refresh_table(source, "cep", None, lookups, dimension, cap=1)
    assert get_inserted_counts(
        refresh_table(source, "cep", None, lookups, dimension)
    ) == (2, 1)
    assert values(spark.table("default.address_table"), "zipcode") == KNOWN_CODES


def test_list_codes_are_looked_up_without_normalization(spark, lookups, dimension):
    dimension.invalid.append(
        make_df(spark, schemas.INVALID_CODES_SCHEMA, [("20040020", "old")])
    )
    requests_df = make_requests_df(
        spark,
        {
            "tabela_origem": "first",
            "ceps": ["01310-100", 20040020, None, "None", "01310-100"],
        },
        "{made-up broken body",
        {"tabela_origem": "None", "ceps": ["01310-100", ""]},
    )
    report = refresh_lists(requests_df, lookups, dimension)
    assert (report.total_codes, *get_inserted_counts(report)) == (7, 1, 2)
    assert values(dimension.addresses.read(), "zipcode") == ["20040020"]
    origins = values(dimension.invalid.read(), "zipcode", "table_origin")
    assert origins == [("", None), ("01310-100", "first"), ("20040020", "old")]
    assert get_inserted_counts(refresh_lists(requests_df, lookups, dimension)) == (0, 0)


def test_scheduled_refresh_reports_rejected_sources(
    spark, source, lookups, dimension, caplog
):
    tables = {
        "t": source,
        "p.other.t": make_df(spark, "n bigint, f double", [(99999999, 1.0)]),
    }
    entries = [
        ("cep", "d", "t"),
        ("n", "other", "t"),
        ("f", "other", "t"),
        ("x", "d", "t"),
    ]
    rows = [
        (n, c, "p", d, t, -n)
        for n, (c, d, t) in enumerate([*entries, ("cep", "d", "t; --")])
    ]
    specs_df = make_df(spark, schemas.SOURCE_SPECS_SCHEMA, rows)

    result = refresh_schedule(specs_df, tables, lookups, dimension)
    assert values(
        result.sources, "spec_id", "refusal", "new_addresses", "new_invalid"
    ) == [
        (0, None, 3, 0),
        (1, None, 0, 1),
        (2, "the column is neither text nor integer", 0, 0),
        (3, "no such column", 0, 0),
        (4, "no such table", 0, 0),
    ]
    assert caplog.text.count("refused") == 3
    assert values(dimension.invalid.read(), "table_origin") == ["p.other.t"]
    assert get_inserted_counts(
        refresh_schedule(specs_df, tables, lookups, dimension).report
    ) == (0, 0)


def test_inserts_are_counted_once_for_duplicate_source_specs(
    spark, source, lookups, dimension
):
    specs_df = make_df(
        spark,
        schemas.SOURCE_SPECS_SCHEMA,
        [(n, "cep", "p", "d", "t", n) for n in (1, 2)],
    )
    result = refresh_schedule(specs_df, {"t": source}, lookups, dimension)
    counts = values(result.sources, "spec_id", "distinct_codes", "new_addresses")
    assert counts == [(1, 4, 3), (2, 4, 0)]


def test_requests_for_unknown_tables_insert_no_rows(spark, lookups, dimension):
    spec = {"campo_cep": "cep", "projeto": "p", "dataset": "d", "nome_tabela": "t"}
    requests_df = make_requests_df(spark, {"tabela_bq": spec}, {"tabela_bq": spec})
    result = refresh_requested_tables(requests_df, {}, lookups, dimension)
    assert values(result.sources, "requests", "refusal") == [(2, "no such table")]
    assert read_stored_codes(dimension) == ([], [])


def test_batch_of_mixed_requests_matches_sequential_processing(
    spark, source, lookups, tmp_path
):
    spec = {"campo_cep": "cep", "projeto": "p", "dataset": "d", "nome_tabela": "t"}
    bodies = [
        {"tabela_origem": "early", "ceps": ["1", "01310100"]},
        {"tabela_bq": spec},
        {"tabela_origem": "late", "ceps": ["1", "2", "99999999"]},
    ]

    def process_batches(dir_name: str, batches: list[list]) -> tuple[list, list]:
        dimension = Dimension.in_folder(spark, str(tmp_path / dir_name))
        for batch in batches:
            requests_df = make_requests_df(spark, *batch)
            refresh_requests(
                requests_df, {"t": source}, lookups, dimension, as_of_clock
            )
        return values(dimension.addresses.read(), "*"), values(
            dimension.invalid.read(), "*"
        )

    assert process_batches("together", [bodies]) == process_batches(
        "in_turn", [[body] for body in bodies]
    )


def test_logged_errors_leave_codes_pending(spark, lookups, dimension, tmp_path):
    calls = [
        ("retired", 200, json.dumps({"cep": "current", "logradouro": "new"}), 5),
        ("current", 200, json.dumps({"cep": "current", "logradouro": "old"}), 1),
        ("unknown", 200, "{}", 1),
        ("unknown", 503, "{}", 2),
        ("failing", 429, "{}", 1),
    ]
    rows = [
        (n, 1, code, status, body, timestamp_at(t))
        for n, (code, status, body, t) in enumerate(calls)
    ]
    responses_df = make_df(spark, schemas.DIRECTORY_RESPONSES_SCHEMA, rows)

    refresh_responses(
        responses_df, lookups.gazetteer, dimension, str(tmp_path / "first")
    )
    assert values(dimension.addresses.read(), "zipcode", "street") == [
        ("current", "new")
    ]
    assert values(dimension.invalid.read(), "zipcode") == ["unknown"]
    assert values(spark.read.parquet(str(tmp_path / "first")), "zipcode") == ["failing"]
    rerun_report = refresh_responses(
        responses_df, lookups.gazetteer, dimension, str(tmp_path / "second")
    )
    assert (rerun_report.failed_codes, *get_inserted_counts(rerun_report)) == (1, 0, 0)


def test_unresolved_deliveries_are_quarantined_with_their_raw_code(spark, tmp_path):
    deliveries_df = make_df(
        spark,
        schemas.DELIVERIES_SCHEMA,
        [(1, 1, "1310100"), (2, 1, "?"), (3, 1, "5555")],
    )
    addresses_df = make_df(spark, schemas.ADDRESSES_SCHEMA, [("01310100", "Rua A")])
    output_path = tmp_path / "out"
    write_enriched_deliveries(
        deliveries_df,
        addresses_df,
        make_df(spark, schemas.INVALID_CODES_SCHEMA),
        str(output_path),
    )
    assert values(
        spark.read.parquet(str(output_path / "output=enriched")), "street"
    ) == ["Rua A"]
    quarantine_df = spark.read.parquet(str(output_path / "output=quarantine"))
    assert values(quarantine_df, "postal_code", "status") == [
        ("5555", "pending"),
        ("?", "no_code"),
    ]


def test_empty_postal_directory_warns_or_raises(spark, dimension, caplog):
    empty_dfs = make_df(spark, schemas.POSTAL_DIRECTORY_SCHEMA), make_df(
        spark, schemas.GAZETTEER_SCHEMA
    )
    source_df = make_single_column_df(spark, "cep string", "01310100")
    assert (
        refresh_table(
            source_df, "cep", None, Lookups(*empty_dfs), dimension
        ).new_invalid
        == 1
    )
    assert "the directory is empty" in caplog.text
    with pytest.raises(ValueError, match="the directory is empty"):
        Lookups(*empty_dfs, refuse_empty=True)
