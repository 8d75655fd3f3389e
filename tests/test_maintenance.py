import json
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import pytest

from cepmill import schemas
from cepmill.dataset import DataSet
from cepmill.maintenance.addresses import (
    apply_geocoder_coordinates,
    preload_directory,
    upsert_addresses,
)
from cepmill.maintenance.directory import merge_responses
from cepmill.maintenance.invalid_codes import deduplicate_invalid_codes, revalidate
from cepmill.maintenance.snapshots import publish_snapshot
from cepmill.skew.limits import ROWS_PER_TASK
from cepmill.sources.tables import ParquetTable
from tests.support import (
    timestamp_at,
    make_df,
    max_partition_rows,
    session_settings,
    make_small_lookups,
    values,
)

JOBS = {
    "preload": (
        "addresses",
        lambda table, dataset: preload_directory(table, dataset.lookups()),
    ),
    "upsert": (
        "addresses",
        lambda table, dataset: upsert_addresses(
            table, dataset["accounts"], "cep", dataset.lookups()
        ),
    ),
    "upgrade": (
        "addresses",
        lambda table, dataset: apply_geocoder_coordinates(table, dataset["gazetteer"]),
    ),
    "merge": (
        "postal_directory",
        lambda table, dataset: merge_responses(table, dataset["directory_responses"]),
    ),
    "compact": (
        "invalid_codes",
        lambda table, dataset: deduplicate_invalid_codes(table),
    ),
}


@pytest.mark.parametrize("table_name, job", JOBS.values(), ids=JOBS)
def test_maintenance_jobs_are_idempotent(spark, awkward_dir, table_name, job):
    dataset = DataSet(spark, awkward_dir)
    table = dataset.copy_of(table_name)
    job(table, dataset)
    first_run_rows = values(table.read(), "*")
    assert first_run_rows != values(dataset[table_name], "*")
    job(table, dataset)
    assert values(table.read(), "*") == first_run_rows


def test_revalidation_recovers_from_failure_between_writes(spark, dimension):
    entries = [("01310100",), ("01310100",), ("99999999",), ("99999999",), (None,)]
    invalid_table = dimension.invalid
    address_table = dimension.addresses
    lookups = make_small_lookups(spark)
    invalid_table.append(make_df(spark, schemas.INVALID_CODES_SCHEMA, entries))
    with mock.patch.object(
        invalid_table, "replace", side_effect=OSError
    ), pytest.raises(OSError):
        revalidate(invalid_table, address_table, lookups)
    assert invalid_table.read().count() == 5

    outcomes = values(
        revalidate(invalid_table, address_table, lookups), "outcome", "removed_rows"
    )
    assert outcomes == [("already_stored", 2), ("still_invalid", 0)]
    assert values(revalidate(invalid_table, address_table, lookups), "outcome") == [
        "still_invalid"
    ]
    assert values(address_table.read(), "zipcode") == ["01310100"]
    assert values(invalid_table.read(), "zipcode") == [None, "99999999", "99999999"]


def test_republishing_overwrites_snapshot(spark, tmp_path):
    rows = [
        {"zipcode": f"0{day}", "state": state, "ingestion_date": date(2023, 1, day)}
        for day, state in enumerate([None, "", "SP", "RJ"], 1)
    ]
    addresses_df = make_df(spark, schemas.ADDRESSES_SCHEMA, rows)
    path = str(tmp_path / "snapshot")
    publish_snapshot(addresses_df, datetime(2024, 1, 1, tzinfo=timezone.utc), path)
    snapshot = publish_snapshot(
        addresses_df, datetime(2023, 1, 4, tzinfo=timezone.utc), path
    )

    assert values(snapshot.read(), "zipcode", "state") == [
        ("01", None),
        ("02", ""),
        ("03", "SP"),
    ]
    (location,) = snapshot.locations()
    partition_dirs = sorted(
        entry.name for entry in Path(location).iterdir() if entry.is_dir()
    )
    assert partition_dirs == ["state_folder=SP", "state_folder=no-state"]


def test_large_directory_merge_bounds_partition_size(spark, tmp_path):
    # Synthetic records and responses. Every fourth code is withdrawn, and the last 400 are not stored.
    codes = [f"{number:08d}" for number in range(2400)]
    table = ParquetTable(
        spark, str(tmp_path / "directory"), schemas.POSTAL_DIRECTORY_SCHEMA
    )
    table.append(
        make_df(
            spark,
            schemas.POSTAL_DIRECTORY_SCHEMA,
            [(c, "Rua Velha") for c in codes[:2000]],
        )
    )
    responses = [
        {
            "response_id": n,
            "zipcode": code,
            "http_status": 200,
            "body": json.dumps(
                {"cep": code, "logradouro": "Rua Nova"} if n % 4 else {}
            ),
            "fetched_at": timestamp_at(n),
        }
        for n, code in enumerate(codes)
    ]
    settings = {ROWS_PER_TASK: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        changes_df = merge_responses(
            table, make_df(spark, schemas.DIRECTORY_RESPONSES_SCHEMA, responses)
        )
    expected = [
        (code, "updated" if n % 4 else "deleted") for n, code in enumerate(codes[:2000])
    ]
    expected += [(code, "inserted") for n, code in enumerate(codes[2000:]) if n % 4]
    assert values(changes_df, "zipcode", "outcome") == expected
    assert values(table.read(), "zipcode") == [
        code for n, code in enumerate(codes) if n % 4
    ]
    assert max_partition_rows(changes_df) <= 100
