"""Streaming tests covering late data, duplicates, restarts and replayed micro-batches."""

import json
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cepmill import Lookups, schemas
from cepmill.plans.queries import refresh_from_code_lists
from cepmill.streaming import deliveries, responses
from cepmill.streaming.arrivals import read_file_stream, replay
from cepmill.streaming.queries import stream_code_lists
from cepmill.streaming.refresh import start_list_refresh, start_table_refresh
from cepmill.streaming.trigger import Trigger
from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_single_column_df,
    make_df,
    make_small_lookups,
    values,
)

SECONDS_PER_WEEK = 7 * 86_400


class FileStreamHarness:
    """Writes one input file at a time and restarts the job from its checkpoint for each."""

    def __init__(self, spark, base_dir, schema, job):
        self._landing = base_dir / "landing"
        self._schema = schema
        self._job = job
        self._landing.mkdir()
        self._stream = read_file_stream(spark, str(self._landing), schema)
        self._trigger = Trigger(str(base_dir / "checkpoint"))

    def deliver(self, *rows) -> None:
        file_path = self._landing / f"{len(list(self._landing.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self._schema, rows), file_path)
        self._job(self._stream, self._trigger).awaitTermination()

    def deliver_and_crash(self, table, write_method: str, *rows) -> None:
        """Fail after the batch is written but before the checkpoint commit, forcing a replay."""
        original_write = getattr(table, write_method)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError

        write_patch = mock.patch.object(table, write_method, write_then_fail)
        with write_patch, pytest.raises(StreamingQueryException):
            self.deliver(*rows)


@pytest.fixture
def tables(spark) -> dict:
    return {
        "addresses": make_df(
            spark,
            schemas.ADDRESSES_SCHEMA,
            [{"zipcode": "01310100", "city": "Babandra"}],
        ),
        "invalid": make_df(
            spark, schemas.INVALID_CODES_SCHEMA, [("99999999",), ("99999999",), (None,)]
        ),
    }


def make_delivery_row(
    delivery_id: int,
    code: str | None,
    created_secs: float | None = 0,
    loaded_secs: float = 0,
) -> dict:
    timestamps = {
        "created_at": None if created_secs is None else timestamp_at(created_secs),
        "loaded_at": timestamp_at(loaded_secs),
    }
    return {"delivery_id": delivery_id, "postal_code": code, **timestamps}


@pytest.mark.parametrize("files", [1, 5])
def test_replay_emits_each_row_once_across_batches_and_restart(spark, tmp_path, files):
    batches = {}
    job_starts = []
    path = str(tmp_path / "numbers")

    def start_job(stream_df, trigger):
        job_starts.append(trigger)
        with_path_df = stream_df.select("id", "_metadata.file_path")
        return trigger.start(
            with_path_df,
            lambda batch_df, batch_id: batches.update(
                {batch_id: values(batch_df, "*")}
            ),
        )

    spark.range(100, numPartitions=files).write.parquet(path)
    replay(spark, path, "id long", start_job)
    assert sorted(batches) == [0, 1, 2] and len(job_starts) == 2
    ids, file_paths = zip(*sorted(sum(batches.values(), [])))
    assert ids == tuple(range(100))
    assert {path in file_path for file_path in file_paths} == {files > 1}


def test_running_stream_resolves_code_added_to_postal_directory(
    spark, dimension, tmp_path
):
    base_lookups = make_small_lookups(spark)
    directory_path = str(tmp_path / "directory")
    base_lookups.directory.write.parquet(directory_path)
    lookups = Lookups(spark.read.parquet(directory_path), base_lookups.gazetteer)
    landing_path = str(tmp_path / "landing")
    make_single_column_df(spark, "cep string", "01310100").write.parquet(landing_path)
    stream_df = read_file_stream(spark, landing_path, "cep string")
    trigger = Trigger(str(tmp_path / "checkpoint"), "200 milliseconds")
    query = start_table_refresh(stream_df, trigger, "cep", "p.d.t", lookups, dimension)
    try:
        query.processAllAvailable()
        make_df(spark, schemas.POSTAL_DIRECTORY_SCHEMA, [("02000002",)]).write.parquet(
            directory_path, "append"
        )
        make_single_column_df(spark, "cep string", "02000002").write.parquet(
            landing_path, "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(dimension.addresses.read(), "zipcode") == ["01310100", "02000002"]
    assert dimension.invalid.read().isEmpty()


def test_streaming_table_refresh_inserts_each_code_once(spark, dimension, tmp_path):
    job = partial(
        start_table_refresh,
        column="postal_code",
        origin="p.d.t",
        lookups=make_small_lookups(spark),
        dimension=dimension,
    )
    harness = FileStreamHarness(spark, tmp_path, schemas.DELIVERIES_SCHEMA, job)
    first_batch = make_delivery_row(1, "01310100"), make_delivery_row(2, "99999999")
    harness.deliver_and_crash(dimension.addresses, "append", *first_batch)
    harness.deliver(make_delivery_row(3, "1310100"), make_delivery_row(4, "20040020"))
    assert values(dimension.addresses.read(), "zipcode") == ["01310100", "20040020"]
    assert values(dimension.invalid.read(), "zipcode") == ["99999999"]


def test_invalid_code_keeps_origin_from_first_batch(spark, dimension, tmp_path):
    def make_request_row(request_id: int, origin: str) -> tuple:
        body = json.dumps({"tabela_origem": origin, "ceps": ["9"]})
        return request_id, "application/json", body, timestamp_at(-request_id)

    job = partial(
        start_list_refresh, lookups=make_small_lookups(spark), dimension=dimension
    )
    harness = FileStreamHarness(spark, tmp_path, schemas.LOOKUP_REQUESTS_SCHEMA, job)
    harness.deliver(
        make_request_row(1, "first"),
        (2, "application/json", "{made-up broken body", timestamp_at(0)),
    )
    harness.deliver(make_request_row(3, "sent earlier, arrived later"))
    assert values(dimension.invalid.read(), "zipcode", "table_origin") == [
        ("9", "first")
    ]


def test_deliveries_are_deduplicated_regardless_of_lateness(spark, tables, tmp_path):
    table = deliveries.enriched_table(spark, str(tmp_path / "out"))
    job = partial(deliveries.start_enrichment, **tables, table=table)
    harness = FileStreamHarness(spark, tmp_path, schemas.DELIVERIES_SCHEMA, job)
    first_row = make_delivery_row(1, "1310100")
    harness.deliver(first_row, first_row)
    harness.deliver_and_crash(
        table, "append", make_delivery_row(2, "99999999", None, 9 * SECONDS_PER_WEEK)
    )
    harness.deliver(
        first_row, make_delivery_row(3, None, -SECONDS_PER_WEEK, 10 * SECONDS_PER_WEEK)
    )
    expected = [(1, "resolved", "Babandra"), (2, "invalid", None), (3, "no_code", None)]
    assert values(table.read(), "delivery_id", "status", "city") == expected


def test_late_rows_update_their_hourly_window(spark, tables, tmp_path):
    table = deliveries.hourly_quality_table(spark, str(tmp_path / "out"))
    job = partial(deliveries.start_hourly_quality, **tables, table=table)
    harness = FileStreamHarness(spark, tmp_path, schemas.DELIVERIES_SCHEMA, job)
    harness.deliver(
        make_delivery_row(1, "1310100"),
        make_delivery_row(2, "5555", 9 * SECONDS_PER_WEEK),
        make_delivery_row(3, "", None),
    )
    assert values(table.read(), "source_rows") == [1, 1]
    harness.deliver_and_crash(table, "upsert", make_delivery_row(4, "99999999", 3599))
    harness.deliver(make_delivery_row(5, None, 1))
    counts = values(table.read().drop("hour_start"), "*")
    assert counts == [(None, 1, 0, 0, 0, 1), (None, 3, 1, 1, 1, 0)]


def test_stale_responses_and_errors_do_not_overwrite_latest_result(spark, tmp_path):
    table = responses.lookup_state_table(spark, str(tmp_path / "out"))
    job = partial(responses.start_lookup_state, table=table)
    harness = FileStreamHarness(
        spark, tmp_path, schemas.DIRECTORY_RESPONSES_SCHEMA, job
    )
    harness.deliver(
        (1, 1, "a", 200, '{"cep":"b"}', timestamp_at(0)),
        (2, 1, "c", 500, "", timestamp_at(0)),
    )
    harness.deliver_and_crash(
        table, "upsert", (3, 1, "a", 200, "{}", timestamp_at(-SECONDS_PER_WEEK))
    )
    harness.deliver((4, 1, "a", 429, "{}", timestamp_at(SECONDS_PER_WEEK)))
    states = values(table.read().drop("answered_at"), "*")
    assert states == [("a", "found", "b", 3, 1), ("c", "pending", None, 1, 1)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_error_merges_adjacent_bursts(spark, tmp_path):
    def make_error_rows(*offsets_secs: float) -> list[tuple]:
        return [
            (int(offset * 10), 1, "a", 429, "", timestamp_at(offset))
            for offset in offsets_secs
        ]

    table = responses.error_burst_table(spark, str(tmp_path / "out"))
    job = partial(responses.start_error_bursts, table=table)
    harness = FileStreamHarness(
        spark, tmp_path, schemas.DIRECTORY_RESPONSES_SCHEMA, job
    )
    harness.deliver(*make_error_rows(0, 9, 18, 38, 48.000001, SECONDS_PER_WEEK))
    assert values(responses.filter_outages(table.read()), "errors") == [3]
    harness.deliver_and_crash(table, "upsert", *make_error_rows(1, 28))
    harness.deliver()
    (outage,) = responses.filter_outages(table.read()).collect()
    assert (outage.errors, outage.throttled) == (6, 6)
    assert (outage.ended_at - outage.started_at).total_seconds() == 38
