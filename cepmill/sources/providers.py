"""Rate-limited bulk lookups against external services, with persisted responses."""

import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cepmill.operators.responses import get_answered_codes
from cepmill.schemas import DIRECTORY_RESPONSES_SCHEMA
from cepmill.scratch import materialize_with_metrics
from cepmill.sources.tables import ParquetTable

# Takes a code and returns the HTTP status and body of the directory's response.
DirectoryProvider = Callable[[str], tuple[int, str]]
# Takes a query text and returns a latitude and longitude, or None if there is no match.
GeocoderProvider = Callable[[str], tuple[float, float] | None]

# Call log columns: response ID, run ID, key, response, timestamp and exception type (if any).
# `listed_by` identifies the list request, if any, that triggered a directory call.
DIRECTORY_CALLS_SCHEMA = (
    f"{DIRECTORY_RESPONSES_SCHEMA}, failure string, listed_by bigint"
)
GEOCODER_CALLS_SCHEMA = (
    "response_id bigint, run_id bigint, query_text string, latitude double, longitude double, "
    "fetched_at timestamp, failure string"
)
# A response ID encodes the request time in microseconds and the worker ID.
MAX_WORKERS = 1024

_RequestFn = Callable[[str], tuple]


@dataclass(frozen=True)
class Pace:
    """Rate limit, concurrency and flush settings for a provider.

    `calls_per_second` is shared by all `workers`; more workers help when call latency exceeds the
    interval between calls. Workers flush every `calls_per_save` calls, so by default a crash
    repeats only in-flight calls. Flushed calls are committed to the log every `seconds_per_commit`.
    """

    calls_per_second: float = 1.0
    workers: int = 4
    seconds_per_commit: float = 600.0
    calls_per_save: int = 1

    def __post_init__(self):
        limits = (
            self.calls_per_second,
            self.workers,
            self.seconds_per_commit,
            self.calls_per_save,
        )
        if not all(0 < limit < math.inf for limit in limits):
            raise ValueError(f"all limits must be positive and finite: {self}")
        if self.workers > MAX_WORKERS:
            raise ValueError(f"there can be at most {MAX_WORKERS} workers")


class CallLog:
    """A persistent log of one provider's raw responses.

    Workers write responses as small files in the table's staging folder. These are visible
    immediately, even if their job never finishes, and the next commit appends them to the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self.table = ParquetTable(spark, path, schema)

    def read(self) -> DataFrame:
        """Return all logged calls, both committed and staged."""
        version = self.table.version()
        staged_df = self._staged(version)
        return (
            self.table.read()
            if staged_df is None
            else self.table.read().unionByName(staged_df)
        )

    def fetch(
        self, keys_df: DataFrame, request_fn: _RequestFn, rate_limit: Pace
    ) -> int:
        """Call `request_fn` for each of the distinct keys in one run, and return the key count.

        The key is the first column. Other columns in the log's schema are stored with the response.
        """
        if self._spark.conf.get("spark.speculation", "false").lower() == "true":
            raise ValueError(
                "turn spark.speculation off: copies of a task would exceed the rate"
            )
        keys_df, metrics = materialize_with_metrics(keys_df, count=count("*"))
        self._commit()
        calls_per_commit = max(
            1.0, rate_limit.calls_per_second * rate_limit.seconds_per_commit
        )
        num_batches = math.ceil(metrics["count"] / calls_per_commit)
        run_id = time.time_ns() // 1000
        for batch_index in range(num_batches):
            batch_df = keys_df.where(
                pmod(xxhash64(*keys_df.columns), lit(num_batches)) == batch_index
            )
            staging_fs = self.table.staging(self.table.version()).for_tasks()
            worker_fn = _make_rate_limited_worker(
                request_fn, self._schema, rate_limit, run_id, staging_fs
            )
            calls = batch_df.repartition(
                rate_limit.workers, *keys_df.columns
            ).mapInArrow(worker_fn, "done boolean")
            calls.collect()
            self._commit()
        return metrics["count"]

    def _commit(self) -> None:
        version = self.table.version()
        if (staged_df := self._staged(version)) is not None:
            self.table.append(staged_df.hint("rebalance"), version)

    def _staged(self, version: int) -> DataFrame | None:
        folder = self.table.staging(version)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(folder.path) if folder.exists() else None


def open_directory_log(spark: SparkSession, path: str) -> CallLog:
    """Open the log of raw directory responses. It has the columns that response jobs read."""
    return CallLog(spark, path, DIRECTORY_CALLS_SCHEMA)


def open_geocoder_log(spark: SparkSession, path: str) -> CallLog:
    """Open the log of raw geocoder responses."""
    return CallLog(spark, path, GEOCODER_CALLS_SCHEMA)


def fetch_directory(
    codes: DataFrame,
    provider: DirectoryProvider,
    log: CallLog,
    rate_limit: Pace = Pace(),
    prior_responses: DataFrame | None = None,
) -> int:
    """Look up each `zipcode` that is not already answered in `log` or `prior_responses`.

    Returns the number of calls.
    """
    responses = log.read()
    if prior_responses is not None:
        responses = responses.unionByName(prior_responses, allowMissingColumns=True)
    pending_df = codes.select("zipcode").distinct()
    pending_df = pending_df.join(get_answered_codes(responses), "zipcode", "left_anti")
    return ask_directory(pending_df, provider, log, rate_limit)


def ask_directory(
    codes: DataFrame, provider: DirectoryProvider, log: CallLog, rate_limit: Pace
) -> int:
    """Look up each distinct `zipcode`, even if already answered. Returns the number of calls."""

    def send_request(code: str) -> tuple:
        status, body = provider(code)
        # Validate types here so an unserializable response fails one code, not the whole batch.
        return (
            pa.scalar(status, pa.int32()).as_py(),
            pa.scalar(body, pa.string()).as_py(),
        )

    return log.fetch(codes, send_request, rate_limit)


def fetch_places(
    queries: DataFrame,
    provider: GeocoderProvider,
    log: CallLog,
    rate_limit: Pace = Pace(),
) -> int:
    """Geocode each `query_text` not already answered in `log`. Returns the number of calls."""
    pending_df = queries.select("query_text").distinct()
    pending_df = pending_df.join(
        get_answered_queries(log.read()), "query_text", "left_anti"
    )

    def send_request(query_text: str) -> tuple:
        coords = provider(query_text)
        return (None, None) if coords is None else (float(coords[0]), float(coords[1]))

    return log.fetch(pending_df, send_request, rate_limit)


def get_answered_queries(calls: DataFrame) -> DataFrame:
    """Return the distinct query texts whose geocoder call succeeded, with or without a match."""
    return calls.where(isnull("failure")).select("query_text").distinct()


def _make_rate_limited_worker(
    request_fn: _RequestFn,
    schema: StructType,
    rate_limit: Pace,
    run_id: int,
    staging_fs: FileSystem,
) -> Callable:
    """Build the task that calls the provider, as a closure so executors need not import cepmill.

    Wall-clock time is divided into slots of one call each, assigned to workers round-robin. This
    enforces the global rate limit without coordination, regardless of when workers start or stall.
    A retried task skips the keys that its earlier attempts saved.
    """
    rate = rate_limit.calls_per_second
    num_workers = rate_limit.workers
    calls_per_save = rate_limit.calls_per_save
    arrow_schema = to_arrow_schema(schema)
    key_col = schema.names[2]

    def call_provider(request: dict, worker_id: int, previous_id: int) -> dict:
        time.sleep((worker_id - time.time() * rate) % num_workers / rate)
        requested_at = time.time_ns() // 1000
        try:
            response, error_type = request_fn(request[key_col]), None
        except Exception as error:
            # Omit the message, since it may contain a URL or header with credentials.
            response, error_type = (None, None), type(error).__name__
        response_id = max(
            requested_at * MAX_WORKERS + worker_id, previous_id + MAX_WORKERS
        )
        fields = (
            response_id,
            run_id,
            request[key_col],
            *response,
            requested_at,
            error_type,
        )
        return request | dict(zip(schema.names, fields))

    def flush(calls: list[dict], folder: str) -> None:
        if calls:
            name = f"{uuid.uuid4().hex}.parquet"
            with staging_fs.open_output_stream(f"{folder}/_{name}") as file:
                pq.write_table(pa.Table.from_pylist(calls, arrow_schema), file)
            staging_fs.move(f"{folder}/_{name}", f"{folder}/{name}")
            calls.clear()

    def read_saved_keys(folder: str) -> Iterator[str]:
        for entry in staging_fs.get_file_info(FileSelector(folder)):
            if not entry.base_name.startswith("_"):
                yield from pq.read_table(entry.path, filesystem=staging_fs)[
                    key_col
                ].to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_id = TaskContext.get().partitionId()
        staging_fs.create_dir(folder := f"worker-{worker_id}")
        saved_keys = set(read_saved_keys(folder))
        buffer = []
        last_id = 0
        try:
            for request in (row for batch in batches for row in batch.to_pylist()):
                if request[key_col] not in saved_keys:
                    buffer.append(call_provider(request, worker_id, last_id))
                    last_id = buffer[-1]["response_id"]
                if len(buffer) >= calls_per_save:
                    flush(buffer, folder)
        finally:
            flush(buffer, folder)
        yield pa.record_batch({"done": [True]})

    return process_partition
