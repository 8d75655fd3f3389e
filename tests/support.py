"""Helpers for building small test inputs and comparing results."""

import contextlib
import json
import math
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cepmill import Lookups, schemas
from cepmill.registry import with_shared_subqueries
from cepmill.skew.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

# Low thresholds force small inputs through the code paths for large tables and hot keys.
TIGHT_LIMITS = {MAX_BROADCAST_BYTES: "0", MAX_GROUP_ROWS: "5"}

BASE_TIME = datetime(2023, 10, 1, 12, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns; omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows=()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_single_column_df(spark: SparkSession, column_ddl: str, *values) -> DataFrame:
    return make_df(spark, column_ddl, [(value,) for value in values])


def make_requests_df(spark: SparkSession, *bodies) -> DataFrame:
    """Build a DataFrame of JSON requests received one second apart, with descending IDs."""
    payloads = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    rows = [
        (-n, "application/json", payload, timestamp_at(n))
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.LOOKUP_REQUESTS_SCHEMA, rows)


def make_small_lookups(spark: SparkSession) -> Lookups:
    """Build lookups with three synthetic directory records; the first two are in the gazetteer."""
    directory = [
        (
            "01310100",
            "Rua D'Ávila",
            "lado par",
            "Centro",
            "Babandra",
            "SP",
            "-23.5",
            "-46.6",
        ),
        ("20040020", "None", None, "", None, "RJ", "-22.9", "-43.1"),
        ("30130010", None, None, None, "Tibergo", "MG", "-19,9", "-43.9000000005"),
    ]
    gazetteer = [
        ("01310100 Rua D'Ávila Babandra", 3, -1.0, -40.0),
        ("01310100 Rua D'Ávila Babandra", 2, -23.56, -46.65),
        ("20040020 None ", 1, math.inf, -43.17),
    ]
    return Lookups(
        make_df(spark, schemas.POSTAL_DIRECTORY_SCHEMA, directory * 2),
        make_df(spark, schemas.GAZETTEER_SCHEMA, gazetteer * 2),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    collected = [
        tuple(row) if len(row) > 1 else row[0] for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=_sort_key)


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.select(spark_partition_id().alias("task"))
    return max(values(partition_ids.groupBy("task").count(), "count"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL on a dataset. Tables are materialized because Parquet statistics ignore NaN."""
    with duckdb.connect() as conn:
        for name in schemas.TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        return conn.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the library's shared subqueries."""
    return _to_tuples(run_sql(with_shared_subqueries(statement), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(sorted(_to_tuples(t), key=_sort_key) for t in (actual, expected))
    ):
        approx_row = [
            pytest.approx(v, 1e-9, 1e-6, True) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row, f"{actual_row} instead of {expected_row}"


def haversine_metres(start: tuple[float, float], end: tuple[float, float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row) -> list:
    """Return a nulls-first sort key. Floats only break ties, as they may have rounding errors."""
    fields = row if isinstance(row, tuple) else (row,)
    exact_keys = [
        (False, None) if isinstance(v, float) else (v is not None, v) for v in fields
    ]
    return [exact_keys, [v for v in fields if isinstance(v, float)]]
