"""Split pending codes into list request batches and daily runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    floor,
    lit,
    sort_array,
    struct,
    to_json,
)

from cepmill.functions.codes import is_sentinel
from cepmill.operators.codes import DAILY_QUOTA, with_code_index
from cepmill.scratch import materialize, materialize_with_metrics

# Number of codes per list request.
BATCH_SIZE = 100


def batch_codes(
    pending: DataFrame, size: int = BATCH_SIZE, drop_partial: bool = False
) -> DataFrame:
    """Group each `table_origin`'s distinct codes into batches of `size`, in ascending order.

    Returns `table_origin`, a zero-based `batch_id`, `code_count`, `codes` and `payload` (the batch
    serialized as a JSON list request). If `drop_partial` is set, incomplete batches are dropped.
    """
    _require_positive(size)
    codes = materialize(pending.filter(~is_sentinel(col("zipcode"))))
    batches = (
        with_code_index(codes, per=["table_origin"])
        .groupBy("table_origin", floor(col("position") / size).alias("batch_id"))
        .agg(sort_array(collect_list("zipcode")).alias("codes"))
    )
    request = struct(
        col("table_origin").alias("tabela_origem"), col("codes").alias("ceps")
    )
    batches = batches.select(
        "table_origin",
        "batch_id",
        F.size("codes").alias("code_count"),
        "codes",
        to_json(request).alias("payload"),
    )
    return batches.filter(col("code_count") == size) if drop_partial else batches


def plan_daily_runs(
    backlog: DataFrame, start_date: date, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Split a backlog (`zipcode`, `source_rows`) into daily runs, in ascending code order."""
    _require_positive(quota)
    backlog, metrics = materialize_with_metrics(backlog, codes=count("*"))
    run_index = floor(col("position") / quota)
    run_date = date_add(lit(start_date.isoformat()).cast("date"), run_index.cast("int"))
    return (
        with_code_index(backlog)
        .groupBy((run_index + 1).alias("run_no"), run_date.alias("run_date"))
        .agg(
            F.min("zipcode").alias("first_code"),
            F.max("zipcode").alias("last_code"),
            count("*").alias("codes"),
            F.sum("source_rows").alias("source_rows"),
            (metrics["codes"] - 1 - F.max("position")).alias("remaining"),
        )
    )


def _require_positive(size: int) -> None:
    if size < 1:
        raise ValueError(f"a batch or run must take at least one code, not {size}")
