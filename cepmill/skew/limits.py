"""Size thresholds for choosing an execution strategy. They affect performance, never results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

MAX_BROADCAST_BYTES = "spark.cepmill.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.cepmill.maxGroupRows"
ROWS_PER_TASK = "spark.cepmill.rowsPerTask"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or -1 if auto broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(128 * 2**20)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism before a step that fans out or is expensive per row.

    Spark sizes tasks by their input, so a small input would otherwise run in a single task.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the approximate `row_count`.

    Spark sizes tasks by compressed bytes, but sorts and hash tables need many times more memory.
    Input that fits in one task per core is returned unchanged.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / int(spark.conf.get(ROWS_PER_TASK, "250000")))
    if num_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(num_partitions, *keys)


def has_hot_key(df: DataFrame, keys: Sequence[str], row_count: int) -> bool:
    """Return whether any key has more than `max_group_rows` rows."""
    limit = max_group_rows(df.sparkSession)
    if row_count <= limit:
        return False
    return not df.groupBy(*keys).count().filter(col("count") > limit).isEmpty()
