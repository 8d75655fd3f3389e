"""Join skewed data to a lookup table of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DecimalType,
    StringType,
    StructType,
)

from cepmill.scratch import materialize_with_metrics
from cepmill.skew.limits import (
    repartition_by_row_count,
    max_broadcast_bytes,
    max_group_rows,
    shuffle_partitions,
)

# Only the most frequent keys are salted. Any key beyond this limit has under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
# Salted keys are hash partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8


class LookupTable:
    """A table with few rows per key, prepared for joins with potentially skewed data.

    The table is materialized and its size estimated once. If it is small enough it is broadcast,
    which avoids shuffling the fact side. Otherwise the fact side's hot keys are salted, and only
    their lookup rows are replicated. For null-safe matching, wrap the join keys in a struct.

    If `gathered_as` is set, each key's rows are collected into an array column with that name.
    """

    def __init__(self, rows: DataFrame, *keys: str, gathered_as: str | None = None):
        self._keys = list(keys)
        row_bytes = _estimate_row_bytes(rows.schema)
        if gathered_as:
            collected = collect_list(struct(*rows.drop(*keys).columns)).alias(
                gathered_as
            )
            rows = rows.groupBy(*keys).agg(collected, F.sum(row_bytes).alias("_size"))
            row_bytes = col("_size")
        rows, metrics = materialize_with_metrics(
            rows, count=count("*"), size=F.sum(row_bytes)
        )
        self.rows = rows.drop("_size") if gathered_as else rows
        self.row_count: int = metrics["count"]
        self.is_small = (metrics["size"] or 0) <= max_broadcast_bytes(rows.sparkSession)

    def attach_to(
        self,
        facts: DataFrame,
        how: str = "left",
        key_counts: DataFrame | None = None,
        distinct: bool = False,
        fact_count: int = 0,
    ) -> DataFrame:
        """Join `facts` to this table. `how` must be inner, left, left_semi or left_anti.

        See `salted_join` for the other arguments.
        """
        if self.is_small:
            if distinct:
                facts = repartition_by_row_count(
                    facts, fact_count, *facts.columns
                ).distinct()
            return facts.join(broadcast(self.rows), self._keys, how)
        return salted_join(
            facts, self.rows, self._keys, how, key_counts, distinct, fact_count
        )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    distinct: bool = False,
    fact_count: int = 0,
) -> DataFrame:
    """Compute `facts.join(table, keys, how)` as a sort-merge join with hot keys salted.

    `key_counts` holds the `count` of fact rows per key. Without it, `facts` is scanned twice.
    With `distinct`, the same shuffle also deduplicates `facts`. `fact_count` is the approximate
    number of fact rows, used to keep partition sizes constant as the input grows.
    """
    if how in ("inner", "left_semi"):
        for key in keys:
            facts = facts.filter(isnotnull(key))
    counts = facts.groupBy(*keys).count() if key_counts is None else key_counts
    salt_counts, metrics = materialize_with_metrics(
        _compute_salt_counts(counts, keys), hot_keys=count("*")
    )
    if metrics["hot_keys"]:
        # The partition ID spreads exact duplicates across salts. Unlike a random number, it stays
        # the same when a task is retried.
        salt_seed = lit(0) if distinct else spark_partition_id()
        salt = pmod(xxhash64(salt_seed, *facts.columns), col("_ways"))
        all_salts = explode(sequence(lit(0), col("_ways") - 1))
        facts = _with_salt(facts, keys, salt_counts, salt)
        table = _with_salt(table, keys, salt_counts, all_salts)
        keys = [*keys, "_salt"]
    if distinct:
        facts = repartition_by_row_count(
            facts.repartition(*keys), fact_count, *keys
        ).distinct()
    else:
        facts = repartition_by_row_count(facts, fact_count, *keys)
    return facts.join(table.hint("merge"), list(keys), how).drop("_salt")


def _compute_salt_counts(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salts it needs."""
    spark = key_counts.sparkSession
    required_salts = ceil(col("count") / max_group_rows(spark))
    max_salts = lit(shuffle_partitions(spark) * _SALTS_PER_TASK)
    return (
        key_counts.select(xxhash64(*keys).alias("_key_hash"), "count")
        .filter(required_salts > 1)
        .orderBy(desc("count"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .groupBy("_key_hash")
        .agg(F.max(least(required_salts, max_salts)).alias("_ways"))
    )


def _with_salt(
    rows: DataFrame, keys: Sequence[str], salt_counts: DataFrame, salt: Column
) -> DataFrame:
    """Add `_salt`. Joining on the key hash keeps the broadcast small and also salts null keys."""
    return (
        rows.withColumn("_key_hash", xxhash64(*keys))
        .join(broadcast(salt_counts), "_key_hash", "left")
        .fillna({"_ways": 1})
        .withColumn("_salt", salt)
        .drop("_key_hash", "_ways")
    )


def _estimate_row_bytes(
    schema: StructType, get_column: Callable[[str], Column] = col
) -> Column:
    """Estimate in-memory row size: 8 bytes per field, 8 for the null bitmap, plus wider values."""
    fixed_bytes = 8 * (len(schema) + 1)
    variable_bytes = []
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            variable_bytes.append(
                coalesce(octet_length(get_column(field.name)), lit(0))
            )
        elif isinstance(field.dataType, StructType):
            variable_bytes.append(
                _estimate_row_bytes(field.dataType, get_column(field.name).getField)
            )
        elif isinstance(field.dataType, DecimalType):
            fixed_bytes += 16
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the collection {field.name}")
    return sum(variable_bytes, lit(fixed_bytes).cast("long"))
