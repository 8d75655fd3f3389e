"""Change detection and merging for tables keyed by `zipcode`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from cepmill.scratch import materialize_with_metrics
from cepmill.skew.limits import repartition_by_row_count
from cepmill.sources.tables import ParquetTable

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def repartition_by_code(existing: DataFrame, incoming_count: int = 0) -> DataFrame:
    """Repartition by `zipcode`, sizing the partitions for a join with `incoming_count` rows."""
    return repartition_by_row_count(
        existing, existing.count() + incoming_count, "zipcode"
    )


def detect_changes(
    incoming: DataFrame,
    existing: DataFrame,
    compare_columns: Sequence[str],
    is_deleted: Column | bool = False,
) -> DataFrame:
    """Return incoming rows that are new or differ in `compare_columns`, with their `outcome`.

    An incoming row matching `is_deleted` becomes a delete if its key exists, and is dropped if not.
    """
    before = existing.select("zipcode", struct(*compare_columns).alias("_before"))
    outcome = (
        when(lit(is_deleted), when(isnotnull("_before"), DELETED))
        .when(isnull("_before"), INSERTED)
        .when(~struct(*compare_columns).eqNullSafe(col("_before")), UPDATED)
    )
    return (
        incoming.join(before, "zipcode", "left")
        .withColumn("outcome", outcome)
        .filter(isnotnull("outcome"))
        .drop("_before")
    )


def apply_changes(
    table: ParquetTable,
    version: int,
    existing: DataFrame,
    changes: DataFrame,
    always_rewrite: bool = False,
) -> DataFrame:
    """Merge `changes` into the `existing` rows read at `version`, and rewrite the table.

    Each change is a full row with an `outcome`, at most one per code. If there are no changes, the
    write is skipped unless `always_rewrite` is set. Returns the changes.
    """
    changes, metrics = materialize_with_metrics(
        changes.select(*existing.columns, "outcome"), count=count("*")
    )
    if metrics["count"] or always_rewrite:
        unchanged = existing.join(changes, "zipcode", "left_anti")
        upserts = changes.filter(col("outcome") != DELETED).drop("outcome")
        table.replace(unchanged.unionByName(upserts), version)
    return changes


def with_change_outcome(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each row's `outcome` from `changes`, defaulting to "kept" for unchanged rows."""
    outcomes = changes.select("zipcode", "outcome")
    return (
        repartition_by_code(df)
        .join(outcomes, "zipcode", "left")
        .fillna({"outcome": KEPT})
    )
