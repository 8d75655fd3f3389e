"""Skew-aware window functions for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.skew.limits import has_hot_key, shuffle_partitions


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over grouped rows. The ordering within a group must have no ties.

    Without a hot key, these are regular window functions. Otherwise the rows are range-partitioned
    on the key and ordering columns into evenly sized slices. Windows then run within each slice,
    and values that cross slice boundaries are computed from per-slice aggregates.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Materialize `df` and range-partition it if it has a hot key."""
        df, metrics = materialize_with_metrics(df, count=count("*"))
        if not has_hot_key(df, keys, metrics["count"]):
            return cls(df, keys, order_by, False)
        ranged_df = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        # Range bounds are sampled, so materialize to keep the slice IDs stable across reads.
        sliced_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))
        return cls(sliced_df.withColumn("_group", struct(*keys)), keys, order_by, True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal ones."""
        return self._rows.drop("_group", "_slice")

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the lag of `value` within each group; null for the group's first row."""
        previous = lag(value).over(self._window())
        if not self._is_sliced:
            return replace(self, _rows=self._rows.withColumn(name, previous))
        last_value = max_by(value, struct(*self._order))
        df = self._carry(last_value, lag("_summary").over(_cross_slice_window()))
        is_first_in_slice = row_number().over(self._window()) == 1
        previous = when(is_first_in_slice, col("_carried")).otherwise(previous)
        return replace(self, _rows=df.withColumn(name, previous).drop("_carried"))

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's running sum, including the current row. `value` must not be null."""
        return self._with_running(
            name, F.sum, value, lambda a, b: a + coalesce(b, lit(0))
        )

    def with_running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's running maximum of `value`, including the current row."""
        return self._with_running(name, F.max, value, greatest)

    def _with_running(
        self,
        name: str,
        agg_fn: Callable[[Column], Column],
        value: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_value = agg_fn(value).over(running_window)
        if not self._is_sliced:
            return replace(self, _rows=self._rows.withColumn(name, running_value))
        preceding_slices = _cross_slice_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._carry(agg_fn(value), agg_fn(col("_summary")).over(preceding_slices))
        running_value = combine_fn(running_value, col("_carried"))
        return replace(self, _rows=df.withColumn(name, running_value).drop("_carried"))

    def _window(self) -> WindowSpec:
        keys = ["_group", "_slice"] if self._is_sliced else self._keys
        return Window.partitionBy(*keys).orderBy(*self._order)

    def _carry(self, slice_agg: Column, carry_expr: Column) -> DataFrame:
        """Add a `_carried` column computed from the group's preceding slices.

        Only a slice's first group can start in an earlier slice, so at most one row per slice is
        broadcast.
        """
        carry_df = (
            self._rows.groupBy("_group", "_slice")
            .agg(slice_agg.alias("_summary"))
            .select("_group", "_slice", carry_expr.alias("_carried"))
            .filter(isnotnull("_carried"))
        )
        return self._rows.join(broadcast(carry_df), ["_group", "_slice"], "left")


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
