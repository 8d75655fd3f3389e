"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, median, struct, when

from cepmill.scratch import materialize_with_metrics
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import max_group_rows
from cepmill.skew.ordering import OrderedGroups


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's `group_size` and medians of `columns`, which must be non-null doubles.

    Spark's built-in median holds a group's values in one task's memory, so it is used only for
    small groups. Hot groups use distributed ranking to select the middle values.
    """
    df, metrics = materialize_with_metrics(df.select(*keys, *columns), count=count("*"))
    limit = max_group_rows(df.sparkSession)
    if metrics["count"] <= limit:
        return _medians_in_memory(df, keys, columns)

    group_key = struct(*keys).alias("_label")
    sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    hot_keys = LookupTable(
        sizes.filter(sizes.group_size > limit).select(group_key, "group_size"), "_label"
    )
    if not hot_keys.row_count:
        return _medians_in_memory(df, keys, columns)

    keyed = df.select("*", group_key)
    small_groups = _medians_in_memory(
        hot_keys.attach_to(keyed, "left_anti"), keys, columns
    )
    return small_groups.unionByName(
        _medians_by_rank(hot_keys.attach_to(keyed, "inner"), keys, columns)
    )


def _medians_in_memory(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    medians = [median(column).alias(column) for column in columns]
    return df.groupBy(*keys).agg(count("*").alias("group_size"), *medians)


def _medians_by_rank(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    group_columns = [*keys, "group_size"]
    unpivoted = df.unpivot(group_columns, list(columns), "_column", "_value")
    value_counts = unpivoted.groupBy(*group_columns, "_column", "_value").count()
    ranked = OrderedGroups.of(
        value_counts, [*keys, "_column"], ["_value"]
    ).with_running_sum("_through", col("count"))
    # Each value spans ranks (max_rank - count, max_rank]. One or two values touch the midpoint.
    max_rank = col("_through")
    midpoint = col("group_size") / 2
    middle_values = ranked.rows.filter(
        midpoint.between(max_rank - col("count"), max_rank)
    )
    medians = [
        avg(when(col("_column") == column, col("_value"))).alias(column)
        for column in columns
    ]
    return middle_values.groupBy(*group_columns).agg(*medians)
