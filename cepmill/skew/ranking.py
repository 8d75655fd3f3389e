"""First, last and top-N rows per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, spark_partition_id, struct

Order = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the largest `order_by` values for each key."""
    return _select_row_per_key(df, keys, order_by, max_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    size: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `size` rows for each key, numbered from 1 in `rank_col`.

    Up to a threshold, Spark applies the window group limit to each input partition before the
    shuffle, so few rows of a hot key are shuffled. Larger limits are applied to salted keys first.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)

    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if size > threshold:
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), *keys, "_part"
        ).drop("_part")
    return rank_and_limit(df, *keys)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(column for column in df.columns if column not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_fn(value_struct, struct(*order_by)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*")
