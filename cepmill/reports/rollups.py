"""Rollups over a geographic hierarchy, with subtotals and a grand total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, grouping_id, lit

TOTAL = "total"


def roll_up(df: DataFrame, levels: Sequence[str], **counts: Column) -> DataFrame:
    """Aggregate `counts` for each prefix of `levels`, recording its last level in `grain`.

    The grain distinguishes a subtotal from a group with a null key. The "total" row is returned
    even if `df` is empty.
    """
    grains = lit([*reversed(levels), TOTAL])
    rolled_up = df.rollup(*levels).agg(
        grains[bit_count(grouping_id())].alias("grain"),
        *(count.alias(name) for name, count in counts.items()),
    )
    empty_total = df.sparkSession.range(1, numPartitions=1).select(
        lit(TOTAL).alias("grain")
    )
    return sum_rollups([rolled_up, empty_total], levels, list(counts))


def sum_rollups(
    rollups: Sequence[DataFrame], levels: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Sum rollups by grain and `levels`, treating missing counts as 0."""
    combined, *others = rollups
    for other in others:
        combined = combined.unionByName(other, allowMissingColumns=True)
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in counts]
    return combined.groupBy("grain", *levels).agg(*sums)
