"""Two-stage sketch aggregation, so that no single task has to merge every partial sketch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

MERGE_GROUP = "_merge_group"

_NUM_MERGE_GROUPS = 256


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add the grouping key for the first merge stage, derived from the partition ID."""
    return df.withColumn(MERGE_GROUP, spark_partition_id() % _NUM_MERGE_GROUPS)
