"""Jobs that write partitioned output: requests by route, deliveries by whether they resolve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cepmill.operators.requests import parse_requests
from cepmill.operators.resolve import RESOLVED, CodeResolver
from cepmill.schemas import ADDRESS_FIELDS


def write_routed_requests(requests: DataFrame, path: str) -> DataFrame:
    """Validate raw requests and write them to the new directory `path`, partitioned by route.

    `route=table` and `route=list` can be passed directly to the refresh jobs. `route=rejected`
    is the quarantine, with each request's raw body and a `reason`. Returns the written rows.
    """
    return _write_partitioned(parse_requests(requests).drop("codes"), "route", path)


def write_enriched_deliveries(
    deliveries: DataFrame, addresses: DataFrame, invalid: DataFrame, path: str
) -> DataFrame:
    """Enrich deliveries with their stored address and write them to the new directory `path`.

    The `output=enriched` partition holds resolved deliveries. `output=quarantine` holds the rest,
    with their raw `postal_code` and their `status`. Returns the written rows.
    """
    resolver = CodeResolver(addresses, invalid, ADDRESS_FIELDS)
    resolved = resolver.resolve_deliveries(deliveries, "postal_code")
    output = when(col("status") == RESOLVED, "enriched").otherwise("quarantine")
    return _write_partitioned(resolved.withColumn("output", output), "output", path)


def _write_partitioned(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write Parquet partitioned by `column` in a single pass, then read it back.

    There is no shuffle on `column`, so skewed values do not overload a single task.
    """
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
