"""Keep the local export of the postal directory up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cepmill.maintenance.changes import (
    apply_changes,
    detect_changes,
    repartition_by_code,
)
from cepmill.operators.enrich import deduplicate_directory
from cepmill.operators.responses import ERROR, get_latest_responses, parse_responses
from cepmill.schemas import RECORD_FIELDS
from cepmill.scratch import materialize_with_metrics
from cepmill.sources.tables import ParquetTable


def merge_responses(table: ParquetTable, responses: DataFrame) -> DataFrame:
    """Deduplicate the directory and merge in the latest non-error response for each code.

    Codes that are no longer found or that redirect to another code are deleted. Failed calls are
    ignored. Returns the changed rows with their `outcome`.
    """
    successful = parse_responses(responses).filter(col("status") != ERROR)
    latest, metrics = materialize_with_metrics(
        get_latest_responses(successful), count=count("*")
    )
    version = table.version()
    existing = deduplicate_directory(
        repartition_by_code(table.read(), metrics["count"])
    )

    is_deleted = ~col("returned_code").eqNullSafe(col("zipcode"))
    changes = detect_changes(latest, existing, RECORD_FIELDS, is_deleted)
    return apply_changes(table, version, existing, changes, always_rewrite=True)
