"""Queries that preview individual refresh steps on a dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cepmill.dataset import AS_OF, DataSet
from cepmill.functions.codes import is_sentinel
from cepmill.functions.text import null_if_token
from cepmill.operators.batches import plan_daily_runs
from cepmill.operators.codes import (
    DAILY_QUOTA,
    count_pending,
    find_pending,
    with_cleaning_verdict,
)
from cepmill.operators.enrich import clean_record, find_pending_geocoder_queries
from cepmill.operators.requests import explode_listed_codes
from cepmill.operators.responses import parse_responses
from cepmill.schemas import RECORD_FIELDS
from cepmill.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


def clean_source_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivery row's code and report whether it was padded, truncated or dropped."""
    cleaned = with_cleaning_verdict(
        DataSet(spark, data_dir)["deliveries"], "postal_code"
    )
    return cleaned.select("delivery_id", "zipcode", "verdict", "kept")


def pending_codes(
    spark: SparkSession,
    data_dir: str,
    table: str = "deliveries",
    column: str = "postal_code",
) -> DataFrame:
    """Return the codes in a source column that have not been looked up, and log the count."""
    dataset = DataSet(spark, data_dir)
    pending = find_pending(
        dataset[table], column, dataset["addresses"], dataset["invalid_codes"]
    )
    pending, metrics = materialize_with_metrics(pending, codes=count("*"))
    log.info("%d codes of %s.%s are pending", metrics["codes"], table, column)
    return pending


def backlog_plan(
    spark: SparkSession, data_dir: str, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Split pending delivery codes into daily runs of at most `quota` codes."""
    dataset = DataSet(spark, data_dir)
    addresses = dataset["addresses"]
    invalid = dataset["invalid_codes"]
    backlog = count_pending(dataset["deliveries"], "postal_code", addresses, invalid)
    return plan_daily_runs(backlog, AS_OF.date(), quota)


def explode_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode list requests into one row per element and flag sentinel values."""
    elements = explode_listed_codes(DataSet(spark, data_dir)["lookup_requests"])
    sentinel_flag = is_sentinel(col("raw_code")).alias("is_sentinel")
    return elements.select(
        "request_id", "pos", "table_origin", "raw_code", sentinel_flag
    )


def parse_directory_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw directory responses and classify each as "found", "not_found" or "error"."""
    records = clean_record(
        parse_responses(DataSet(spark, data_dir)["directory_responses"])
    )
    requested_code = col("zipcode").alias("requested_code")
    returned_code = null_if_token(col("returned_code")).alias("returned_code")
    return records.select(
        "response_id", requested_code, "status", returned_code, *RECORD_FIELDS
    )


def geocoder_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending geocoder queries for records not yet in the address table."""
    dataset = DataSet(spark, data_dir)
    return find_pending_geocoder_queries(dataset.lookups(), dataset["addresses"])
