"""Entry points that run the log analyses on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from cepmill.dataset import DataSet
from cepmill.logs.calls import audit_runs, find_failed_lookups
from cepmill.logs.history import write_history
from cepmill.logs.lists import (
    classify_listed_codes,
    reconcile_list_requests,
    summarize_list_requests,
)
from cepmill.logs.redirects import resolve_redirect_chains, extract_redirects


def list_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run summary of every list request."""
    return summarize_list_requests(DataSet(spark, data_dir)["lookup_requests"])


def wasted_list_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, already known and duplicate codes listed by each caller."""
    data = DataSet(spark, data_dir)
    return classify_listed_codes(
        data["lookup_requests"], data["addresses"], data["invalid_codes"]
    )


def reconcile_listed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every listed code to find lost writes and codes that were never looked up."""
    data = DataSet(spark, data_dir)
    logs = data["lookup_requests"], data["directory_responses"]
    return reconcile_list_requests(*logs, data["addresses"], data["invalid_codes"])


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes to retry because every call so far has failed."""
    data = DataSet(spark, data_dir)
    return find_failed_lookups(
        data["directory_responses"], data["addresses"], data["invalid_codes"]
    )


def provider_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run of directory calls for failures and rate-limit violations."""
    return audit_runs(DataSet(spark, data_dir)["directory_responses"])


def resolve_code_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired code to its current replacement."""
    return resolve_redirect_chains(
        extract_redirects(DataSet(spark, data_dir)["directory_responses"])
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each code's street, district and city."""
    data = DataSet(spark, data_dir)
    return write_history(data["directory_responses"], data.output("history")).read()
