"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import functools
import logging
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cepmill.session import default_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_STEP_DEFAULTS = {
    # Without this, Spark keeps a finished step's shuffle files until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held off-heap, where little memory is reserved.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

log = logging.getLogger(__name__)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    A local session without one gets a temporary folder for the life of the process. On a cluster
    that folder would be visible to one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local:
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = _get_temp_dir()
    elif scratch_dir.startswith("file:") and not is_local:
        _warn_of_local_path(scratch_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage with a reliable checkpoint."""
    get_scratch_dir(rows.sparkSession)
    with default_settings(rows.sparkSession, _STEP_DEFAULTS):
        # A DataFrame reads the shuffle cleanup setting on creation, so create a new one here.
        return rows.select("*").checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the aggregates in `metrics` during the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def save(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a new Parquet table in the scratch directory and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    with default_settings(rows.sparkSession, _STEP_DEFAULTS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _warn_of_local_path(path: str) -> None:
    log.warning("%s is a local path; every executor must have it mounted", path)


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cepmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
