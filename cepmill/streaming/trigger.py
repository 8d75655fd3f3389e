"""Start streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cepmill.session import default_settings

# State is unbounded without a watermark, so use RocksDB to keep it off the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Trigger:
    """Checkpoint location and trigger interval for a streaming query.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    the available data and stops, which suits a daily job. Always reset a checkpoint and its
    output tables together.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(handle_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
        )
        # A query copies the session config on start, so the defaults can be reverted afterwards.
        with default_settings(stream.sparkSession, _STATE_STORE_DEFAULTS):
            return writer.start()
