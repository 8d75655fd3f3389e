"""Incrementally refresh the dimension from streaming sources.

The two dimension tables are the only state: each micro-batch skips codes that earlier batches
have written. Lookup tables are reloaded at the start of every micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cepmill.dimension import Dimension
from cepmill.functions.instants import Clock, system_clock
from cepmill.operators.codes import select_raw_codes
from cepmill.operators.enrich import CodeLookup
from cepmill.plans.refresh import refresh_lists, refresh_table
from cepmill.streaming.trigger import Trigger


def start_table_refresh(
    source: DataFrame,
    trigger: Trigger,
    column: str,
    origin: str | None,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
) -> StreamingQuery:
    """Insert new codes from incoming source rows without rescanning processed rows."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lookups.reload()
        refresh_table(batch_df, "raw_code", origin, lookups, dimension, clock)

    return trigger.start(select_raw_codes(source, column), process_batch)


def start_list_refresh(
    requests: DataFrame,
    trigger: Trigger,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
) -> StreamingQuery:
    """Process incoming code list requests, skipping malformed requests and other request types."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lookups.reload()
        refresh_lists(batch_df, lookups, dimension, clock)

    return trigger.start(requests, process_batch)
