"""Dimension refreshes from a single source table or from lists of codes."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cepmill.dimension import Dimension
from cepmill.functions.instants import Clock, system_clock
from cepmill.operators.batches import BATCH_SIZE, batch_codes
from cepmill.operators.codes import DAILY_QUOTA
from cepmill.operators.enrich import CodeLookup
from cepmill.operators.requests import get_first_listings
from cepmill.plans.run import RefreshRun, RunReport
from cepmill.scratch import materialize, materialize_with_metrics
from cepmill.sources.files import read_request_lines, write_request_lines

log = logging.getLogger(__name__)


class BatchedRefreshResult(NamedTuple):
    """The run report, dispatched batches and total pending code count of a batched refresh."""

    report: RunReport
    batches: DataFrame
    pending_codes: int


def with_origin(codes: DataFrame, origin: str | None) -> DataFrame:
    """Add the source table's full name as `table_origin`, which is stored with invalid codes."""
    return codes.withColumn("table_origin", lit(origin).cast("string"))


def refresh_table(
    source: DataFrame,
    column: str,
    origin: str | None,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
    cap: int | None = None,
) -> RunReport:
    """Look up the new codes in a source column and insert each as an address or an invalid code.

    If `cap` is set, only the lowest `cap` pending codes are processed; the rest stay pending.
    """
    run = RefreshRun(dimension, clock)
    pending = with_origin(dimension.pending(source, column, cap), origin)
    return run.store(lookups.look_up(pending))


def refresh_lists(
    requests: DataFrame,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
) -> RunReport:
    """Look up the codes in all list requests exactly as given, even if they are already stored.

    A list request can therefore recover a code previously marked invalid. Each invalid code is
    attributed to the earliest request that lists it. The report's total counts every list element.
    """
    run = RefreshRun(dimension, clock)
    return run.store(
        lookups.look_up(get_first_listings(requests)), total_codes=F.sum("listings")
    )


def dispatch_batches(
    pending: DataFrame,
    outbox_path: str,
    size: int = BATCH_SIZE,
    drop_partial: bool = False,
) -> DataFrame:
    """Write pending codes as list requests to a new outbox directory and return the batches."""
    batches = materialize(batch_codes(pending, size, drop_partial))
    write_request_lines(batches, outbox_path)
    return batches


def refresh_table_in_batches(
    source: DataFrame,
    column: str,
    origin: str,
    lookups: CodeLookup,
    dimension: Dimension,
    outbox_path: str,
    clock: Clock = system_clock,
    cap: int = DAILY_QUOTA,
    batch_size: int = BATCH_SIZE,
) -> BatchedRefreshResult:
    """Refresh through fixed-size list requests written to `outbox_path`.

    The source is limited to its lowest `cap` codes before known codes are excluded, and partial
    batches are dropped. Some codes are therefore never processed; `refresh_table` has no such gaps.
    """
    capped = with_origin(dimension.pending(source, column, cap, cap_first=True), origin)
    pending, metrics = materialize_with_metrics(capped, codes=count("*"))
    log.info("%d codes of %s are pending", metrics["codes"], origin)
    batches = dispatch_batches(pending, outbox_path, batch_size, drop_partial=True)
    requests = read_request_lines(source.sparkSession, outbox_path)
    report = refresh_lists(requests, lookups, dimension, clock)
    return BatchedRefreshResult(report, batches, metrics["codes"])
