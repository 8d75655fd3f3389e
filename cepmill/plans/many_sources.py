"""Multi-source refreshes that run as one job, equivalent to refreshing each source in sequence."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
)

from cepmill.dimension import Dimension
from cepmill.functions.instants import Clock, system_clock
from cepmill.operators.enrich import CodeLookup
from cepmill.operators.requests import (
    REQUEST_ORDER,
    get_first_listings,
    get_table_requests,
)
from cepmill.operators.responses import FOUND, NOT_FOUND
from cepmill.plans.run import RefreshRun, RunReport
from cepmill.scratch import materialize
from cepmill.skew.ranking import first_per_key
from cepmill.sources.binding import (
    BOUND_COLUMN_KEYS,
    SCHEDULE_ORDER,
    SourceTables,
    bind_sources,
    extract_source_codes,
    get_first_source_per_column,
    get_scheduled_sources,
)

log = logging.getLogger(__name__)


class MultiSourceRefreshResult(NamedTuple):
    """The run report and per-source statistics of a multi-source refresh.

    `sources` has one row per source, with its rejection reason (`refusal`), if any, its
    `distinct_codes` count, and the `new_addresses` and `new_invalid` counts for the codes first
    seen in that source.
    """

    report: RunReport
    sources: DataFrame


def refresh_sources(
    sources: DataFrame,
    order_by: Sequence[str],
    tables: SourceTables,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
) -> MultiSourceRefreshResult:
    """Refresh from every readable source (`table_origin`, `table_name`, `code_column`).

    Each new code is looked up once and attributed to the first source, by `order_by`, that has it.
    """
    run = RefreshRun(dimension, clock)
    bound_sources = materialize(bind_sources(sources, tables))
    codes = materialize(extract_source_codes(bound_sources, tables, order_by))
    deduplicated_codes = first_per_key(codes, ["zipcode"], ["turn"])
    report = run.store(lookups.look_up(dimension.unknown(deduplicated_codes)))

    code_counts = codes.groupBy(*BOUND_COLUMN_KEYS).agg(
        count("*").alias("distinct_codes")
    )
    new_counts = report.outcomes.groupBy(*BOUND_COLUMN_KEYS).agg(
        count_if(col("status") == FOUND).alias("new_addresses"),
        count_if(col("status") == NOT_FOUND).alias("new_invalid"),
    )
    attributed_counts = (
        get_first_source_per_column(bound_sources, order_by)
        .select(*BOUND_COLUMN_KEYS, *order_by)
        .join(new_counts, BOUND_COLUMN_KEYS)
    )
    # Safe to broadcast: both have at most one row per available source column.
    source_stats = (
        bound_sources.join(broadcast(code_counts), BOUND_COLUMN_KEYS, "left")
        .join(broadcast(attributed_counts), [*BOUND_COLUMN_KEYS, *order_by], "left")
        .fillna(0, ["distinct_codes", "new_addresses", "new_invalid"])
    )
    return MultiSourceRefreshResult(report, source_stats)


def refresh_schedule(
    specs: DataFrame,
    tables: SourceTables,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
) -> MultiSourceRefreshResult:
    """Run the full daily schedule, logging a warning for each rejected entry."""
    sources = get_scheduled_sources(specs)
    for entry in (
        bind_sources(sources, tables).filter(isnotnull("refusal")).toLocalIterator()
    ):
        log.warning(
            "refused schedule entry %s, %s of %s: %s",
            entry.spec_id,
            entry.code_column,
            entry.table_origin,
            entry.refusal,
        )
    return refresh_sources(sources, SCHEDULE_ORDER, tables, lookups, dimension, clock)


def refresh_requested_tables(
    requests: DataFrame,
    tables: SourceTables,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
) -> MultiSourceRefreshResult:
    """Process table requests, refreshing each source once in order of its earliest request.

    The result's `requests` column holds the number of requests for each source.
    """
    sources = _get_requested_sources(requests)
    return refresh_sources(sources, REQUEST_ORDER, tables, lookups, dimension, clock)


def refresh_requests(
    requests: DataFrame,
    tables: SourceTables,
    lookups: CodeLookup,
    dimension: Dimension,
    clock: Clock = system_clock,
) -> RunReport:
    """Process raw table and list requests as if they were handled in arrival order."""
    run = RefreshRun(dimension, clock)
    bound_sources = materialize(bind_sources(_get_requested_sources(requests), tables))
    # Safe to broadcast: at most one row per available source column.
    first_requests = get_first_source_per_column(bound_sources, REQUEST_ORDER).select(
        *BOUND_COLUMN_KEYS, *REQUEST_ORDER
    )
    table_codes = dimension.unknown(
        extract_source_codes(bound_sources, tables, REQUEST_ORDER)
    )
    table_codes = table_codes.join(broadcast(first_requests), BOUND_COLUMN_KEYS)

    requested_codes = (
        table_codes.unionByName(get_first_listings(requests), allowMissingColumns=True)
        .groupBy("zipcode")
        .agg(
            min_by("table_origin", struct(*REQUEST_ORDER)).alias("table_origin"),
            F.max("listed_by").alias("listed_by"),
        )
    )
    return run.store(lookups.look_up(requested_codes))


def _get_requested_sources(requests: DataFrame) -> DataFrame:
    first_request = F.min(struct(*REQUEST_ORDER, "table_name"))
    return (
        get_table_requests(requests)
        .groupBy("table_origin", "code_column")
        .agg(count("*").alias("requests"), first_request.alias("first"))
        .select("table_origin", "code_column", "requests", "first.*")
    )
