"""Logic shared by all refreshes: the run timestamp, the dimension inserts and the run report."""

import logging
import time
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from cepmill.dimension import Dimension, insert_addresses, insert_invalid
from cepmill.functions.instants import Clock, to_utc
from cepmill.operators.responses import ERROR, FOUND, NOT_FOUND
from cepmill.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Metrics for a refresh run. `outcomes` has one row per processed code, with its `status`."""

    end_time: datetime
    total_codes: int
    new_addresses: int
    new_invalid: int
    failed_codes: int
    elapsed_seconds: float
    outcomes: DataFrame = field(repr=False, compare=False)

    def summary(self) -> dict[str, str | float | None]:
        """Return the run metrics. `mean_seconds` is None if no codes were processed."""
        return {
            "end_time": f"{self.end_time:%Y-%m-%d %H:%M:%S}",
            "total_codes": self.total_codes,
            "new_addresses": self.new_addresses,
            "new_invalid": self.new_invalid,
            "failed_codes": self.failed_codes,
            "elapsed_seconds": self.elapsed_seconds,
            "elapsed_minutes": self.elapsed_seconds / 60,
            "mean_seconds": (
                self.elapsed_seconds / self.total_codes if self.total_codes else None
            ),
        }


class RefreshRun:
    """A single refresh run. Its start time, captured on creation, timestamps all inserted rows."""

    def __init__(self, dimension: Dimension, clock: Clock):
        self._dimension = dimension
        self._now = to_utc(clock())
        self._started = time.monotonic()

    def store(
        self, outcomes: DataFrame, total_codes: Column | None = None
    ) -> RunReport:
        """Insert found codes as addresses and not-found codes as invalid. Errors stay pending.

        The outcomes are checkpointed first, so the source is scanned once and the first insert
        cannot change the input of the second. No transaction is needed: if the job fails between
        the inserts, the unwritten codes remain pending and the next run inserts them.
        `total_codes` is an aggregate over the outcomes and defaults to the row count.
        """
        status = col("status")
        outcomes, counts = materialize_with_metrics(
            outcomes,
            total=count("*") if total_codes is None else total_codes,
            **{value: count_if(status == value) for value in (FOUND, NOT_FOUND, ERROR)},
        )
        addresses = self._dimension.addresses
        invalid = self._dimension.invalid
        new_addresses = new_invalid = 0
        if counts[FOUND] or not addresses.exists():
            new_addresses = insert_addresses(
                addresses, outcomes.filter(status == FOUND), self._now
            )
        if counts[NOT_FOUND] or not invalid.exists():
            new_invalid = insert_invalid(
                invalid, outcomes.filter(status == NOT_FOUND), self._now
            )

        elapsed = time.monotonic() - self._started
        report = RunReport(
            end_time=self._now + timedelta(seconds=elapsed),
            total_codes=counts["total"] or 0,
            new_addresses=new_addresses,
            new_invalid=new_invalid,
            failed_codes=counts[ERROR],
            elapsed_seconds=elapsed,
            outcomes=outcomes,
        )
        log.info("refresh finished: %s", report.summary())
        return report
