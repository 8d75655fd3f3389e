"""Build and maintain an address dimension from Brazilian postal codes, on Spark."""

from cepmill.dimension import Dimension
from cepmill.operators.enrich import Lookups
from cepmill.plans.answers import Providers, refresh_responses, refresh_with_providers
from cepmill.plans.many_sources import (
    refresh_requested_tables,
    refresh_requests,
    refresh_schedule,
)
from cepmill.plans.refresh import refresh_lists, refresh_table, refresh_table_in_batches
from cepmill.plans.run import RunReport
from cepmill.session import build_session
from cepmill.sources.providers import Pace

__all__ = [
    "Dimension",
    "Lookups",
    "Pace",
    "Providers",
    "RunReport",
    "build_session",
    "refresh_lists",
    "refresh_requested_tables",
    "refresh_requests",
    "refresh_responses",
    "refresh_schedule",
    "refresh_table",
    "refresh_table_in_batches",
    "refresh_with_providers",
]
