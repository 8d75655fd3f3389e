"""Refresh the dimension from raw directory responses, either previously logged or fetched live."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    nvl,
    row_number,
    when,
)

from cepmill.dimension import Dimension
from cepmill.functions.instants import Clock, system_clock
from cepmill.functions.text import NULL_TOKEN
from cepmill.operators.enrich import to_addresses, with_query_text
from cepmill.operators.responses import (
    ERROR,
    FOUND,
    RESPONSE_ORDER,
    get_latest_responses,
    parse_responses,
)
from cepmill.plans.refresh import refresh_table, with_origin
from cepmill.plans.run import RefreshRun, RunReport
from cepmill.scratch import materialize
from cepmill.skew.ranking import last_per_key
from cepmill.sources.providers import (
    DirectoryProvider,
    GeocoderProvider,
    Pace,
    get_answered_queries,
    ask_directory,
    open_directory_log,
    fetch_places,
    open_geocoder_log,
)

# Statuses that write no row: placeholder values, and codes that duplicate another code's address.
SKIPPED, ALIAS = "skipped", "alias"


@dataclass(frozen=True)
class Providers:
    """The directory and geocoder services, their rate limits, and the response log path.

    Can be passed to any refresh in place of lookup tables.
    """

    directory: DirectoryProvider
    geocoder: GeocoderProvider
    answers_path: str
    pace: Pace = Pace()

    def look_up(self, codes: DataFrame) -> DataFrame:
        """Query the directory for each distinct `zipcode` as is, and geocode the records found.

        Responses are persisted before use, so later runs only repeat a call if it failed or if a
        new list request includes the code (`listed_by`). A code has status "error" until both
        services respond successfully. Found records are keyed by the returned code.
        """
        call_log = open_geocoder_log(
            codes.sparkSession, f"{self.answers_path}/geocoder"
        )
        results = materialize(
            _rekey_by_returned_code(self._directory_answers(materialize(codes)))
        )
        is_found = col("status") == FOUND
        fetch_places(
            with_query_text(results.filter(is_found)),
            self.geocoder,
            call_log,
            self.pace,
        )
        addresses = _geocode_records(results.filter(is_found), call_log.read())
        unresolved = results.filter(~is_found).select(
            *codes.columns, "status", "http_status"
        )
        return addresses.unionByName(unresolved, allowMissingColumns=True)

    def reload(self) -> None:
        """No-op: live services are always up to date."""

    def _directory_answers(self, codes: DataFrame) -> DataFrame:
        call_log = open_directory_log(
            codes.sparkSession, f"{self.answers_path}/directory"
        )
        if "listed_by" not in codes.columns:
            codes = codes.withColumn("listed_by", lit(None).cast("long"))
        matches_request = isnull("listed_by") | (col("listed_by") == col("asked_by"))
        is_placeholder = isnull("zipcode") | (col("zipcode") == NULL_TOKEN)
        status = when(is_placeholder, SKIPPED).otherwise(nvl("status", lit(ERROR)))

        def join_responses() -> DataFrame:
            latest = get_latest_responses(parse_responses(call_log.read()))
            latest = latest.withColumnsRenamed(
                {"zipcode": "asked_code", "listed_by": "asked_by"}
            )
            join_condition = (col("zipcode") == col("asked_code")) & matches_request
            return codes.join(latest, join_condition, "left").withColumn(
                "status", status
            )

        pending = (
            join_responses()
            .filter(col("status") == ERROR)
            .select("zipcode", "listed_by")
        )
        ask_directory(pending, self.directory, call_log, self.pace)
        return join_responses()


def refresh_responses(
    responses: DataFrame,
    gazetteer: DataFrame,
    dimension: Dimension,
    failed_path: str,
    clock: Clock = system_clock,
) -> RunReport:
    """Store the latest successful response for each requested code in neither dimension table.

    Codes whose calls all failed stay pending and are written to `failed_path`, which must not
    already exist.
    """
    run = RefreshRun(dimension, clock)
    latest = materialize(
        dimension.unknown(get_latest_responses(parse_responses(responses)))
    )
    addresses = to_addresses(_extract_found_records(latest), gazetteer)
    report = run.store(with_origin(_union_unresolved(addresses, latest), None))
    failed = report.outcomes.filter(col("status") == ERROR)
    failed.select("zipcode", "http_status", "fetched_at").write.parquet(failed_path)
    return report


def refresh_with_providers(
    source: DataFrame,
    column: str,
    origin: str | None,
    providers: Providers,
    dimension: Dimension,
    clock: Clock = system_clock,
    cap: int | None = None,
) -> RunReport:
    """Run `refresh_table` against live services; see `Providers.look_up`."""
    return refresh_table(source, column, origin, providers, dimension, clock, cap)


def _rekey_by_returned_code(responses: DataFrame) -> DataFrame:
    """Key found records by the returned code, marking all but the latest per code as aliases."""
    is_found = col("status") == FOUND
    window = Window.partitionBy("zipcode", "status").orderBy(*map(desc, RESPONSE_ORDER))
    status = when(is_found & (row_number().over(window) > 1), ALIAS).otherwise(
        col("status")
    )
    rekeyed = responses.withColumn("zipcode", nvl("returned_code", "zipcode"))
    return rekeyed.withColumn("status", status)


def _extract_found_records(responses: DataFrame) -> DataFrame:
    """Return the latest found record per returned code. Retired codes return a different code."""
    found = responses.filter(col("status") == FOUND).withColumn(
        "zipcode", col("returned_code")
    )
    return last_per_key(found, ["zipcode"], RESPONSE_ORDER)


def _union_unresolved(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    unresolved = responses.filter(col("status") != FOUND)
    details = unresolved.select("zipcode", "status", "http_status", "fetched_at")
    return addresses.unionByName(details, allowMissingColumns=True)


def _geocode_records(records: DataFrame, geocoder_calls: DataFrame) -> DataFrame:
    places = geocoder_calls.filter(isnotnull("latitude")).withColumn(
        "match_rank", lit(1)
    )
    completed_queries = get_answered_queries(geocoder_calls).withColumn(
        "status", lit(FOUND)
    )
    addresses = to_addresses(records.drop("status"), places)
    return addresses.join(completed_queries, "query_text", "left").fillna(
        {"status": ERROR}
    )
