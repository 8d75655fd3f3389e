"""Build and maintain an address dimension from the command line.

An input is the path of a Parquet table, or table:NAME for a table in the session's catalog.
Refreshes either look up codes in --directory and --gazetteer, or call the --ask-directory and
--ask-geocoder providers. They write either to the --dimension folder or to the catalog tables
--address-table and --invalid-table.
"""

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cepmill.dimension import Dimension
from cepmill.functions.instants import system_clock
from cepmill.maintenance.addresses import (
    apply_geocoder_coordinates,
    preload_directory,
    upsert_addresses,
)
from cepmill.maintenance.invalid_codes import deduplicate_invalid_codes, revalidate
from cepmill.maintenance.snapshots import publish_snapshot
from cepmill.operators.enrich import CodeLookup, Lookups
from cepmill.plans.answers import Providers
from cepmill.plans.many_sources import refresh_requests, refresh_schedule
from cepmill.plans.refresh import refresh_table
from cepmill.registry import discover_queries
from cepmill.session import build_session
from cepmill.sources.files import read_request_lines
from cepmill.sources.providers import Pace
from cepmill.sources.tables import ConcurrentWriteError
from cepmill.streaming.arrivals import read_file_stream
from cepmill.streaming.refresh import start_table_refresh
from cepmill.streaming.trigger import Trigger

Options = argparse.Namespace

_HANDLED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    FileExistsError,
    TypeError,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result as a line of JSON."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cepmill").setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
    except _HANDLED_ERRORS as error:
        raise SystemExit(f"cepmill: {error}") from error
    print(json.dumps(result))


def run(spark: SparkSession, argv: Sequence[str]) -> dict:
    """Run one command in an existing Spark session and return its result."""
    options = _parser().parse_args(argv)
    return options.command(spark, options)


def _run_import(spark: SparkSession, options: Options) -> dict:
    """Create a dimension from an existing address table and invalid-code table."""
    dimension = Dimension.clone(
        spark, options.addresses, options.invalid, options.dimension
    )
    # Rewrite the cloned tables so they no longer depend on the source files.
    return {
        name: table.replace(table.read())
        for name, table in _get_dimension_tables(dimension).items()
    }


def _run_refresh(spark: SparkSession, options: Options) -> dict:
    """Look up and store the new codes of one source column."""
    source_args = _load_source(spark, options)
    refresh_args = _load_lookups_and_dimension(spark, options)
    now = options.now or system_clock()
    return refresh_table(
        *source_args, *refresh_args, lambda: now, options.cap
    ).summary()


def _run_incremental_refresh(spark: SparkSession, options: Options) -> dict:
    """Refresh incrementally from the Parquet files added to a folder since the last checkpoint."""
    source_df, column, origin = _load_source(spark, options)
    stream = read_file_stream(spark, options.source, source_df.schema)
    trigger = Trigger(options.checkpoint, options.interval)
    query = start_table_refresh(
        stream, trigger, column, origin, *_load_lookups_and_dimension(spark, options)
    )
    query.awaitTermination()
    return {"source_rows": sum(batch.numInputRows for batch in query.recentProgress)}


def _run_schedule(spark: SparkSession, options: Options) -> dict:
    """Refresh from every source in a schedule."""
    specs = _read(spark, options.specs)
    tables = _load_named_tables(spark, options)
    return refresh_schedule(
        specs, tables, *_load_lookups_and_dimension(spark, options)
    ).report.summary()


def _run_requests(spark: SparkSession, options: Options) -> dict:
    """Process table requests and list requests from JSON Lines files."""
    requests = read_request_lines(spark, options.lines)
    tables = _load_named_tables(spark, options)
    return refresh_requests(
        requests, tables, *_load_lookups_and_dimension(spark, options)
    ).summary()


def _run_fetch(spark: SparkSession, options: Options) -> dict:
    """Refresh from one source column by calling the directory and geocoder providers."""
    source_args = _load_source(spark, options)
    dimension = _dimension(spark, options)
    return refresh_table(
        *source_args, _build_providers(options), dimension, cap=options.cap
    ).summary()


def _run_preload(spark: SparkSession, options: Options) -> dict:
    """Insert all postal directory records that are missing from the dimension."""
    lookups = _load_lookups(spark, options)
    dimension = _dimension(spark, options)
    return {"inserted": preload_directory(dimension.addresses, lookups)}


def _run_upsert(spark: SparkSession, options: Options) -> dict:
    """Insert a source's new addresses and update those that changed in the postal directory."""
    lookups = _load_lookups(spark, options)
    dimension = _dimension(spark, options)
    source_df = _read(spark, options.source)
    return _count_outcomes(
        upsert_addresses(dimension.addresses, source_df, options.column, lookups)
    )


def _run_upgrade(spark: SparkSession, options: Options) -> dict:
    """Update stored addresses with newly available geocoder coordinates."""
    addresses = _dimension(spark, options).addresses
    gazetteer = _read(spark, options.gazetteer)
    return _count_outcomes(apply_geocoder_coordinates(addresses, gazetteer))


def _run_revalidate(spark: SparkSession, options: Options) -> dict:
    """Move wrongly rejected codes into the address table."""
    lookups = _load_lookups(spark, options)
    dimension = _dimension(spark, options)
    return _count_outcomes(revalidate(dimension.invalid, dimension.addresses, lookups))


def _run_compact(spark: SparkSession, options: Options) -> dict:
    """Compact small files and deduplicate the invalid-code table."""
    dimension = _dimension(spark, options)
    version = dimension.addresses.version()
    address_count = dimension.addresses.replace(
        dimension.addresses.read().hint("rebalance"), version
    )
    return {
        "addresses": address_count,
        "invalid_codes": deduplicate_invalid_codes(dimension.invalid).count(),
    }


def _run_publish(spark: SparkSession, options: Options) -> dict:
    """Publish a point-in-time snapshot of the addresses, partitioned by state."""
    addresses = _dimension(spark, options).addresses.read()
    return {
        "location": publish_snapshot(
            addresses, options.cut_off, options.out
        ).locations()[0]
    }


def _run_export(spark: SparkSession, options: Options) -> dict:
    """Export both tables as plain Parquet, using the dataset table names."""
    paths = {}
    for name, table in _get_dimension_tables(_dimension(spark, options)).items():
        paths[name] = f"{options.out}/{name}.parquet"
        table.read().write.parquet(paths[name])
    return paths


def _run_query(spark: SparkSession, options: Options) -> dict:
    """Run a named query on a dataset and write its result as Parquet."""
    discover_queries()[options.name](spark, options.data).write.parquet(options.out)
    return {"rows": spark.read.parquet(options.out).count()}


def _read(spark: SparkSession, location: str) -> DataFrame:
    name = location.removeprefix("table:")
    return spark.read.parquet(location) if name == location else spark.table(name)


def _load_source(spark: SparkSession, options: Options) -> tuple[DataFrame, str, str]:
    origin = options.origin or options.source.removeprefix("table:")
    return _read(spark, options.source), options.column, origin


def _load_named_tables(spark: SparkSession, options: Options) -> dict[str, DataFrame]:
    return {name: _read(spark, location) for name, location in options.table}


def _dimension(spark: SparkSession, options: Options) -> Dimension:
    if _uses_option_group(
        options, ["dimension"], rather_than=["address-table", "invalid-table"]
    ):
        return Dimension.in_folder(spark, options.dimension)
    return Dimension.in_catalog(spark, options.address_table, options.invalid_table)


def _load_lookups(spark: SparkSession, options: Options) -> Lookups:
    tables = _read(spark, options.directory), _read(spark, options.gazetteer)
    return Lookups(*tables, refuse_empty=True)


def _build_providers(options: Options) -> Providers:
    services = map(pkgutil.resolve_name, (options.ask_directory, options.ask_geocoder))
    return Providers(*services, options.answers, Pace(options.rate))


def _load_lookups_and_dimension(
    spark: SparkSession, options: Options
) -> tuple[CodeLookup, Dimension]:
    has_tables = _uses_option_group(
        options,
        _LOOKUP_TABLE_OPTIONS,
        rather_than=["ask-directory", "ask-geocoder", "answers"],
    )
    lookups = _load_lookups(spark, options) if has_tables else _build_providers(options)
    return lookups, _dimension(spark, options)


def _uses_option_group(
    options: Options, group: Sequence[str], rather_than: Sequence[str]
) -> bool:
    """Return whether `group` was given. Raise unless exactly one complete option group is set."""
    names = (*group, *rather_than)
    provided = [
        name for name in names if getattr(options, name.replace("-", "_"), None)
    ]
    if provided not in (list(group), list(rather_than)):
        choices = (
            " and ".join(f"--{name}" for name in names)
            for names in (group, rather_than)
        )
        raise ValueError("give either {}, or {}".format(*choices))
    return provided == list(group)


def _get_dimension_tables(dimension: Dimension) -> dict:
    return {"addresses": dimension.addresses, "invalid_codes": dimension.invalid}


def _count_outcomes(changes: DataFrame) -> dict:
    return dict(changes.groupBy("outcome").count().collect())


# An option is required unless it has a default.
_OPTIONS = {
    "dimension": {"help": "the folder of the two tables"},
    "address-table": {"help": "the name of the address table in the catalog"},
    "invalid-table": {"help": "the name of the invalid-code table in the catalog"},
    "addresses": {"help": "the path of an address table"},
    "invalid": {"help": "the path of an invalid-code table"},
    "source": {"help": "the source table"},
    "column": {"help": "its code column"},
    "origin": {"help": "the name to store with its invalid codes", "default": None},
    "cap": {"help": "handle at most this many codes", "type": int, "default": None},
    "now": {
        "help": "stamp rows with this time",
        "type": datetime.fromisoformat,
        "default": None,
    },
    "directory": {"help": "the export of the postal directory"},
    "gazetteer": {"help": "the stored geocoder answers"},
    "checkpoint": {"help": "the folder for the stream's progress"},
    "interval": {
        "help": "keep running, with a batch every '1 minute' or so",
        "default": None,
    },
    "specs": {"help": "the schedule"},
    "lines": {"help": "the request files"},
    "table": {
        "help": "a table that may be named, by its full name or the last part of that",
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "INPUT"),
        "default": [],
    },
    "ask-directory": {"help": "the directory provider, as module:function"},
    "ask-geocoder": {"help": "the geocoder provider, as module:function"},
    "answers": {"help": "the folder for the providers' raw answers"},
    "rate": {
        "help": "calls per second to each provider",
        "type": float,
        "default": 1.0,
    },
    "cut-off": {
        "help": "such as 2023-12-01T00:00-03:00",
        "type": datetime.fromisoformat,
    },
    "name": {
        "help": "one of %(choices)s",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "data": {"help": "the data set's folder"},
    "out": {"help": "the folder to write to"},
}
_SOURCE_OPTIONS = ("source", "column", "origin")
_LOOKUP_TABLE_OPTIONS = ("directory", "gazetteer")
_PROVIDER_OPTIONS = ("ask-directory", "ask-geocoder", "answers", "rate")
# Bracketed options form mutually exclusive groups, validated by the command instead of argparse.
_DIMENSION_OPTIONS = ("[dimension]", "[address-table]", "[invalid-table]")
_LOOKUP_AND_DIMENSION_OPTIONS = (
    *(f"[{option}]" for option in (*_LOOKUP_TABLE_OPTIONS, *_PROVIDER_OPTIONS)),
    *_DIMENSION_OPTIONS,
)
_COMMANDS = {
    "adopt": (_run_import, "addresses", "invalid", "dimension"),
    "refresh": (
        _run_refresh,
        *_SOURCE_OPTIONS,
        *_LOOKUP_AND_DIMENSION_OPTIONS,
        "cap",
        "now",
    ),
    "follow": (
        _run_incremental_refresh,
        *_SOURCE_OPTIONS,
        *_LOOKUP_AND_DIMENSION_OPTIONS,
        "checkpoint",
        "interval",
    ),
    "schedule": (_run_schedule, "specs", "table", *_LOOKUP_AND_DIMENSION_OPTIONS),
    "requests": (_run_requests, "lines", "table", *_LOOKUP_AND_DIMENSION_OPTIONS),
    "fetch": (
        _run_fetch,
        *_SOURCE_OPTIONS,
        *_PROVIDER_OPTIONS,
        *_DIMENSION_OPTIONS,
        "cap",
    ),
    "preload": (_run_preload, *_LOOKUP_TABLE_OPTIONS, *_DIMENSION_OPTIONS),
    "upsert": (_run_upsert, "source", "column", *_LOOKUP_TABLE_OPTIONS, "dimension"),
    "upgrade": (_run_upgrade, "gazetteer", "dimension"),
    "revalidate": (_run_revalidate, *_LOOKUP_TABLE_OPTIONS, "dimension"),
    "compact": (_run_compact, "dimension"),
    "publish": (_run_publish, *_DIMENSION_OPTIONS, "cut-off", "out"),
    "export": (_run_export, *_DIMENSION_OPTIONS, "out"),
    "query": (_run_query, "name", "data", "out"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cepmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            settings = _OPTIONS[option_name := option.strip("[]")]
            required = option_name == option and "default" not in settings
            subparser.add_argument(f"--{option_name}", required=required, **settings)
    return parser
