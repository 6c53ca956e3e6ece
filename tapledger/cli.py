"""The command line: the daily job, its incremental and streaming forms, and every named query."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapledger.catalog import Query, all_queries
from tapledger.errors import ConfigurationError, InputError
from tapledger.plans.cleaning import BUS_FEED, FEEDS, SHELTER_FEED
from tapledger.plans.refresh import refresh
from tapledger.plans.restatement import update_reports
from tapledger.plans.routing import RouteLookup
from tapledger.sinks.database import Database
from tapledger.sinks.parquet import ParquetStore
from tapledger.sources.parquet import ParquetTables
from tapledger.streaming.cleaning import build_cleaning_job
from tapledger.streaming.sessions import build_bus_sessions_job
from tapledger.streaming.totals import (
    build_card_balances_job,
    build_reports_job,
    build_shelter_load_job,
)
from tapledger.streaming.trips import build_trips_job

# Streaming job factories by name. Each takes the output store and the lookup tables.
STREAMS = {
    "bus_taps": lambda store, _: build_cleaning_job(store, BUS_FEED),
    "shelter_taps": lambda store, _: build_cleaning_job(store, SHELTER_FEED),
    "reports": lambda store, lookups: build_reports_job(
        store, RouteLookup.build(lookups)
    ),
    "shelter_load": lambda store, _: build_shelter_load_job(store),
    "card_balances": lambda store, _: build_card_balances_job(store),
    "trips": lambda store, _: build_trips_job(store),
    "bus_sessions": lambda store, _: build_bus_sessions_job(store),
}


def _create_session(args: argparse.Namespace) -> SparkSession:
    spark_conf = {"spark.ui.enabled": "false", **dict(args.conf)}
    return (
        SparkSession.builder.appName("tapledger").config(map=spark_conf).getOrCreate()
    )


def _list(_: argparse.Namespace) -> None:
    for name, query_fn in all_queries().items():
        print(f"{name:26} {inspect.getdoc(query_fn).splitlines()[0]}")


def _refresh(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    refresh(
        spark,
        args.source_dir,
        args.output_dir,
        database=Database.from_environment(spark),
        catalog_database=args.catalog_database,
        file_names=dict(args.file),
        table_names=dict(args.table),
        time_patterns=args.time_pattern,
    )


def _update(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    tables = ParquetTables(spark, args.delivery_dir)
    new_taps = {feed.table: tables[feed.table] for feed in FEEDS}
    store = ParquetStore(spark, args.output_dir, names=dict(args.table))
    update_reports(store, new_taps, RouteLookup.build(tables), args.time_pattern)


def _stream(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    lookups = ParquetTables(spark, args.lookup_dir or args.inbox)
    job = STREAMS[args.job](ParquetStore(spark, args.output_dir), lookups)
    job.start(
        args.inbox, {"processingTime": args.every} if args.every else None
    ).awaitTermination()


def _parse_option(query_fn: Query, name: str, text: str) -> object:
    """Parse the value of an optional query parameter using the type of its default."""
    parameter = inspect.signature(query_fn).parameters.get(name)
    if name == "output_dir" and parameter:
        return text
    if parameter and isinstance(parameter.default, int):
        return int(text)
    if parameter and isinstance(parameter.default, dt.date):
        return parameter.default.fromisoformat(text)
    raise ConfigurationError(f"{query_fn.__name__} has no option {name}")


def _run(args: argparse.Namespace) -> None:
    query_fn = all_queries()[args.name]
    options = {name: _parse_option(query_fn, name, text) for name, text in args.set}
    result = query_fn(_create_session(args), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _pair, "action": "append", "default": []}
    parser = argparse.ArgumentParser(prog="tapledger", description=__doc__)
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _list, "name every query and its purpose")

    refresh_parser = add_command(
        "refresh", _refresh, "rebuild the cleaned taps and reports from CSV sources"
    )
    refresh_parser.add_argument("source_dir")
    refresh_parser.add_argument("output_dir")
    refresh_parser.add_argument(
        "--file", metavar="SOURCE=NAME", help="a source's file name", **key_value_kwargs
    )
    refresh_parser.add_argument(
        "--catalog-database", help="also register the tables in this database"
    )

    update_parser = add_command(
        "update", _update, "merge a delivery of taps and rewrite the affected days"
    )
    update_parser.add_argument(
        "delivery_dir", help="the new taps and the whole lookups, as Parquet"
    )
    update_parser.add_argument("output_dir")

    for job_parser in (refresh_parser, update_parser):
        job_parser.add_argument(
            "--table",
            metavar="TABLE=NAME",
            help="an output table's name",
            **key_value_kwargs,
        )
        job_parser.add_argument(
            "--time-pattern",
            action="append",
            default=[],
            help="a time form like 'M/d/yyyy H:mm'",
        )

    stream_parser = add_command("stream", _stream, "start or resume a streaming job")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "inbox", help="holds the folders bus_taps and shelter_taps"
    )
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--lookup-dir", help="the lookup tables as Parquet; default: the inbox"
    )
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )

    run_parser = add_command("run", _run, "run one query on a folder of Parquet tables")
    run_parser.add_argument("name", choices=all_queries(), metavar="name")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="output_dir, cutoff or seed",
        **key_value_kwargs,
    )
    run_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tapledger").setLevel(logging.INFO)
    try:
        args.action(args)
    except (InputError, ConfigurationError) as error:
        print(f"tapledger: {error}", file=sys.stderr)
        return 1
    return 0
