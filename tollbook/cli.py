"""Command-line interface. Exits with a non-zero status on any failure."""

import argparse
import inspect
import logging
import os
import re
from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from tollbook.catalog import discover_queries
from tollbook.plans import erasure, history, loads, merging, transfer, views
from tollbook.plans.deliveries import IncrementalRefresh
from tollbook.plans.layers import Layers
from tollbook.plans.refresh import DeliveryFolders, publish_report, refresh_from_files
from tollbook.rules import (
    DEFAULT_FILE_PREFIXES,
    DEFAULT_PRIORITIES,
    DEFAULT_THRESHOLD,
    Rules,
)
from tollbook.schemas import DIMENSION, FACT, PHONE
from tollbook.session import OUTPUT_FOLDER_SETTING, build_session
from tollbook.sources.database import Database, publish_star
from tollbook.sources.delimited import (
    LOOKUP_FILE_SPEC,
    SUBSCRIBER_HEADERS,
    USAGE_FILE_SPEC,
    FileSpec,
    subscriber_file_spec,
)
from tollbook.sources.warehouse import Warehouse
from tollbook.streaming.launch import JOBS

# JDBC credentials are read from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "TOLLBOOK_DB_USER", "password": "TOLLBOOK_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tollbook").setLevel(logging.INFO)
    args.command(args)


def _run_refresh(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    folders = _get_delivery_folders(args)
    rules = _rules(args)
    refresh_from_files(
        warehouse,
        folders,
        args.exports,
        rules,
        args.keep_usage,
        args.upper_case_headers,
    )


def _merge(args: argparse.Namespace) -> None:
    input_paths = [args.subscribers, args.usage, args.lookup]
    if any(input_paths) if args.data else not all(input_paths):
        raise SystemExit(
            "Give either --data, or all of --subscribers, --usage and --lookup"
        )
    warehouse, rules = _warehouse(args), _rules(args)
    job = IncrementalRefresh(warehouse, rules)
    if args.data:
        delivery = Layers(warehouse.spark, args.data, rules)
        job.take_in(
            args.delivery, delivery.subscribers, delivery.raw_usage, delivery.lookup
        )
    else:
        job.take_in_files(args.delivery, _get_delivery_folders(args))
    if args.exports:
        job.publish_report(args.exports, args.upper_case_headers)


def _run_update(args: argparse.Namespace) -> None:
    warehouse, (subscriber_spec, usage_spec, _) = _warehouse(args), _build_file_kinds(
        args
    )
    merging.merge_files(
        warehouse, args.subscribers, args.usage, subscriber_spec, usage_spec
    )
    publish_report(warehouse, args.exports, args.upper_case_headers)


def _run_erase(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    erasure_summary = erasure.erase_phones(
        warehouse, warehouse.spark.read.text(args.phones).toDF(PHONE)
    )
    erasure_summary.show(erasure_summary.count(), truncate=False)


def _run_dump(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    if not warehouse.exists(DIMENSION):
        raise SystemExit(
            f"No refresh has filled {args.warehouse}, so there is nothing to dump"
        )
    transfer.dump_warehouse(warehouse, args.dumps)


def _run_restore(args: argparse.Namespace) -> None:
    transfer.restore_warehouse(_warehouse(args), args.dumps)


def _run_sql(args: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session().newSession(), args.warehouse, args.database)
    loads.create_tables(warehouse)
    if warehouse.exists(history.USAGE):
        views.define_views(warehouse, _rules(args))
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    result = warehouse.spark.sql(args.statement)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _publish(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    dimension = warehouse.read(DIMENSION)
    fact = warehouse.read(FACT)
    if dimension.isEmpty():
        raise SystemExit(
            f"No refresh has filled {args.warehouse}, so the database is left as it is"
        )
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    publish_star(
        Database(args.url, credentials, connections=args.connections),
        warehouse,
        dimension,
        fact,
    )


def _run_stream(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    job, streams = JOBS[args.job](
        warehouse, Layers(warehouse.spark, args.data, _rules(args))
    )
    if args.every:
        job.start(*streams, processingTime=args.every)
        warehouse.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*streams)
        if args.complete:
            job.flush()
        job.result().show(truncate=40)


def _run_query(args: argparse.Namespace) -> None:
    spark = build_session().newSession()
    query = discover_queries()[args.name]
    if args.output:
        spark.conf.set(OUTPUT_FOLDER_SETTING, args.output)
        query(spark, args.data).write.parquet(f"{args.output}/{args.name}")
    else:
        query(spark, args.data).show(truncate=40)


def _list_queries(_args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.database)


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(
        args.threshold,
        {**DEFAULT_PRIORITIES, **dict(args.priority)},
        args.decimal_comma,
    )


def _get_delivery_folders(args: argparse.Namespace) -> DeliveryFolders:
    folders = DeliveryFolders(
        args.subscribers, args.usage, args.lookup, *_build_file_kinds(args)
    )
    if (
        unknown_sources := dict(args.priority).keys()
        - folders.subscriber_kind.prefixes.keys()
    ):
        raise SystemExit(f"No --prefix names the source system {min(unknown_sources)}")
    return folders


def _build_file_kinds(args: argparse.Namespace) -> list[FileSpec]:
    prefixes = {**DEFAULT_FILE_PREFIXES, **dict(args.prefix)}
    headers = {
        column: [
            *aliases,
            *(alias for target_column, alias in args.header if target_column == column),
        ]
        for column, aliases in SUBSCRIBER_HEADERS.items()
    }
    return [
        replace(spec, delimiters=(*spec.delimiters, *args.delimiter))
        for spec in (
            subscriber_file_spec(prefixes, headers),
            USAGE_FILE_SPEC,
            LOOKUP_FILE_SPEC,
        )
    ]


def _parse_source_setting(text: str) -> tuple[str, str]:
    source, _, value = text.partition("=")
    if not re.fullmatch("[A-Z0-9_]+", source) or not value:
        raise argparse.ArgumentTypeError(
            "expected a source system's name in capitals, then '=' and a value"
        )
    return source, value


def _parse_header_mapping(text: str) -> tuple[str, str]:
    column, _, alias = text.partition("=")
    if column not in SUBSCRIBER_HEADERS or not re.fullmatch(r"\w+", alias):
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(SUBSCRIBER_HEADERS)}, then '=' and a name with _ for spaces and punctuation"
        )
    return column, alias


def _parse_delimiter(text: str) -> str:
    if not re.fullmatch(r'[^\w"]', text):
        raise argparse.ArgumentTypeError("expected one character such as , or |")
    return text


def _parse_priority(text: str) -> tuple[str, int]:
    source, priority = _parse_source_setting(text)
    if not priority.removeprefix("-").isdecimal():
        raise argparse.ArgumentTypeError("expected a whole number after '='")
    return source, int(priority)


def _parse_amount(text: str) -> Decimal:
    if not text.replace(".", "", 1).isdecimal():
        raise argparse.ArgumentTypeError("expected an amount such as 30 or 29.50")
    return Decimal(text)


def _build_warehouse_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    parser.add_argument("--database", help="name of the warehouse in Spark's catalog")
    return parser


def _build_load_parser() -> argparse.ArgumentParser:
    parser = _build_warehouse_parser()
    parser.add_argument(
        "--threshold",
        type=_parse_amount,
        default=DEFAULT_THRESHOLD,
        help="qualifying weekly revenue",
    )
    parser.add_argument(
        "--priority",
        type=_parse_priority,
        action="append",
        default=[],
        metavar="SOURCE=N",
        help="a source's priority",
    )
    parser.add_argument(
        "--decimal-comma",
        action="store_true",
        help="read a revenue like 12,50 as 12.50",
    )
    return parser


def _build_delivery_parser(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "--subscribers", required=required, help="folder of subscriber files"
    )
    parser.add_argument("--usage", required=required, help="folder of usage files")
    parser.add_argument(
        "--exports",
        required=required,
        help="folder in which each report gets its own folder",
    )
    parser.add_argument(
        "--upper-case-headers",
        action="store_true",
        help="write the report's headers in capitals",
    )
    parser.add_argument(
        "--prefix",
        type=_parse_source_setting,
        metavar="SOURCE=TEXT",
        help="start of its files; may be new",
        **repeatable,
    )
    parser.add_argument(
        "--header",
        type=_parse_header_mapping,
        metavar="COLUMN=NAME",
        help="one more header name",
        **repeatable,
    )
    parser.add_argument(
        "--delimiter",
        type=_parse_delimiter,
        help="one more delimiter to look for in headers",
        **repeatable,
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tollbook", description="Subscriber and usage analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh = subparsers.add_parser(
        "refresh",
        parents=[_build_load_parser(), _build_delivery_parser(True)],
        help="rebuild everything from files",
    )
    refresh.set_defaults(command=_run_refresh)
    refresh.add_argument(
        "--lookup", required=True, help="folder of the usage type file"
    )
    refresh.add_argument(
        "--keep-usage",
        action="store_true",
        help="store the usage too, for SQL views and 'update'",
    )

    update = subparsers.add_parser(
        "update",
        parents=[_build_warehouse_parser(), _build_delivery_parser(True)],
        help="merge new files into a refresh",
    )
    update.set_defaults(command=_run_update)

    erase = subparsers.add_parser(
        "erase", parents=[_build_warehouse_parser()], help="erase subscribers for good"
    )
    erase.set_defaults(command=_run_erase)
    erase.add_argument(
        "--phones", required=True, help="text file with one phone on each line"
    )

    for name, command, help_prefix in (
        ("dump", _run_dump, "write the core tables to"),
        ("restore", _run_restore, "load"),
    ):
        subparser = subparsers.add_parser(
            name,
            parents=[_build_warehouse_parser()],
            help=f"{help_prefix} comma-separated dumps",
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--dumps",
            required=True,
            help="folder in which each table has its own folder",
        )

    merge = subparsers.add_parser(
        "merge",
        parents=[_build_load_parser(), _build_delivery_parser(False)],
        help="take in one numbered delivery",
    )
    merge.set_defaults(command=_merge)
    merge.add_argument("--lookup", help="folder of the usage type file")
    merge.add_argument(
        "--data",
        help="folder of this delivery's Parquet feeds, in place of delimited files",
    )
    merge.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="its number from 0; the latest may be run again",
    )

    sql = subparsers.add_parser(
        "sql",
        parents=[_build_load_parser()],
        help="query a refreshed warehouse's tables and views",
    )
    sql.set_defaults(command=_run_sql)
    sql.add_argument("statement", help=f"such as 'SELECT * FROM {views.REPORT_VIEW}'")
    sql.add_argument(
        "--output",
        help="folder that keeps the result as Parquet; without it, rows are shown",
    )

    publish = subparsers.add_parser(
        "publish",
        parents=[_build_warehouse_parser()],
        help="copy a refresh to a database",
    )
    publish.set_defaults(command=_publish)
    publish.add_argument(
        "--url",
        required=True,
        help=f"JDBC URL; log in with {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    )
    publish.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="tasks that write each table",
    )

    stream = subparsers.add_parser(
        "stream", parents=[_build_load_parser()], help="run a streaming job"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--data",
        required=True,
        help="folder of the feeds; a streamed feed is a folder that grows",
    )
    run_mode_group = stream.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--every",
        help="keep running at an interval like '5 minutes'; without it, catch up and stop",
    )
    run_mode_group.add_argument(
        "--complete",
        action="store_true",
        help="the last delivery is whole, so hold no alert back",
    )

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of those that 'list' shows",
    )
    query.add_argument("--data", required=True, help="folder of the Parquet feeds")
    query.add_argument(
        "--output",
        help="folder that keeps the result, tables and exports; without it, rows are shown",
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser
