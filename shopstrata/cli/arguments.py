"""The arguments that each command takes."""

import argparse
from collections.abc import Callable, Collection
from datetime import date

from shopstrata.catalog import QUERIES
from shopstrata.cli import commands
from shopstrata.cli.invocation import ALL_TABLES, Invocation
from shopstrata.days import yesterday
from shopstrata.ingest.loaded import BUSINESS_TABLES
from shopstrata.plans import layers, runs
from shopstrata.streaming.catalog import JOBS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopstrata", description="Run a job of the warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument("--archive", help="a folder of raw data as Parquet tables")
    parser.add_argument(
        "--archived-through",
        type=date.fromisoformat,
        metavar="DAY",
        help="take raw data from the archive up to this day only, and later days as loaded",
    )
    parser.add_argument("--format", choices=("parquet", "orc"), default="parquet")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Invocation], None], name: str = ""
    ) -> argparse.ArgumentParser:
        name = name or command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = subparsers.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        return subparser

    extracting = _add_database_arguments(
        _add_day_arguments(add(commands.extract)), required=False
    )
    extracting.add_argument(
        "--dump", metavar="FOLDER", help="a source of Parquet tables"
    )
    extracting.add_argument("--tables", nargs="+", metavar="TABLE", help="default: all")
    extracting.add_argument(
        "--shards",
        nargs="+",
        action="append",
        default=[],
        metavar="TABLE",
        help="tables that land as one, under the first's name; once per such group",
    )
    _add_day_arguments(add(commands.receive))
    _add_day_arguments(add(commands.load_logs))
    _add_day_arguments(add(commands.load_business_feeds), BUSINESS_TABLES)
    for layer in layers.LAYERS:
        _add_day_arguments(
            add(commands.build_layer, layer.name), layer.by_name
        ).set_defaults(layer=layer)
    _add_day_arguments(add(commands.restate_earlier_days))
    _add_day_arguments(add(commands.serve_reports))
    _add_database_arguments(_add_report_arguments(add(commands.export)), required=True)
    _add_report_arguments(add(commands.export_to_folder)).add_argument(
        "path", help="the targets' folder"
    )

    _add_day_arguments(add(commands.run_day))
    _add_day_arguments(add(commands.take_over_history))
    backfilling = _add_date_range_arguments(add(commands.backfill))
    backfilling.add_argument("--days-per-run", type=int, default=runs.DAYS_PER_RUN)
    _add_date_range_arguments(add(commands.draft_calendar)).add_argument(
        "path", help="a new folder"
    )
    add(commands.load_calendar).add_argument("path", help="a file or a folder")
    add(commands.unused_folders).add_argument(
        "--keep", type=int, default=30, metavar="VERSIONS"
    )

    _add_topic_arguments(add(commands.realtime))
    _add_topic_arguments(_add_day_arguments(add(commands.stream))).add_argument(
        "job", choices=JOBS
    )

    _add_day_arguments(add(commands.check_day))
    asking = add(commands.sql)
    asking.add_argument("statement")
    asking.add_argument("path", help="a new folder")
    querying = add(commands.query)
    querying.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    querying.add_argument("path", help="a new folder")
    return parser


def _add_day_arguments(
    command: argparse.ArgumentParser, tables: Collection[str] = ()
) -> argparse.ArgumentParser:
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        default=yesterday(),
        help="default: yesterday, in UTC",
    )
    if tables:
        command.add_argument(
            "--table", choices=(ALL_TABLES, *tables), default=ALL_TABLES
        )
    return command


def _add_date_range_arguments(
    command: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    for end in ("first", "last"):
        command.add_argument(end, type=date.fromisoformat, help=f"the {end} day")
    return command


def _add_report_arguments(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    reports = layers.REPORTS.by_name
    default = "default: all that the target has"
    command.add_argument(
        "--tables", nargs="+", choices=reports, metavar="REPORT", help=default
    )
    command.add_argument(
        "--since", type=date.fromisoformat, metavar="DAY", help="default: ever"
    )
    return command


def _add_database_arguments(
    command: argparse.ArgumentParser, required: bool
) -> argparse.ArgumentParser:
    command.add_argument(
        "--jdbc-url", action="append", required=required, help="once per shard"
    )
    command.add_argument(
        "--jdbc-properties", metavar="FILE", help="JSON: user, password, ..."
    )
    return command


def _add_topic_arguments(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    command.add_argument(
        "--kafka", metavar="SERVERS", help="default: the archive's lines"
    )
    command.add_argument(
        "--every", help="such as '30 seconds'; default: catch up and stop"
    )
    command.add_argument(
        "--batch-limit", type=int, help="most Kafka records or files in a batch"
    )
    return command
