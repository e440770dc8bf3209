"""Command-line interface: argument parsing and exit codes that report failures to a scheduler."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from starmart import commands
from starmart.catalog import QUERIES
from starmart.quality.checks import ChecksFailed
from starmart.session import build_session
from starmart.storage.scratch import scratch_cleanup
from starmart.warehouse.load import LoadRejected
from starmart.warehouse.publish import PublicationFailed
from starmart.warehouse.store import StaleLoad

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if a data quality check fails or a load or publish is rejected."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = build_session(options.master)
    spark.sparkContext.setLogLevel(options.spark_log_level)
    try:
        with scratch_cleanup():
            options.run(spark, options)
    except (ChecksFailed, LoadRejected, PublicationFailed, StaleLoad) as exc:
        log.error("%s", exc)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starmart", description="Order warehouse and delivery analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--spark-log-level", default="WARN", help="how much Spark itself logs"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(handler, *option_groups) -> ArgumentParser:
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            handler.__name__, help=summary, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(commands.extract, _raw_sources, _output)
    add_command(commands.stage, _source, _calendar, _output)
    etl = add_command(commands.etl, _raw_sources, _calendar, _warehouse)
    etl.add_argument(
        "--skip-checks", action="store_true", help="do not check the staged model"
    )
    etl.add_argument(
        "--landed-sheets",
        action="store_true",
        help="use the xl_ tables, not workbook_files",
    )
    add_command(commands.sync, _source, _warehouse)
    add_command(commands.merge, _source, _output)
    add_command(commands.audit, _warehouse)
    add_command(commands.dashboard, _stored_star, _filters, _output)
    add_command(commands.export, _stored_star, _filters, _output)
    publish = add_command(commands.publish, _warehouse, _connection)
    publish.add_argument("--jdbc-url", required=True, help="the database to publish to")
    add_command(commands.sql, _warehouse, _result).add_argument("statement")
    stream = add_command(commands.stream, _source, _output)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--interval", help="keep running, and look for rows every '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    query = add_command(commands.query, _source, _result)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="folder of landed source tables"
    )


def _raw_sources(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of landed source tables")
    source_group.add_argument("--jdbc-url", help="the operational database")
    parser.add_argument(
        "--workbooks", help="folder of drop folders, in place of workbook_files"
    )
    _connection(parser)


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")


def _stored_star(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--warehouse", help="folder of the warehouse")
    source_group.add_argument(
        "--jdbc-url", help="a database to which the warehouse was published"
    )
    _connection(parser)


def _connection(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-options", help="JSON file with user, password and other options"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="connections per table"
    )


def _calendar(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="first day of the calendar"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="last day of the calendar"
    )


def _filters(parser: ArgumentParser) -> None:
    parser.add_argument("--year", type=int)
    for name in ("employee", "region", "territory"):
        parser.add_argument(
            f"--{name}", action="append", default=[], help="may be repeated"
        )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write to")


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write a new Parquet table here instead of printing"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
