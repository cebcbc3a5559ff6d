"""Command-line interface to refresh the database and run queries, streaming jobs or SQL."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from comptoir import jobs, learning, plans, streaming
from comptoir.jobs.database import register_tables
from comptoir.jobs.refresh import refresh_from_csv, refresh_from_delivery
from comptoir.model import SOURCE_TABLES
from comptoir.plans.dashboard import Selection
from comptoir.plans.reports import register_views
from comptoir.plans.rfm import SCORING_DATE, TiedQuintilesError
from comptoir.session import create_local_session
from comptoir.sources.csv_files import ingest_csv_lines, write_csv
from comptoir.sources.tables import open_tables, open_warehouse
from comptoir.sources.warehouse import MissingTableError, Warehouse
from comptoir.sources.weather import read_responses
from comptoir.streaming import closing, ingest, revenue, shoppers
from comptoir.streaming.job import read_feed

STREAMING_JOBS = {
    "purchase_ingest": ingest.PurchaseIngest,
    "monthly_revenue": revenue.MonthlyRevenue,
    "category_revenue": revenue.CategoryRevenue,
    "sliding_kpis": revenue.SlidingKpis,
    "rfm_metrics": shoppers.RfmMetrics,
    "basket_sessions": shoppers.BasketSessions,
    "daily_close": closing.DailyClose,
}


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all ``run_<name>(spark, data_dir, ...)`` functions, keyed by name."""
    queries = {}
    for package in (plans, jobs, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.startswith("run_"):
                    queries[name.removeprefix("run_")] = member
    return dict(sorted(queries.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="comptoir", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh = commands.add_parser(
        "refresh", help="Rebuild the database from CSV and score buyers."
    )
    refresh.add_argument("--csv", required=True, help="folder with the five CSV inputs")
    refresh.add_argument("--output", required=True, help="warehouse folder")
    refresh.add_argument(
        "--weather", help="saved JSON responses, or a Parquet table of them"
    )
    refresh.add_argument("--as-of", type=date.fromisoformat, default=SCORING_DATE)
    mode = refresh.add_mutually_exclusive_group()
    mode.add_argument(
        "--quarantine", action="store_true", help="set bad records aside and go on"
    )
    mode.add_argument(
        "--stop-after-load", action="store_true", help="score in the next run"
    )
    refresh.set_defaults(command=_refresh)

    run = commands.add_parser("run", help="Run a report, an analysis or a job by name.")
    query_parsers = run.add_subparsers(required=True, metavar="NAME")
    for name, query in find_queries().items():
        query_parser = query_parsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        _add_result_options(query_parser)
        _add_query_options(query_parser, query)
        query_parser.set_defaults(command=_run, query=query)

    sql = commands.add_parser("sql", help="Run a SQL query over the tables and views.")
    sql.add_argument("statement")
    _add_result_options(sql)
    sql.set_defaults(command=_sql)

    stream = commands.add_parser(
        "stream", help="Follow till messages as they land in a folder."
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    _add_result_options(stream)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet messages land"
    )
    stream.add_argument(
        "--output", required=True, help="warehouse folder of this stream"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.set_defaults(command=_stream)
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="warehouse or folder of Parquet tables"
    )
    parser.add_argument("--save", help="write the whole result to this new folder")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if not saving"
    )


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add CLI options for the query's parameters, inferring types from their defaults."""
    for parameter in _get_query_parameters(query):
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, Selection):
            parser.add_argument("--season")
            parser.add_argument("--channels", nargs="+")
            parser.add_argument("--country")
            parser.add_argument("--segments", nargs="+")
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        elif default is None:
            parser.add_argument(
                option, help="default: a new folder under spark.checkpoint.dir"
            )
        else:
            convert = {date: date.fromisoformat, Decimal: amount}.get(
                type(default), type(default)
            )
            parser.add_argument(
                option, type=convert, default=default, help="default: %(default)s"
            )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    weather = read_responses(spark, args.weather)
    if args.quarantine:
        lines = ingest_csv_lines(spark, args.csv)
        report = refresh_from_delivery(
            Warehouse(spark, args.output), lines, weather, args.as_of
        )
    else:
        report = refresh_from_csv(
            spark, args.csv, weather, args.output, args.as_of, args.stop_after_load
        )
    return 0 if report.published else 1


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    query_kwargs = {}
    for parameter in _get_query_parameters(args.query):
        if not isinstance(parameter.default, Selection):
            query_kwargs[parameter.name] = getattr(args, parameter.name)
        elif any(filters := (args.season, args.channels, args.country, args.segments)):
            query_kwargs[parameter.name] = Selection(*filters)
    return _output_result(args.query(spark, args.data, **query_kwargs), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    tables = open_tables(spark, args.data)
    register_tables(tables, names=tables)
    if all(table.name in tables for table in SOURCE_TABLES):
        register_views(tables)
    return _output_result(spark.sql(args.statement), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    job = STREAMING_JOBS[args.job](open_warehouse(spark, args.data, args.output))
    job.start(read_feed(spark, args.inbox, job.source), args.every).awaitTermination()
    return _output_result(job.result(), args) if job.last_batch >= 0 else 0


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.save is None:
        result.show(args.show, truncate=60)
    elif args.format == "csv":
        write_csv(result, args.save)
    else:
        result.write.parquet(args.save)
    return 0


def _get_spark_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, or create a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("comptoir").getOrCreate()
    return create_local_session(os.cpu_count() or 1)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("comptoir").setLevel(logging.INFO)
    try:
        return args.command(spark or _get_spark_session(), args)
    except (MissingTableError, TiedQuintilesError) as error:
        print(error, file=sys.stderr)
        return 1
