"""Run the ticket pipeline. Each command is one step for a scheduler to call, and exits with 1 if that step failed."""

import argparse
import importlib
import os
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake import queries
from tallylake.functions.times import utc_now
from tallylake.jobs import bronze, ingest, models, platforms, schedule, setup
from tallylake.jobs.silver import UnreadableRecord
from tallylake.operators.checks import ChecksFailed
from tallylake.plans import control, pages
from tallylake.runtime.scratch import tidy
from tallylake.runtime.session import build_session
from tallylake.sources import api
from tallylake.sources.page_requests import Endpoint
from tallylake.sources.stage import Stage
from tallylake.storage.lake import Lake, MissingTable
from tallylake.streaming.arrivals import load_files_from_folder
from tallylake.streaming.layers import start_revenue_stream
from tallylake.streaming.monitors import monitor_loads
from tallylake.tickets import API_TICKETS, TICKETS

TOKEN_ENV_VAR = "TALLYLAKE_API_TOKEN"

_MAX_DISPLAY_ROWS = 50
_OUTPUT_HELP = "write the whole result to this new Parquet folder instead of showing its first rows"


class StepFailed(RuntimeError):
    """Raised when a command runs to completion but part of its work failed."""


_HANDLED_ERRORS = (
    StepFailed,
    MissingTable,
    UnreadableRecord,
    ChecksFailed,
    ingest.InvalidBookmark,
    platforms.PlatformNotLanded,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.cores)
    try:
        with tidy():
            args.run(Lake(spark, args.lake) if "lake" in args else spark, args)
    except _HANDLED_ERRORS as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0


def _setup(lake: Lake, args: Namespace) -> None:
    """Create the layers and copy the existing Bronze, Silver, audit and watermark tables into them."""
    setup.initialize_lake(lake, args.data_dir)
    _show(setup.summarize_state_tables(lake))


def _ingest_table(lake: Lake, args: Namespace) -> None:
    """Run one ingest cycle from the vendor's Parquet table."""
    report_df = ingest.ingest_table(
        lake, TICKETS, lake.spark.read.parquet(args.table), args.clock or utc_now()
    )
    _show_and_check_report(report_df, "status", control.FAILED)


def _ingest_api(lake: Lake, args: Namespace) -> None:
    """Run one ingest cycle from the paginated API, or from a recorded request log."""
    if api.is_live_api(args.address):
        runs_df = ingest.ingest_api(
            lake, TICKETS, _build_endpoint(args), args.entities, args.connections
        )
    else:
        runs_df = ingest.ingest_requests(
            lake, TICKETS, api.read_api(lake.spark, args.address), args.max_attempts
        )
    _show_and_check_report(
        runs_df.select("run_id", "outcome", "pages_read", "record_count"),
        "outcome",
        pages.FAILED,
    )


def _schedule(lake: Lake, args: Namespace) -> None:
    """Ingest from the API or the vendor's table, refresh Silver and Gold, and run the data quality checks."""
    feed = (
        _build_endpoint(args)
        if api.is_live_api(args.address)
        else lake.spark.read.parquet(args.address)
    )
    result = schedule.run_schedule(lake, feed, args.clock, args.entities, args.publish)
    _show(result.ingest)
    result.checks.require_passed()


def _platforms(lake: Lake, args: Namespace) -> None:
    """Ingest other platforms' deliveries and rebuild the unified Silver and Gold tables."""
    platforms.unify_platforms(lake, lake.spark.read.parquet(args.table))


def _publish(lake: Lake, _args: Namespace) -> None:
    """Show the current Silver and Gold rows in Spark's catalog, under names like gold.fact_revenue."""
    print(*models.publish_models(lake), sep="\n")


def _load(lake: Lake, args: Namespace) -> None:
    """Load the JSON files added to a folder since the last run."""
    load_files_from_folder(lake, TICKETS, args.folder, args.every).awaitTermination()


def _replay(lake: Lake, args: Namespace) -> None:
    """Reload staged batches, for example after a file was repaired."""
    stage = (
        Stage(lake.spark, args.folder)
        if args.folder
        else ingest.get_stage(lake, TICKETS)
    )
    _show_and_check_report(
        bronze.replay_batches(lake, TICKETS, stage, args.batches),
        "status",
        control.FAILED,
    )


def _run(lake: Lake, args: Namespace) -> None:
    """Merge new Bronze rows into Silver and rebuild Gold."""
    layers = [args.only] if args.only else models.MODEL_LAYERS
    models.run_models(
        lake,
        layers,
        args.full_refresh,
        args.strict,
        API_TICKETS if args.last_sent else TICKETS,
    )


def _follow(lake: Lake, args: Namespace) -> None:
    """Stream new Bronze rows into the live Silver table, the running revenue totals and the load monitor."""
    bronze_table = lake.open(TICKETS.bronze.layer, TICKETS.bronze.name)
    streams = [
        start_revenue_stream(lake, bronze_table, args.every),
        monitor_loads(lake, bronze_table, args.every),
    ]
    try:
        while streams:
            streams = [
                stream for stream in streams if not stream.awaitTermination(timeout=1)
            ]
    finally:
        for stream in streams:
            stream.stop()


def _test(lake: Lake, _args: Namespace) -> None:
    """Run the data quality checks on Silver and Gold."""
    result = models.run_checks(lake)
    _show(result.report.orderBy("table_name", "column_name", "check_name"))
    result.require_passed()


def _compact(lake: Lake, _args: Namespace) -> None:
    """Compact the small data folders created by frequent loads."""
    for table in lake.tables():
        table.compact()


def _unused(lake: Lake, args: Namespace) -> None:
    """List folders not referenced by recent table versions, and superseded uploads. Run while no job is writing."""
    unused_paths = (
        path
        for table in lake.tables()
        for path in table.unused_folders(args.keep_versions)
    )
    for path in (*unused_paths, *ingest.get_stage(lake, TICKETS).replaced_folders()):
        print(path)


def _sql(lake: Lake, args: Namespace) -> None:
    """Run SQL against the lake's tables, exposed as views with names like gold_fact_revenue."""
    lake.create_views()
    _write_or_show(lake.spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    _write_or_show(args.name(spark, args.data_dir), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, needs_lake: bool = True) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_lake:
            subparser.add_argument("lake", help="the lake's root folder")
        return subparser.add_argument

    def add_api_options(add: Callable, fallback_help: str) -> None:
        url_help = f"a URL, which may hold {{entity}} and is sent the token in ${TOKEN_ENV_VAR}"
        add("address", help=f"{url_help}; or {fallback_help}")
        add(
            "--entities",
            nargs="+",
            default=[TICKETS.entity],
            help="the feeds to read from a URL",
        )
        add(
            "--max-attempts",
            type=int,
            default=Endpoint.max_attempts,
            help="the most requests for one page",
        )
        add(
            "--backoff-base",
            type=float,
            default=Endpoint.backoff_base,
            help="wait this to the n seconds after try n",
        )
        add(
            "--page-size",
            type=int,
            default=Endpoint.page_size,
            help="the records per page after a bookmark",
        )
        add(
            "--backfill-page-size",
            type=int,
            default=Endpoint.backfill_page_size,
            help="and without a bookmark",
        )

    add = add_command("setup", _setup)
    add("data_dir", help="the folder of the existing tables")

    add = add_command("ingest-table", _ingest_table)
    add("table", help="the Parquet table of tickets")
    add(
        "--clock",
        type=datetime.fromisoformat,
        help="the source's time as ISO text (default: now)",
    )

    add = add_command("ingest-api", _ingest_api)
    add_api_options(add, "a log's path")
    add(
        "--connections",
        type=int,
        default=api.DEFAULT_CONNECTIONS,
        help="the most requests at one time",
    )

    add = add_command("schedule", _schedule)
    add_api_options(add, "a Parquet table")
    add(
        "--clock",
        type=datetime.fromisoformat,
        help="a table's time as ISO text (default: now)",
    )
    add(
        "--publish",
        action="store_true",
        help="publish the tables if they pass the checks",
    )

    add = add_command("platforms", _platforms)
    add("table", help="the Parquet table of the platforms' deliveries")

    add = add_command("load", _load)
    add("folder", help="where files arrive as batch_id=<id>/<name>")
    add("--every", help="keep running and look at this interval, such as '1 minute'")

    add = add_command("replay", _replay)
    add(
        "--folder",
        help="the folder that holds the files (default: the lake's own stage)",
    )
    add("--batches", nargs="+", help="the batch ids (default: all)")

    add = add_command("run", _run)
    add("--only", choices=models.MODEL_LAYERS, help="run the models of one layer")
    add("--full-refresh", action="store_true", help="rebuild Silver from all of Bronze")
    add(
        "--strict",
        action="store_true",
        help="stop at an unreadable price or time instead of quarantining it",
    )
    add(
        "--last-sent",
        action="store_true",
        help="of a ticket's versions within one batch, keep the last one sent",
    )

    add = add_command("follow", _follow)
    add("--every", help="keep running and look at this interval, such as '1 minute'")

    add_command("test", _test)
    add_command("publish", _publish)
    add_command("compact", _compact)

    add = add_command("unused", _unused)
    add(
        "--keep-versions",
        type=int,
        default=100,
        help="how many versions of each table stay readable",
    )

    add = add_command("sql", _sql)
    add("statement")
    add("--output", help=_OUTPUT_HELP)

    add = add_command("query", _query, needs_lake=False)
    add(
        "name",
        type=_named_query,
        help="a function of tallylake.queries, such as fact_revenue",
    )
    add("data_dir", help="the folder of the tables")
    add("--output", help=_OUTPUT_HELP)
    return parser


def _named_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        query = getattr(importlib.import_module(module.name), name, None)
        if (
            getattr(query, "__module__", None) == module.name
            and query.__annotations__.get("return") is DataFrame
        ):
            return query
    raise argparse.ArgumentTypeError(f"there is no query named {name}")


def _build_endpoint(args: Namespace) -> Endpoint:
    setting_names = ("max_attempts", "backoff_base", "page_size", "backfill_page_size")
    settings = {name: getattr(args, name) for name in setting_names}
    return Endpoint(args.address, os.environ.get(TOKEN_ENV_VAR), **settings)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_and_check_report(
    report_df: DataFrame, status_col: str, failed_status: str
) -> None:
    is_failed = col(status_col) == failed_status
    _show(report_df.orderBy(~is_failed, report_df.columns[0]))
    if failed_count := report_df.filter(is_failed).count():
        raise StepFailed(
            f"{failed_count} of {report_df.count()} have the {status_col} {failed_status}"
        )
