"""Command-line interface for running warehouse jobs and predefined queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from cityflow import defaults
from cityflow.feeds import DAILY_FEEDS
from cityflow.models import build, expectations, incremental
from cityflow.monitoring.errors import write_alerts
from cityflow.operators.relational import union_all
from cityflow.plans import (
    backfill,
    corrections,
    daily,
    ingest,
    layout,
    monitored,
    quarantine,
)
from cityflow.plans.constraints import enforce_constraints
from cityflow.plans.restatements import restate_marts
from cityflow.registry import discover_queries
from cityflow.session import build_session
from cityflow.sources import catalog, landing
from cityflow.sources.files import Location
from cityflow.sources.scratch import scratch_scope
from cityflow.sources.warehouse import Warehouse
from cityflow.streaming import errors, failed_runs, loads

# Maps each streaming job to its start function and source tables.
_STREAMS = {
    "ingest": (loads.start_ingest, [catalog.FEED_RESPONSES]),
    "city-conditions": (
        loads.start_city_conditions,
        [catalog.RAW_WEATHER, catalog.RAW_AIR_QUALITY],
    ),
    "station-status": (loads.start_station_status, [catalog.RAW_BIKEPOINTS]),
    "error-counts": (errors.start_error_counts, [catalog.FUNCTION_LOGS]),
    "notifications": (errors.start_notifications, [catalog.FUNCTION_LOGS]),
    "incidents": (errors.start_incidents, [catalog.FUNCTION_LOGS]),
    "failed-run-errors": (
        failed_runs.start_failed_run_errors,
        [catalog.INGEST_RUNS, catalog.FUNCTION_LOGS],
    ),
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:35} {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(level=logging.WARNING)
    spark = spark or build_session()
    if args.command == "init":
        Location(spark, args.warehouse).make_folder()
    with scratch_scope(spark):
        return args.run(Warehouse.open(spark, args.warehouse), args) or 0


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create a warehouse, optionally importing responses, raw tables and logs from a directory."""
    if args.source:
        source = Warehouse.open(warehouse.spark, args.source)
        warehouse.import_tables(source, list(filter(source.has, catalog.INPUT_TABLES)))


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Load responses into the raw tables."""
    feeds = [feed for feed in DAILY_FEEDS if not args.feeds or feed.name in args.feeds]
    _show_outcomes(
        ingest.load_responses(warehouse, _read_responses(warehouse, args), feeds)
    )


def _daily(warehouse: Warehouse, args: Namespace) -> int:
    """Load all feeds, then rebuild the marts. Exit with code 1 if the mart build fails."""
    run = daily.run_daily_job(warehouse, _read_responses(warehouse, args), args.as_of)
    _show_outcomes(run.outcomes)
    return 1 if run.mart_error else 0


def _monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Load all feeds, raise alerts, and report daily run and row counts."""
    report_df = monitored.load_and_monitor(warehouse, _read_responses(warehouse, args))
    _show(report_df.orderBy(desc("run_date"), "table_name"))


def _quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Write failed and rejected responses to the dead-letter table."""
    dead_letters_df = quarantine.quarantine(warehouse, _read_responses(warehouse, args))
    if args.export:
        landing.land_responses(dead_letters_df, args.export)
    _show(
        dead_letters_df.select(
            "batch_id", "feed", "status", "cause", "field", "retryable", "detail"
        )
    )


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Replay repaired responses for open dead letters and close those that pass validation."""
    quarantine.replay_repairs(warehouse, warehouse.read(catalog.REPAIRED_RESPONSES))
    _show(
        quarantine.list_replays(warehouse)
        .groupBy("feed", "status")
        .count()
        .orderBy("feed")
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill missing records from archive responses for the given periods."""
    archive_df = warehouse.read(catalog.ARCHIVE_RESPONSES)
    reports = []
    if args.weather_dates:
        reports.append(
            backfill.fill_weather(warehouse, archive_df, *args.weather_dates)
        )
    if args.air_days is not None:
        reports.append(backfill.fill_air_quality(warehouse, archive_df, args.air_days))
    if args.crime_months:
        reports.append(backfill.fill_crime(warehouse, archive_df, args.crime_months))
    if not reports:
        raise SystemExit("Give --weather-dates, --air-days or --crime-months.")
    _show(union_all(reports))


def _restate(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill, rebuild the marts, and record changes to published metrics."""
    _show(restate_marts(warehouse, args.name, lambda: _backfill(warehouse, args)))


def _enforce(warehouse: Warehouse, args: Namespace) -> None:
    """Move raw rows with rule violations or duplicate keys to quarantine tables."""
    _show(
        enforce_constraints(warehouse).groupBy("table_name").sum().orderBy("table_name")
    )


def _replace_forecasts(warehouse: Warehouse, args: Namespace) -> None:
    """Replace stored forecasts with observations from the archive."""
    corrections.replace_forecasts(warehouse, warehouse.read(catalog.ARCHIVE_RESPONSES))


def _revise_outcomes(warehouse: Warehouse, args: Namespace) -> None:
    """Update stored crime incidents with the provider's latest records."""
    revisions_df = corrections.revise_crime_outcomes(
        warehouse, _read_responses(warehouse, args)
    )
    _show(revisions_df.groupBy("action").count())


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small files created by frequent loads in the raw tables and the run log."""
    for spec in filter(warehouse.has, (*catalog.RAW_TABLES, catalog.INGEST_RUNS)):
        days_rewritten = layout.compact(warehouse.table(spec), args.target_mib * 2**20)
        print(f"{spec.name}: {len(days_rewritten)} day(s) rewritten")


def _cluster_air(warehouse: Warehouse, args: Namespace) -> None:
    """Write a copy of the air quality readings clustered by city and pollutant."""
    layout.cluster_air_quality(warehouse, warehouse)


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the marts."""
    _show(
        build.count_model_rows(
            build.build_models(warehouse, warehouse, args.as_of, args.country)
        )
    )


def _update_safety(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update the safety mart from newly ingested rows."""
    incremental.update_safety_overview(warehouse, warehouse)


def _test(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data tests on the staging views and stored marts. Exit with code 1 if any fail."""
    views = build.register_staging_views(warehouse, args.as_of)
    marts = {spec.name: warehouse.read(spec) for spec in build.MARTS}
    results = expectations.run_model_tests(views | marts).collect()
    for result in results:
        status = "ok" if result.passed else f"{result.failures} failure(s)"
        print(f"{result.test} {result.model}.{result.column_name}: {status}")
    return 0 if all(result.passed for result in results) else 1


def _alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the alerts table from the loader logs and show the latest notifications."""
    logs_df = warehouse.read(catalog.FUNCTION_LOGS)
    window = timedelta(minutes=args.minutes)
    alerts_df = write_alerts(warehouse, logs_df, window, args.threshold)
    _show(alerts_df.filter("notified").orderBy(desc("window_start")))


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the warehouse tables, resuming from its checkpoint."""
    start_job, specs = _STREAMS[args.name]
    streams = (warehouse.table(spec).read_stream() for spec in specs)
    trigger_interval = timedelta(seconds=args.every) if args.every else None
    start_job(warehouse, *streams, every=trigger_interval).awaitTermination()


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined query without modifying the warehouse."""
    query = discover_queries()[args.name]
    options = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    result_df = query(warehouse.spark, warehouse.root, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _read_responses(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.landed:
        location_columns = {
            "location_city": lit(args.city).cast("string"),
            "location_id": lit(args.site).cast("bigint"),
        }
        return landing.read_landed(warehouse.spark, args.landed).withColumns(
            location_columns
        )
    if args.responses:
        reader = warehouse.spark.read.schema(catalog.FEED_RESPONSES.stored_schema)
        return reader.parquet(args.responses)
    return warehouse.read(catalog.FEED_RESPONSES)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_outcomes(outcomes_df: DataFrame) -> None:
    totals_df = outcomes_df.groupBy("table_name", "status").agg(
        count("*").alias("responses"), F.sum("rows_inserted").alias("rows_inserted")
    )
    _show(totals_df.orderBy("table_name", "status"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cityflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.set_defaults(run=handler)
        return subparser

    as_of_parser = ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    input_parser = ArgumentParser(add_help=False)
    source_group = input_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--responses", help="a Parquet table (default: the warehouse's own)"
    )
    source_group.add_argument(
        "--landed", help="a folder of <feed>/<batch_id>.json files"
    )
    input_parser.add_argument(
        "--city", help="the city that landed weather and air files are about"
    )
    input_parser.add_argument(
        "--site", type=int, help="the site that landed air files are about"
    )
    period_parser = ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--weather-dates", nargs=2, type=date.fromisoformat, metavar=("FROM", "TO")
    )
    period_parser.add_argument("--air-days", type=int, metavar="DAYS")
    period_parser.add_argument("--crime-months", nargs="+", metavar="YYYY-MM")

    add_command("init", _init).add_argument("--from", dest="source", metavar="FOLDER")
    load_parser = add_command("load", _load, input_parser)
    load_parser.add_argument(
        "--feeds", nargs="+", choices=[feed.name for feed in DAILY_FEEDS]
    )
    add_command("daily", _daily, input_parser, as_of_parser)
    add_command("monitor", _monitor, input_parser)
    quarantine_parser = add_command("quarantine", _quarantine, input_parser)
    quarantine_parser.add_argument(
        "--export", metavar="FOLDER", help="also write their bodies there, to repair"
    )
    add_command("replay", _replay)
    add_command("backfill", _backfill, period_parser)
    add_command("restate", _restate, period_parser).add_argument(
        "name", help="use it again after a stop"
    )
    add_command("enforce", _enforce)
    add_command("replace-forecasts", _replace_forecasts)
    add_command("revise-outcomes", _revise_outcomes, input_parser)
    size_kwargs = {
        "type": int,
        "default": layout.TARGET_FILE_BYTES // 2**20,
        "help": "the size of a file",
    }
    add_command("compact", _compact).add_argument("--target-mib", **size_kwargs)
    add_command("cluster-air", _cluster_air)
    add_command("build", _build, as_of_parser).add_argument(
        "--country", default=defaults.HOME_COUNTRY
    )
    add_command("update-safety", _update_safety)
    add_command("test", _test, as_of_parser)
    alerts_parser = add_command("alerts", _alerts)
    alerts_parser.add_argument(
        "--minutes", type=float, default=5, help="the length of a window"
    )
    alerts_parser.add_argument(
        "--threshold", type=int, default=0, help="errors tolerated per window"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running and poll"
    )
    query_parser = add_command("query", _query, as_of_parser)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
