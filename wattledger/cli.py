"""Command-line entry points for the jobs. Exits with status 1 when a job fails."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.domain import DEFAULT_COUNTRY, WARMUP_MONTHS
from wattledger.forecasting.boosting import TreeSettings
from wattledger.jobs.build import build_warehouse
from wattledger.jobs.compact import compact
from wattledger.jobs.daily import retrain, run_day
from wattledger.jobs.forecast import (
    forecast_next_day,
    refresh_dashboard,
    run_backtest,
    train_models,
)
from wattledger.jobs.ingest import LoadError, backfill
from wattledger.jobs.refresh import load_and_refresh
from wattledger.jobs.requests import ingest_range
from wattledger.operators.audits import check_freshness
from wattledger.operators.hourly import pivot_actual_forecast
from wattledger.operators.scoring import report_backtest
from wattledger.session import build_session
from wattledger.sources.landing import read_landed, read_landed_in_batches
from wattledger.sources.tables import Table
from wattledger.sources.warehouse import COUNTRY_BUCKETS, Warehouse
from wattledger.streaming import load, monitors
from wattledger.streaming.inbox import follow

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

SINKS = {
    "raw": load.RawTable,
    "latest": load.LatestLoad,
    "hourly": load.HourlyLoad,
    "accuracy": load.ForecastAccuracy,
    "revisions": load.RevisionLog,
    "settled": monitors.SettledHoursMonitor,
    "silences": monitors.FeedGapMonitor,
    "residual": monitors.ResidualAlertMonitor,
}


def _show_report(report_df: DataFrame, error_when: str = "false") -> int:
    """Print the first rows of a report. Return exit status 1 if any row matches ``error_when``, else 0."""
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return int(not report_df.filter(error_when).isEmpty())


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Ingest one country's landed readings for a range of local dates."""
    landed_df = read_landed(warehouse.spark, options.landing)
    date_range = (options.start, options.end)
    return _show_report(
        ingest_range(
            landed_df,
            warehouse,
            *date_range,
            options.country,
            options.dry_run,
            options.request,
        )
    )


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Backfill responses in batches, loading each exactly once."""
    batches = read_landed_in_batches(warehouse.spark, options.landing, options.batches)
    ledger_df = backfill(batches, warehouse, options.stop_after)
    return _show_report(ledger_df.groupBy("status").count())


def _build(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Rebuild all warehouse models and run data quality checks."""
    report_df = build_warehouse(warehouse).orderBy(
        F.col("status") == "pass", "status", "country"
    )
    return _show_report(report_df, error_when="status = 'error'")


def _daily(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Ingest landed data, rebuild and test the warehouse models, and report daily accuracy."""
    metrics_df = run_day(read_landed(warehouse.spark, options.landing), warehouse)
    return _show_report(metrics_df.orderBy(F.desc("date_local"), "country"))


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Ingest landed data and incrementally refresh the warehouse models."""
    refreshed_days_df = load_and_refresh(
        read_landed(warehouse.spark, options.landing), warehouse
    )
    return _show_report(refreshed_days_df.orderBy(F.desc("ts_date"), "country"))


def _retrain(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Ingest landed data, rebuild the models, run the backtest, and refresh the dashboard."""
    landed_df = read_landed(warehouse.spark, options.landing)
    return _show_report(
        retrain(landed_df, warehouse, TreeSettings(trees=options.trees)).orderBy(
            "country"
        )
    )


def _check_freshness(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Check data freshness and report stale feeds."""
    freshness_df = check_freshness(
        warehouse.observations(), options.now or dt.datetime.now(dt.UTC)
    )
    if freshness_df.isEmpty():
        log.error("no feed has ever arrived")
        return 1
    return _show_report(
        freshness_df.orderBy(F.desc("age_hours")), error_when="table_status = 'error'"
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Compact small files in the raw and model tables, or in the tables of one stopped stream."""
    table_owner = SINKS[options.stream](warehouse) if options.stream else warehouse
    for table in vars(table_owner).values():
        if isinstance(table, Table) and table.partitioning and table.exists():
            log.info("compacted %d partitions of %s", len(compact(table)), table.path)
    return 0


def _backtest(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Backtest the model on the hourly table and compare it with the TSO forecast."""
    output_path = options.output or warehouse.path("backtest")
    settings = TreeSettings(trees=options.trees)
    predictions_df = run_backtest(
        warehouse,
        output_path,
        options.country,
        options.allow_leakage,
        settings,
        options.complete_hours,
    )
    return _show_report(
        report_backtest(predictions_df, options.warmup_months).orderBy(
            "country", "segment"
        )
    )


def _forecast(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Train on the full history and forecast the next 24 hours for each country."""
    wide_df = pivot_actual_forecast(warehouse.hourly.read())
    if not options.keep_models:
        train_models(wide_df, warehouse, TreeSettings(trees=options.trees))
    return _show_report(
        forecast_next_day(wide_df, warehouse).orderBy("country", "hour_utc")
    )


def _rebuild_dashboard(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Rebuild the dashboard's views from saved predictions."""
    predictions_path = options.predictions or warehouse.path("backtest")
    views = refresh_dashboard(
        warehouse.spark, predictions_path, warehouse.path("dashboard")
    )
    return _show_report(views["headline"])


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Update one table by streaming Parquet files from an input directory."""
    schema = schemas.FEED_PAYLOADS if options.sink == "raw" else schemas.OBSERVATIONS
    sink = SINKS[options.sink](warehouse)
    checkpoint_path = warehouse.path(f"progress/{options.sink}")
    query = follow(
        warehouse.spark,
        options.inbox,
        schema,
        sink,
        checkpoint_path,
        options.every,
        options.max_files,
    )
    query.awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, reads_landing: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=COUNTRY_BUCKETS,
            help="folders a day in tables of single readings; keep to one number for each warehouse",
        )
        if reads_landing:
            subparser.add_argument(
                "--landing", required=True, help="folder of JSON Lines responses"
            )
        return subparser.add_argument

    add_argument = add_command("ingest", _ingest, reads_landing=True)
    add_argument("--country", default=DEFAULT_COUNTRY)
    add_argument(
        "--start", type=dt.date.fromisoformat, required=True, help="first local date"
    )
    add_argument(
        "--end",
        type=dt.date.fromisoformat,
        required=True,
        help="last local date, included",
    )
    add_argument(
        "--dry-run", action="store_true", help="write a sample instead of loading"
    )
    add_argument(
        "--request",
        type=int,
        help="the request whose responses to load; the newest for these dates by default",
    )

    add_argument = add_command("backfill", _backfill, reads_landing=True)
    add_argument(
        "--batches",
        type=int,
        default=10,
        help="groups of files to load one after another",
    )
    add_argument(
        "--stop-after",
        type=int,
        help="end after this many batches; a later run resumes",
    )

    add_command("build", _build)
    add_command("daily", _daily, reads_landing=True)
    add_command("refresh", _refresh, reads_landing=True)

    add_argument = add_command("compact", _compact)
    add_argument(
        "--stream",
        choices=sorted(SINKS.keys() - {"raw"}),
        help="compact this stream's tables instead",
    )

    add_argument = add_command("retrain", _retrain, reads_landing=True)
    add_argument("--trees", type=int, default=TreeSettings().trees)

    add_argument = add_command("freshness", _check_freshness)
    add_argument(
        "--now",
        type=dt.datetime.fromisoformat,
        help="the present, for a result that repeats",
    )

    add_argument = add_command("backtest", _backtest)
    add_argument(
        "--country", action="append", help="may be repeated; all countries by default"
    )
    add_argument("--output", help="where to save the predictions")
    add_argument(
        "--allow-leakage",
        action="store_true",
        help="let the model see yesterday's load",
    )
    add_argument(
        "--complete-hours",
        action="store_true",
        help="learn only from hours that have all their readings",
    )
    add_argument("--warmup-months", type=int, default=WARMUP_MONTHS)
    add_argument("--trees", type=int, default=TreeSettings().trees)

    add_argument = add_command("forecast", _forecast)
    add_argument(
        "--keep-models",
        action="store_true",
        help="use the stored models without refitting",
    )
    add_argument("--trees", type=int, default=TreeSettings().trees)

    add_argument = add_command("dashboard", _rebuild_dashboard)
    add_argument(
        "--predictions", help="a saved backtest; the warehouse's own by default"
    )

    add_argument = add_command("stream", _stream)
    add_argument("sink", choices=SINKS)
    add_argument(
        "--inbox",
        required=True,
        help="responses for the raw sink, raw rows for the others",
    )
    add_argument(
        "--every",
        help="such as '1 minute'; without it the stream ends once it has caught up",
    )
    add_argument("--max-files", type=int, help="files in one batch at most")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    try:
        return options.run(
            Warehouse(build_session(), options.warehouse, buckets=options.buckets),
            options,
        )
    except LoadError as error:
        log.error("%s", error)
        return 1
