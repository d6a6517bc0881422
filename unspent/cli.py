"""Command-line interface with one subcommand per job. Exits with 1 if data quality checks fail."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from unspent.learning import forecast
from unspent.operators.backtest import point_in_time_backtest, rolling_backtest
from unspent.operators.rates import STRATEGIES
from unspent.operators.scorecards import build_combined_scorecard
from unspent.plans import build as layers
from unspent.plans import refresh as increments
from unspent.plans import staging
from unspent.plans.delivery import (
    Delivery,
    audit_headers,
    publish_delivery,
    read_delivery,
)
from unspent.plans.history import EstimateHistory, MartSnapshots
from unspent.plans.merges import CorrectedPayments, LatestLessons
from unspent.plans.models import DERIVED_MODELS, MART, MODELS
from unspent.plans.quality import QualityReport, run_checks
from unspent.plans.stored_usage import StoredUsage
from unspent.queries import catalog
from unspent.reports.dashboard import DIMENSIONS, MartFilter, build_dashboard_pages
from unspent.session import build_session
from unspent.settings import BACKTEST_SNAPSHOTS, CYCLE_DAYS
from unspent.sources.csv_feeds import FEEDS
from unspent.sources.raw import CATALOG_PREFIX, Load, Tables, read_raw
from unspent.sources.warehouse import Warehouse
from unspent.streaming.launch import JOBS_BY_LAYER, create_job

MAX_DISPLAY_ROWS = 40

CommandResult = DataFrame | QualityReport | None

OPTIONS = {
    "--source": {
        "required": True,
        "help": f"folder of raw Parquet tables, or {CATALOG_PREFIX}<namespace>",
    },
    "--target": {"required": True, "help": "warehouse folder"},
    "--delivery": {
        "required": True,
        "nargs": "+",
        "help": "the students, payments and lessons CSV files, or a folder with those subfolders",
    },
    "--landing": {
        "required": True,
        "help": "folder in which the stream's files arrive",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "snapshot day (default: yesterday, UTC)",
    },
    "--dataset-end": {
        "type": date.fromisoformat,
        "help": "last complete day of the data (default: yesterday, or a query's own)",
    },
    "--cycle-days": {"type": int, "default": CYCLE_DAYS, "help": "length of a plan"},
    "--only": {"choices": list(MODELS), "help": "just this table"},
    "--register": {
        "action": "store_true",
        "help": "keep catalog views on the tables from now on",
    },
    "--snapshots": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": BACKTEST_SNAPSHOTS,
    },
    "--strategies": {
        "choices": list(STRATEGIES),
        "nargs": "+",
        "default": list(STRATEGIES),
    },
    "--point-in-time": {
        "action": "store_true",
        "help": "use only rows loaded by each snapshot",
    },
    "--days": {"type": date.fromisoformat, "nargs": "+", "required": True},
    "--rebuild": {
        "action": "store_true",
        "help": "also replace snapshots that are stored",
    },
    "--start-date": {"type": date.fromisoformat, "required": True},
    "--end-date": {"type": date.fromisoformat, "required": True},
    "--loads": {
        "type": Load.from_name,
        "nargs": "+",
        "required": True,
        "help": "ranges of loaded_ts, such as ..2026-03-01 2026-03-01..2026-04-01",
    },
    "--every": {
        "help": "keep running, a batch this often (default: stop once caught up)"
    },
    "--quantile": {"type": float, "default": 0.5, "help": "lower is more cautious"},
    "--compact": {
        "action": "store_true",
        "help": "first rewrite the table into few files",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "as_of day (default: the query's own)",
    },
    "--store-in": {
        "help": "target warehouse for the query's tables (default: a new one)"
    },
    "--snapshot-days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "of a rolling backtest",
    },
    "--mart-of": {"help": "warehouse whose published mart a dashboard query reads"},
    "--segment": {
        "action": "append",
        "metavar": "DIMENSION[=VALUE]",
        "help": f"allow a value, or null, of {', '.join(DIMENSIONS)}; may be repeated",
    },
    "--paid-from": {"type": date.fromisoformat, "help": "first payment day to show"},
    "--paid-through": {"type": date.fromisoformat, "help": "last payment day to show"},
    "layer": {"help": "the table's layer, such as mart"},
    "table": {"help": "the table's name"},
    "job": {"choices": list(JOBS_BY_LAYER)},
    "name": {
        "choices": list(catalog()),
        "metavar": "name",
        "help": "see `unspent list`",
    },
}
FILTER_OPTIONS = ("--segment", "--paid-from", "--paid-through")
SCORING_OPTIONS = ("--dataset-end", "--snapshots", "--strategies", "--output")
DATE_OPTIONS = ("--day", "--snapshot-days", "--dataset-end")


def build(spark: SparkSession, args: Namespace) -> CommandResult:
    """Build the staging, intermediate and mart tables, or one of them from its stored inputs."""
    warehouse = Warehouse(spark, args.target)
    models = [MODELS[args.only]] if args.only else list(MODELS.values())
    layers.build(
        Tables.read(spark, args.source), warehouse, args.as_of, args.cycle_days, models
    )
    if args.register:
        for model in models:
            layers.register(warehouse, model)
    return layers.summarize_models(warehouse, models)


def check(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run the key, domain and coverage checks on the built tables."""
    return run_checks(Warehouse(spark, args.target), MODELS.get(args.only))


def publish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load a CSV delivery, build all tables, and publish the mart if every check passes."""
    warehouse = Warehouse(spark, args.target)
    if args.register:
        for model in MODELS.values():
            layers.register(warehouse, model)
    return publish_delivery(
        _get_delivery_paths(args), warehouse, args.as_of, args.cycle_days
    )


def check_headers(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate each file header in a CSV delivery against its feed's expected columns."""
    return audit_headers(spark, _get_delivery_paths(args))


def dashboard(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show a filtered dashboard page from the published mart."""
    mart = MART.table(Warehouse(spark, args.target)).read()
    return (
        build_dashboard_pages(mart, {"page": _build_mart_filter(args)})
        .drop("request")
        .orderBy("tile", "label")
    )


def backtest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score the cohort strategies at past snapshots, against outcomes known by --dataset-end."""
    backtest_fn = point_in_time_backtest if args.point_in_time else rolling_backtest
    tables = Tables.read(spark, args.source)
    return build_combined_scorecard(
        backtest_fn(tables, args.snapshots, _resolve_dataset_end(args), args.strategies)
    )


def backtest_csv(spark: SparkSession, args: Namespace) -> CommandResult:
    """Backtest the cohort strategies directly on a CSV delivery."""
    tables, _ = read_delivery(spark, _get_delivery_paths(args))
    predictions = rolling_backtest(
        tables, args.snapshots, _resolve_dataset_end(args), args.strategies
    )
    return build_combined_scorecard(predictions)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh all six tables with unprocessed raw rows."""
    raw_tables = Tables.read(spark, args.source)
    warehouse = Warehouse(spark, args.target)
    increments.refresh(raw_tables, warehouse, args.as_of, args.cycle_days)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing mart snapshots for the given dates."""
    snapshots = MartSnapshots(Warehouse(spark, args.target))
    write_snapshots = snapshots.rebuild if args.rebuild else snapshots.backfill
    write_snapshots(Tables.read(spark, args.source), args.days)


def record_estimates(spark: SparkSession, args: Namespace) -> None:
    """Merge one day's run into the versioned history of each payment's breakage."""
    history = EstimateHistory(Warehouse(spark, args.target))
    history.record(Tables.read(spark, args.source), [args.as_of])


def reload_lessons(spark: SparkSession, args: Namespace) -> None:
    """Reload the staged lessons for a date range and rebuild the downstream layers."""
    warehouse = Warehouse(spark, args.target)
    raw_lessons = read_raw(spark, args.source, "raw_lessons")
    staging.reload_lessons(warehouse, raw_lessons, args.start_date, args.end_date)
    usage = StoredUsage(warehouse)
    if usage.table.exists():
        layers.build(
            None,
            warehouse,
            usage.as_of,
            usage.table.progress()["cycle_days"],
            DERIVED_MODELS,
        )


def merge_lessons(spark: SparkSession, args: Namespace) -> None:
    """Upsert batches of lessons, keeping the latest version of each lesson."""
    lessons = LatestLessons(Warehouse(spark, args.target))
    lessons.merge(read_raw(spark, args.source, "raw_lessons"), args.loads)


def merge_payments(spark: SparkSession, args: Namespace) -> None:
    """Merge batches of corrections and voids into the stored payments."""
    payments = CorrectedPayments(Warehouse(spark, args.target))
    payments.start_from(read_raw(spark, args.source, "raw_payments"))
    payments.merge(read_raw(spark, args.source, "payment_updates"), args.loads)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing folder, reading static tables from --source."""
    job = create_job(
        args.job, Warehouse(spark, args.target), args.landing, args.source, args.as_of
    )
    job.start(args.every).awaitTermination()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the breakage forecaster and the last-day risk model."""
    tables = Tables.read(spark, args.source)
    warehouse = Warehouse(spark, args.target)
    cycles = forecast.build_cycle_history(tables.payments, tables.lessons, args.as_of)
    forecast.BreakageForecaster(warehouse).train(cycles)
    forecast.LastDayRisk(warehouse).train(cycles)


def score(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score all open cycles with the saved models."""
    tables = Tables.read(spark, args.source)
    warehouse = Warehouse(spark, args.target)
    cycles = forecast.build_cycle_history(tables.payments, tables.lessons, args.as_of)
    open_cycles = forecast.build_inference_rows(cycles, tables.students)
    scored = forecast.BreakageForecaster(warehouse).predict(open_cycles, args.quantile)
    scored = forecast.LastDayRisk(warehouse).predict(scored)
    return scored.select(
        "payment_id",
        "student_id",
        "forecast_hours",
        "forecast_usd",
        "last_day_probability",
    )


def tidy(spark: SparkSession, args: Namespace) -> None:
    """List a table's unreferenced folders. Run only while no job is writing to the table."""
    table = Warehouse(spark, args.target).table(args.layer, args.table)
    if args.compact:
        table.compact()
    print(*table.unused_folders(), sep="\n")


def query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a predefined query."""
    query_fn = catalog()[args.name]
    query_kwargs = {
        "as_of": args.day,
        "days": args.snapshot_days,
        "dataset_end": args.dataset_end,
        "target": args.store_in,
        "warehouse": args.mart_of,
        "filters": any(_build_mart_filter(args)) and _build_mart_filter(args),
    }
    query_kwargs = {name: value for name, value in query_kwargs.items() if value}
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} has no parameter {', '.join(sorted(unsupported))}"
        )
    return query_fn(spark, args.source, **query_kwargs)


def _yesterday() -> date:
    return datetime.now(UTC).date() - timedelta(days=1)


def _resolve_dataset_end(args: Namespace) -> date:
    return args.dataset_end or _yesterday()


def _get_delivery_paths(args: Namespace) -> Delivery:
    if len(args.delivery) == 1:
        return args.delivery[0]
    if len(args.delivery) != len(FEEDS):
        raise SystemExit(
            "--delivery takes one folder, or the students, payments and lessons files"
        )
    return {feed.name: path for feed, path in zip(FEEDS, args.delivery)}


def _build_mart_filter(args: Namespace) -> MartFilter:
    segments: dict[str, list[str | None]] = {}
    for segment_arg in args.segment or ():
        dimension, has_value, value = segment_arg.partition("=")
        segments.setdefault(dimension, []).append(value if has_value else None)
    return MartFilter(segments, args.paid_from, args.paid_through)


COMMANDS: dict[Callable[[SparkSession, Namespace], CommandResult], Sequence[str]] = {
    build: ("--source", "--target", "--as-of", "--cycle-days", "--only", "--register"),
    check: ("--target", "--only"),
    publish: ("--delivery", "--target", "--as-of", "--cycle-days", "--register"),
    check_headers: ("--delivery", "--output"),
    dashboard: ("--target", *FILTER_OPTIONS, "--output"),
    backtest: ("--source", "--point-in-time", *SCORING_OPTIONS),
    backtest_csv: ("--delivery", *SCORING_OPTIONS),
    refresh: ("--source", "--target", "--as-of", "--cycle-days"),
    backfill: ("--source", "--target", "--days", "--rebuild"),
    record_estimates: ("--source", "--target", "--as-of"),
    reload_lessons: ("--source", "--target", "--start-date", "--end-date"),
    merge_lessons: ("--source", "--target", "--loads"),
    merge_payments: ("--source", "--target", "--loads"),
    stream: ("job", "--landing", "--source", "--target", "--as-of", "--every"),
    train: ("--source", "--target", "--as-of"),
    score: ("--source", "--target", "--as-of", "--quantile", "--output"),
    tidy: ("layer", "table", "--target", "--compact"),
    query: (
        "name",
        "--source",
        *DATE_OPTIONS,
        "--store-in",
        "--mart-of",
        *FILTER_OPTIONS,
        "--output",
    ),
}


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments, storing the subcommand's handler in `run`."""
    parser = argparse.ArgumentParser(
        prog="unspent", description="Subscription breakage on Spark."
    )
    parser.set_defaults(run=None, output=None, as_of=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    args.as_of = args.as_of or _yesterday()
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = parse_args(argv)
    if args.run is None:
        for name, query_fn in catalog().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("unspent").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if isinstance(result, QualityReport):
        result.rows.show(MAX_DISPLAY_ROWS, truncate=False)
        return 0 if result.passed else 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0
