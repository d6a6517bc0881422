"""Queries that run each incremental job by replaying raw table loads into an empty warehouse."""

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from unspent.functions.amounts import zero_if_null, total
from unspent.functions.times import every, start_of_day
from unspent.plans.build import build, register
from unspent.plans.history import EstimateHistory, MartSnapshots, summarize_snapshots
from unspent.plans.merges import CorrectedPayments, LatestLessons
from unspent.plans.models import DERIVED_MODELS, MART, MODELS, STG_LESSONS
from unspent.plans.quality import summarize_published_models
from unspent.plans.refresh import refresh
from unspent.plans.staging import reload_lessons, stage
from unspent.settings import AS_OF, LOAD_CUTOFFS, MONTH_END_CLOSES
from unspent.sources.raw import Load, Tables, split_into_loads, read_raw
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import Warehouse

# Timestamp that splits the payment updates into two loads.
UPDATE_LOAD_CUTOFF = datetime(2026, 1, 1)


def staging_window_reload(
    spark: SparkSession,
    source: str,
    start_date: date = date(2026, 1, 1),
    end_date: date = date(2026, 1, 31),
    first_load_before: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """Stage an initial load of lessons, reload a date range, and count the rows added per day."""
    raw_df = read_raw(spark, source, "raw_lessons")
    warehouse = Warehouse.at(spark)
    stage(warehouse, STG_LESSONS, Load(before=first_load_before).of(raw_df))
    staging_table = STG_LESSONS.table(warehouse)
    window_lessons_df = staging_table.read_partitions(every(1, start_date, end_date))
    initial_counts_df = window_lessons_df.groupBy("booking_date").count()
    reload_lessons(warehouse, raw_df, start_date, end_date)
    in_window = col("booking_date").between(start_date, end_date)
    rows_added = when(in_window, col("row_count") - zero_if_null("count")).otherwise(0)
    return (
        staging_table.read()
        .groupBy("booking_date")
        .agg(count("*").alias("row_count"), total("hours_booked").alias("hours_booked"))
        .join(initial_counts_df, "booking_date", "left")
        .select(
            "booking_date", "row_count", "hours_booked", rows_added.alias("rows_added")
        )
    )


def lessons_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert lessons one load at a time, keeping the latest version of each lesson."""
    lessons = LatestLessons(Warehouse.at(spark, target))
    lessons.merge(
        read_raw(spark, source, "raw_lessons"), split_into_loads(LOAD_CUTOFFS)
    )
    return lessons.read()


def payments_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge corrections, voids and missing payments into the payments table, one load at a time."""
    payments = CorrectedPayments(Warehouse.at(spark, target))
    payments.start_from(read_raw(spark, source, "raw_payments"))
    payments.merge(
        read_raw(spark, source, "payment_updates"),
        split_into_loads([UPDATE_LOAD_CUTOFF]),
    )
    return payments.read()


def mart_incremental_refresh(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally refresh a week-old mart and return its current and previous values."""
    raw_tables = Tables.read(spark, source)
    previous_as_of = as_of - timedelta(days=7)
    warehouse = Warehouse.at(spark)
    build(_filter_loaded_by(raw_tables, previous_as_of), warehouse, previous_as_of)
    mart_table = MART.table(warehouse)
    previous_df = mart_table.read().selectExpr(
        "payment_id", "type AS previous_type", "revenue AS previous_revenue"
    )
    refresh(raw_tables, warehouse, as_of)
    return mart_table.read().join(previous_df.hint("merge"), "payment_id", "left")


def keep_warehouse_current(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    built_on: date = date(2026, 1, 31),
    window: tuple[date, date] = (date(2026, 1, 1), date(2026, 1, 31)),
) -> DataFrame:
    """Run a build, a date-range reload and a refresh; summarize the published views after each."""
    raw_tables = Tables.read(spark, source)
    warehouse = Warehouse.at(spark, target)
    # Prefix a temporary warehouse's views so they don't replace a real one's in the catalog.
    prefix = "" if target else f"run_{uuid.uuid4().hex}_"
    views = {model: register(warehouse, model, prefix) for model in MODELS.values()}

    def summarize_step(step: str) -> DataFrame:
        published_dfs = {model: spark.table(view) for model, view in views.items()}
        return materialize(
            summarize_published_models(published_dfs.get).select(
                lit(step).alias("stage"), "*"
            )
        )

    build(_filter_loaded_by(raw_tables, built_on), warehouse, built_on)
    build_summary_df = summarize_step("build")
    reload_lessons(warehouse, raw_tables.lessons, *window)
    build(None, warehouse, built_on, models=DERIVED_MODELS)
    reload_summary_df = summarize_step("reload")
    refresh(raw_tables, warehouse, as_of)
    return build_summary_df.union(reload_summary_df).union(summarize_step("refresh"))


def mart_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill missing month-end mart snapshots and return a summary of all stored snapshots."""
    snapshots = MartSnapshots(Warehouse.at(spark, target))
    snapshots.backfill(Tables.read(spark, source), MONTH_END_CLOSES)
    return summarize_snapshots(snapshots.table.read())


def estimate_history(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Merge five weekly runs into a versioned history of each payment's breakage."""
    history = EstimateHistory(Warehouse.at(spark, target))
    history.record(
        Tables.read(spark, source), every(7, as_of - timedelta(weeks=4), as_of)
    )
    return history.table.read()


def _filter_loaded_by(raw_tables: Tables, day: date) -> Tables:
    return Tables(
        *map(Load(before=start_of_day(day + timedelta(days=1))).of, raw_tables)
    )
