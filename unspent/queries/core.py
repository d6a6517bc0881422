"""Queries for cycles, usage, and the six models from staging to the revenue mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from unspent.functions.amounts import cast_to_doubles
from unspent.operators import mart, usage
from unspent.operators.bookings import assign_lessons
from unspent.operators.cycles import Cycles, get_first_cycles
from unspent.operators.joins import with_segments
from unspent.operators.rates import global_rate
from unspent.operators.staging import stage_lessons
from unspent.plans import models
from unspent.plans.build import build, summarize_models
from unspent.plans.quality import run_checks
from unspent.plans.staging import stage
from unspent.settings import AS_OF, CYCLE_DAYS
from unspent.sources.raw import Tables, read_payments_and_lessons, read_raw
from unspent.sources.scratch import self_contained_step
from unspent.sources.warehouse import Warehouse


def stg_students(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the students staging table, casting types and adding the sign-up date."""
    return _build_staging_model(
        models.STG_STUDENTS, read_raw(spark, source, "raw_students"), target
    )


def stg_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the payments staging table, casting types and adding the payment date."""
    return _build_staging_model(
        models.STG_PAYMENTS, read_raw(spark, source, "raw_payments"), target
    )


def stg_lessons(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the lessons staging table, casting types and adding the booking date."""
    return _build_staging_model(
        models.STG_LESSONS, read_raw(spark, source, "raw_lessons"), target
    )


def payment_cycles(
    spark: SparkSession, source: str, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Return the cycle start and end for each payment with a non-null timestamp."""
    return Cycles.of(
        read_raw(spark, source, "raw_payments"), cycle_days
    ).frame.selectExpr(
        "payment_id",
        "student_id",
        "date(cycle_start_ts) AS payment_date",
        "cycle_start_ts AS payment_ts",
        "hours_purchased",
        "price_per_hour_usd",
        "cycle_start_ts",
        "cycle_end_ts",
    )


def cycle_preview(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the first `count` cycles in deterministic order, for spot-checking a run."""
    return get_first_cycles(read_raw(spark, source, "raw_payments"), count).select(
        "row_no",
        "payment_id",
        "student_id",
        "cycle_start_ts",
        "cycle_end_ts",
        "hours_purchased",
    )


def cycle_usage(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each cycle's purchased, booked and unbooked hours, and its breakage in USD."""
    return usage.compute_cycle_usage(
        *read_payments_and_lessons(spark, source), as_of
    ).select(
        "payment_id",
        "student_id",
        "cycle_start_ts",
        "cycle_end_ts",
        "is_closed",
        "hours_purchased",
        "hours_booked_in_cycle",
        "hours_booked_to_as_of_date",
        "hours_unbooked",
        col("pct_unbooked").cast("double"),
        "price_per_hour_usd",
        "breakage_usd",
    )


def lesson_cycle_assignment(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each lesson row with the payment that funds it, or the reason it is unmatched."""
    payments_df, lessons_df = read_payments_and_lessons(spark, source)
    return assign_lessons(
        Cycles.of(payments_df), stage_lessons(lessons_df).drop("booking_date"), as_of
    )


def global_unbooked_rate(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the company-wide share of prepaid hours left unbooked in closed cycles."""
    rate_df = global_rate(
        usage.compute_closed_usage(*read_payments_and_lessons(spark, source), as_of)
    )
    return rate_df.select(lit(as_of).alias("as_of_date"), "*").withColumns(
        cast_to_doubles("avg_pct_unbooked", "expected_booking_pct")
    )


@self_contained_step()
def breakage_actual(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Compute and write the actual breakage of each closed cycle."""
    tables = Tables.read(spark, source)
    cycles = Cycles.of(tables.payments).where(usage.is_closed_by(as_of))
    closed_usage_df = usage.measure_usage(cycles, tables.lessons, as_of)
    closed_usage_df = with_segments(closed_usage_df, cycles.for_student_joins(tables))
    return _write_and_read_model(
        models.INT_BREAKAGE_ACTUAL,
        mart.compute_actual_breakage(closed_usage_df),
        target,
    )


@self_contained_step()
def breakage_estimated(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Compute and write the estimated breakage of each open cycle with a known student."""
    rated_usage_df = mart.build_rated_usage(Tables.read(spark, source), as_of)
    return _write_and_read_model(
        models.INT_BREAKAGE_ESTIMATED,
        mart.compute_estimated_breakage(rated_usage_df),
        target,
    )


@self_contained_step()
def breakage_revenue_mart(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the mart from the raw tables: one row of actual or predicted revenue per payment."""
    mart_df = mart.build_revenue_mart(Tables.read(spark, source), as_of)
    return _write_and_read_model(models.MART, mart_df, target)


def build_all_layers(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build all six documented models and return a summary of the written tables."""
    warehouse = Warehouse.at(spark, target)
    build(Tables.read(spark, source), warehouse, as_of)
    return summarize_models(warehouse)


def quality_report(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build all tables, then run the 13 key, domain and coverage checks on them."""
    warehouse = Warehouse.at(spark, target)
    build(Tables.read(spark, source), warehouse, as_of)
    return run_checks(warehouse).rows


def _build_staging_model(
    model: models.Model, raw_df: DataFrame, target: str | None
) -> DataFrame:
    warehouse = Warehouse.at(raw_df.sparkSession, target)
    stage(warehouse, model, raw_df)
    return model.table(warehouse).read()


def _write_and_read_model(
    model: models.Model, df: DataFrame, target: str | None
) -> DataFrame:
    warehouse = Warehouse.at(df.sparkSession, target)
    model.store(warehouse, df)
    return model.table(warehouse).read()
