"""Estimate breakage from a cycle's elapsed days and remaining hours."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, least, lit

from unspent.functions.amounts import cast_to_doubles, float_divide, zero_if_null
from unspent.operators.cycles import Cycles
from unspent.operators.joins import join_salted
from unspent.operators.usage import (
    remaining_hours,
    cumulative_hours_by_day,
    materialize_usage,
    measure_usage,
)
from unspent.settings import CYCLE_DAYS


def compute_daily_usage(
    payments: DataFrame, lessons: DataFrame, as_of: date
) -> DataFrame:
    """Compute usage for cycles with purchased hours, with cumulative hours by day in `booked`."""
    cycles = Cycles.of(payments).where("hours_purchased > 0")
    cumulative_hours = cumulative_hours_by_day("days_since_start", range(CYCLE_DAYS))
    return materialize_usage(
        measure_usage(cycles, lessons, as_of, booked=cumulative_hours)
    )


def replay_closed_cycles(usage: DataFrame) -> DataFrame:
    """Explode closed cycles into one row per `days_elapsed`, with `hours_remaining` as a double."""
    hours_remaining = expr(
        "greatest(0, hours_purchased - coalesce(double(booked[days_elapsed]), 0))"
    )
    return (
        usage.where("is_closed")
        .withColumns(cast_to_doubles("hours_purchased", "hours_unbooked"))
        .withColumn("days_elapsed", explode(expr(f"sequence(0, {CYCLE_DAYS - 1})")))
        .withColumn("hours_remaining", hours_remaining)
    )


def days_elapsed() -> Column:
    """Return calendar days from cycle start to the snapshot date, capped at `CYCLE_DAYS - 1`."""
    return expr(f"least(datediff(as_of_date, date(cycle_start_ts)), {CYCLE_DAYS - 1})")


def pace_aware_estimate(usage: DataFrame, students: DataFrame) -> DataFrame:
    """Estimate breakage for known students' open cycles from the output of `compute_daily_usage`.

    For each cycle day, `break_rate` is the share of the hours remaining on that day that expired
    unbooked, measured across closed cycles.
    """
    # Small enough to broadcast: one row per cycle day.
    daily_rates = broadcast(
        replay_closed_cycles(usage)
        .groupBy("days_elapsed")
        .agg(
            float_divide("sum(hours_unbooked)", "sum(hours_remaining)").alias(
                "break_rate"
            )
        )
    )
    hours_remaining = remaining_hours("hours_booked_to_as_of_date")
    rate = least(zero_if_null("break_rate"), lit(1.0))
    return (
        join_salted(usage.where("NOT is_closed"), students, "student_id", "semi")
        .withColumn("days_elapsed", days_elapsed())
        .where("days_elapsed >= 0")
        .join(daily_rates, "days_elapsed", "left")
        .select(
            "payment_id",
            "student_id",
            "days_elapsed",
            hours_remaining.alias("hours_remaining"),
            rate.alias("break_rate"),
            (hours_remaining * rate).alias("estimated_unbooked_hours"),
            (hours_remaining * rate * col("price_per_hour_usd")).alias(
                "estimated_breakage_usd"
            ),
        )
    )
