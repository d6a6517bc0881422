"""Reports on booking timing within a cycle and drift in booking behavior."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    unix_date,
    when,
)

from unspent.functions.amounts import to_amount, float_divide, zero_if_null, total
from unspent.functions.times import days, truncate_to_month, period_start
from unspent.operators.bookings import find_first_threshold_crossings
from unspent.operators.cycles import Cycles
from unspent.operators.joins import with_segments
from unspent.operators.usage import (
    is_closed_by,
    remaining_hours,
    cumulative_hours_by_day,
    hours_where,
    measure_usage,
    hours_to_usd,
)
from unspent.settings import AS_OF, CYCLE_DAYS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

# Inclusive upper bounds on purchased hours for small and medium plans.
SMALL_PLAN_HOURS = 4
MEDIUM_PLAN_HOURS = 12


def compute_pace_curve(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute mean cumulative utilization and the fully booked share by plan size and cycle day."""
    cycle_days = list(range(1, CYCLE_DAYS + 1))
    hours_purchased = col("hours_purchased")
    plan_size = (
        when(hours_purchased <= SMALL_PLAN_HOURS, "small")
        .when(hours_purchased <= MEDIUM_PLAN_HOURS, "medium")
        .otherwise("large")
    )
    hours_booked = zero_if_null("double(booked[cycle_day - 1])")
    return (
        _get_closed_cycles_with_hours(payments, as_of)
        .with_totals(lessons, booked=cumulative_hours_by_day("cycle_day", cycle_days))
        .withColumn("plan_size", plan_size)
        .withColumn("cycle_day", explode(lit(cycle_days)))
        .groupBy("plan_size", "cycle_day")
        .agg(
            count("*").alias("cycle_count"),
            avg(hours_booked / hours_purchased).alias("avg_utilization"),
            avg((hours_booked >= hours_purchased).cast("int")).alias(
                "fully_booked_share"
            ),
        )
    )


def last_day_bookings(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Sum hours booked and breakage avoided in cycles' last 24 hours, by end month and persona."""
    cycles = _get_closed_cycles_with_hours(tables.payments, as_of).with_columns(
        last_day_ts=col("cycle_end_ts") - days(1)
    )
    last_day_hours = hours_where("booking_ts >= last_day_ts")
    usage = measure_usage(cycles, tables.lessons, as_of, late=last_day_hours)
    unbooked_before_last_day = remaining_hours(
        "hours_booked_in_cycle - coalesce(late, 0)"
    )
    return (
        with_segments(usage, tables)
        .groupBy(truncate_to_month("cycle_end_ts").alias("end_month"), "persona")
        .agg(
            count("*").alias("cycle_count"),
            expr("count_if(late > 0) AS last_day_cycles"),
            total("hours_booked_in_cycle").alias("hours_booked"),
            total("late").alias("last_day_hours"),
            total(hours_to_usd(unbooked_before_last_day - col("hours_unbooked"))).alias(
                "breakage_avoided_usd"
            ),
        )
    )


def overbooked_cycles(payments: DataFrame, lessons: DataFrame) -> DataFrame:
    """Find overbooked cycles and when booked hours first exceeded purchased hours.

    Only lessons in the small set of overbooked cycles are sorted.
    """
    cycles = Cycles.of(payments).where("hours_purchased >= 0")
    usage = measure_usage(cycles, lessons).select(
        *cycles.frame.columns, "hours_booked_in_cycle"
    )
    overbooked = materialize(usage.where("hours_booked_in_cycle > hours_purchased"))
    booking_columns = ("payment_id", "hours_purchased", "booking_ts", "hours_booked")
    bookings = materialize(
        cycles.restricted_to(overbooked).match(lessons).select(*booking_columns)
    )
    crossings = find_first_threshold_crossings(bookings, col("hours_purchased"))
    excess_hours = to_amount("hours_booked_in_cycle - hours_purchased")
    return overbooked.join(crossings, "payment_id").select(
        "payment_id",
        "student_id",
        "hours_purchased",
        "hours_booked_in_cycle",
        excess_hours.alias("excess_hours"),
        hours_to_usd(excess_hours).alias("excess_usd"),
        col("crossed_ts").alias("first_exceeded_ts"),
    )


def compute_rate_drift(
    tables: Tables, as_of: date = AS_OF, trailing_weeks: int = 4
) -> DataFrame:
    """Compute weekly, trailing and cumulative unbooked rates by country and cycle end week."""
    usage = measure_usage(
        _get_closed_cycles_with_hours(tables.payments, as_of), tables.lessons, as_of
    )
    weekly_totals = materialize(
        with_segments(usage, tables)
        .groupBy(
            "country_code", period_start("cycle_end_ts", "week").alias("week_start")
        )
        .agg(count("*").alias("cycle_count"), F.sum("pct_unbooked").alias("share_sum"))
    )

    def rate_over(window: WindowSpec) -> Column:
        return float_divide(
            F.sum("share_sum").over(window), F.sum("cycle_count").over(window)
        )

    # Small enough to broadcast: one row per calendar week.
    global_rates = broadcast(
        weekly_totals.groupBy("week_start")
        .agg(
            F.sum("cycle_count").alias("cycle_count"),
            F.sum("share_sum").alias("share_sum"),
        )
        .select(
            "week_start",
            rate_over(Window.orderBy("week_start")).alias("global_cumulative_rate"),
        )
    )
    country_window = Window.partitionBy("country_code").orderBy(unix_date("week_start"))
    return weekly_totals.join(global_rates, "week_start").select(
        "country_code",
        "week_start",
        "cycle_count",
        float_divide("share_sum", "cycle_count").alias("week_rate"),
        rate_over(country_window.rangeBetween(-7 * (trailing_weeks - 1), 0)).alias(
            "trailing_rate"
        ),
        rate_over(country_window).alias("cumulative_rate"),
        "global_cumulative_rate",
    )


def _get_closed_cycles_with_hours(payments: DataFrame, as_of: date) -> Cycles:
    return Cycles.of(payments).where(is_closed_by(as_of) & (col("hours_purchased") > 0))
