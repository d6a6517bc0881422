"""The production estimate of an open cycle's breakage.

The estimate applies the historical unbooked rate to the hours purchased. It is capped for students
who have already booked more than expected, since they cannot lose more than their remaining hours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from unspent.functions.amounts import to_amount, clamp_non_negative, decimal_divide
from unspent.operators.usage import remaining_hours


def with_cycle_progress(usage: DataFrame) -> DataFrame:
    """Add each cycle's progress as of its snapshot, in hours and in calendar days.

    `utilization_pct` may exceed 1 and is null if no hours were purchased.
    """
    days_elapsed = "datediff(as_of_date, date(cycle_start_ts))"
    days_remaining = "datediff(date(cycle_end_ts), as_of_date)"
    return usage.withColumns(
        {
            "hours_remaining": remaining_hours("hours_booked_to_as_of_date"),
            "utilization_pct": decimal_divide(
                "hours_booked_to_as_of_date", "hours_purchased"
            ),
            "days_into_cycle": clamp_non_negative(days_elapsed).cast("bigint"),
            "days_remaining": clamp_non_negative(days_remaining).cast("bigint"),
        }
    )


def is_above_pace(rate: Column) -> Column:
    """Return whether utilization strictly exceeds the expected `1 - rate`; null if either is null."""
    return col("utilization_pct") > 1 - rate


def estimated_hours(rate: Column) -> Column:
    """Estimate unbooked hours: remaining hours if above pace, else purchased hours times `rate`."""
    baseline_hours = to_amount(to_amount(clamp_non_negative("hours_purchased")) * rate)
    return when(is_above_pace(rate), col("hours_remaining")).otherwise(baseline_hours)


def exact_value_usd(hours: Column) -> Column:
    """Multiply hours by the price, to twelve decimal places. Exact for prices in tenths of a cent."""
    return hours.cast("decimal(25,9)") * col("price_per_hour_usd")


def with_estimate(usage: DataFrame) -> DataFrame:
    """Add the estimate and its supporting columns to usage rows that have an `unbooked_rate`."""
    rate = col("unbooked_rate")
    is_capped = is_above_pace(rate)
    estimated = with_cycle_progress(usage).withColumns(
        {
            "expected_booking_pct": 1 - rate,
            "is_above_booking_pace": is_capped,
            "estimation_method": when(is_capped, "remaining_hours").otherwise(
                "global_rate"
            ),
            "estimated_unbooked_hours": estimated_hours(rate),
        }
    )
    return estimated.withColumn(
        "estimated_breakage_usd", exact_value_usd(col("estimated_unbooked_hours"))
    )
