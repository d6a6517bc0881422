"""Lesson-level views of cycles: payment attribution and threshold crossings of booked hours."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from unspent.functions.amounts import to_amount, zero_if_null
from unspent.operators.cycles import Cycles, cycle_day
from unspent.operators.joins import join_null_safe, join_salted
from unspent.operators.ordered import find_oversized_keys, with_sliced_running_totals
from unspent.operators.usage import is_on_or_before
from unspent.settings import AS_OF
from unspent.sources.scratch import materialize


def assign_lessons(
    cycles: Cycles, lessons: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return each lesson row once, with its funding `payment_id` or a `status` for why it has none.

    The few lessons that match no cycle are handled separately, so only they need a second join to
    determine whether they fall before or after the student's cycles.
    """
    cycles = cycles.stored()
    joined = cycles.grid.join(
        lessons, cycles.frame, cycles.grid.hot_cells(lessons), "left"
    )
    joined = materialize(
        joined.select(
            *lessons.columns, "payment_id", cycle_day("booking_ts").alias("cycle_day")
        )
    )
    funded = joined.where("payment_id IS NOT NULL").select(
        *lessons.columns, lit("in_cycle").alias("status"), "payment_id", "cycle_day"
    )
    first_cycle_starts = materialize(
        cycles.frame.groupBy("student_id").agg(
            F.min("cycle_start_ts").alias("first_start_ts")
        )
    )
    unmatched = joined.where("payment_id IS NULL")
    unfunded = join_salted(
        unmatched, first_cycle_starts, "student_id", "left"
    ).selectExpr(
        *lessons.columns,
        """CASE WHEN first_start_ts IS NULL THEN 'no_payment'
                WHEN booking_ts < first_start_ts THEN 'before_first'
                ELSE 'after_last' END AS status""",
    )
    incomplete = lessons.where("student_id IS NULL OR booking_ts IS NULL").withColumn(
        "status", lit("incomplete")
    )
    assigned = funded.unionByName(
        unfunded.unionByName(incomplete), allowMissingColumns=True
    )
    return assigned.withColumn("seen_at_snapshot", is_on_or_before("booking_ts", as_of))


def find_first_threshold_crossings(bookings: DataFrame, threshold: Column) -> DataFrame:
    """Find the first `crossed_ts` at which each cycle's running hours strictly exceed `threshold`.

    `bookings` are lessons with their cycle's columns. Bookings with the same timestamp are counted
    together, and a crossing is kept even if later cancellations reduce the total.
    `hours_at_crossing` is the running total at that time. Cycles that never cross are omitted.

    `bookings` is read more than once, so it should be materialized. Bookings of regular cycles are
    shuffled and sorted once, and those of an oversized cycle are split across tasks.
    """
    cycle_keys = ["payment_id"]
    # A range frame includes all bookings with the same timestamp, so no pre-aggregation is needed.
    running_window = (
        Window.partitionBy(*cycle_keys)
        .orderBy("booking_ts")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        "running_hours": F.sum(zero_if_null("hours_booked")).over(running_window)
    }

    def find_regular_crossings(df: DataFrame) -> DataFrame:
        return _find_first_above_threshold(df.withColumns(running_totals), threshold)

    oversized_keys = find_oversized_keys(bookings, cycle_keys, count("*"))
    if oversized_keys is None:
        return find_regular_crossings(bookings)
    hours_by_ts = (
        join_null_safe(bookings, oversized_keys, cycle_keys, "semi")
        .groupBy(*cycle_keys, "booking_ts", threshold.alias("level"))
        .agg(F.sum("hours_booked").alias("hours"))
    )
    sliced = with_sliced_running_totals(
        hours_by_ts, cycle_keys, ["booking_ts"], {"running_hours": col("hours")}
    )
    regular_bookings = join_null_safe(bookings, oversized_keys, cycle_keys, "anti")
    return find_regular_crossings(regular_bookings).unionByName(
        _find_first_above_threshold(sliced, col("level"))
    )


def _find_first_above_threshold(
    running_totals: DataFrame, threshold: Column
) -> DataFrame:
    return (
        running_totals.where(col("running_hours") > threshold)
        .groupBy("payment_id")
        .agg(
            F.min("booking_ts").alias("crossed_ts"),
            to_amount(min_by("running_hours", "booking_ts")).alias("hours_at_crossing"),
        )
    )
