"""Actual breakage, estimated breakage, and the revenue mart that combines them.

All three are built from rated usage: one row per cycle with its usage, the snapshot's
`unbooked_rate` and the student's segments. Closed cycles of unknown students are reported with
null segments. Their open cycles are not estimated and are flagged by the coverage check.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from unspent.functions.amounts import cast_to_doubles
from unspent.operators.cycles import Cycles
from unspent.operators.estimates import with_estimate
from unspent.operators.joins import with_segments
from unspent.operators.rates import global_rate, compute_global_rates
from unspent.operators.usage import (
    Snapshots,
    is_closed_by,
    materialize_usage,
    measure_usage,
)
from unspent.settings import AS_OF, CYCLE_DAYS, SEGMENT_COLUMNS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

IS_REPORTED = "is_closed OR is_known_student"
CYCLE_COLUMNS = (
    "payment_id",
    "student_id",
    "date(cycle_start_ts) AS payment_date",
    "date(cycle_start_ts) AS cycle_start_date",
    "date(cycle_end_ts) AS cycle_end_date",
    "as_of_date",
)


def with_rate_and_segments(usage: DataFrame, tables: Tables) -> DataFrame:
    """Add the global unbooked rate and student segments to one snapshot's materialized usage."""
    rate = global_rate(usage).select("avg_pct_unbooked").scalar()
    return with_segments(usage, tables).withColumn("unbooked_rate", rate)


def build_rated_usage(
    tables: Tables, as_of: date = AS_OF, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Build rated usage for one snapshot. Usage is materialized so lessons are joined only once."""
    cycles = Cycles.of(tables.payments, cycle_days)
    usage = materialize_usage(measure_usage(cycles, tables.lessons, as_of))
    return with_rate_and_segments(usage, cycles.for_student_joins(tables))


def build_rated_usage_snapshots(
    tables: Tables, snapshot_days: Iterable[date], cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Build rated usage for multiple snapshots, exploding rows only after all large joins."""
    snapshots = Snapshots.on(snapshot_days)
    cycle_usage = snapshots.measure(
        Cycles.of(tables.payments, cycle_days), tables.lessons
    )
    cycle_usage = materialize_usage(with_segments(cycle_usage, tables))
    usage = snapshots.expand(cycle_usage)
    return usage.join(
        broadcast(materialize(compute_global_rates(usage))), "as_of_date", "left"
    )


def compute_actual_breakage(usage: DataFrame) -> DataFrame:
    """Return the final breakage of each closed cycle. Requires segment columns but no rate."""
    return usage.where("is_closed").selectExpr(
        *CYCLE_COLUMNS,
        "hours_purchased",
        "hours_booked_in_cycle",
        "hours_unbooked",
        "price_per_hour_usd",
        "breakage_usd",
        *SEGMENT_COLUMNS,
    )


def compute_estimated_breakage(rated_usage: DataFrame) -> DataFrame:
    """Estimate breakage for the open cycles of known students, including those not yet started."""
    estimates = with_estimate(
        rated_usage.where("NOT is_closed AND is_known_student")
    ).selectExpr(
        *CYCLE_COLUMNS,
        "days_into_cycle",
        "days_remaining",
        "hours_purchased",
        "hours_booked_to_as_of_date",
        "hours_remaining",
        "price_per_hour_usd",
        "utilization_pct",
        "expected_booking_pct",
        "is_above_booking_pace",
        "estimation_method",
        "estimated_breakage_usd",
        "estimated_unbooked_hours",
        *SEGMENT_COLUMNS,
    )
    return estimates.withColumns(
        cast_to_doubles(
            "utilization_pct",
            "expected_booking_pct",
            "estimated_breakage_usd",
            "estimated_unbooked_hours",
        )
    )


def with_revenue(rated_usage: DataFrame) -> DataFrame:
    """Filter to the cycles reported in the mart and add `type` and exact decimal `revenue`."""
    return with_estimate(rated_usage.where(IS_REPORTED)).withColumns(
        {
            "payment_date": expr("date(cycle_start_ts)"),
            "type": expr("IF(is_closed, 'actual', 'predicted')"),
            "revenue": expr("IF(is_closed, breakage_usd, estimated_breakage_usd)"),
        }
    )


def build_mart_from_usage(rated_usage: DataFrame) -> DataFrame:
    """Build the mart directly from rated usage in a single pass."""
    return _select_mart_columns(with_revenue(rated_usage))


def union_mart(actual: DataFrame, estimated: DataFrame) -> DataFrame:
    """Union stored `compute_actual_breakage` and `compute_estimated_breakage` rows into the mart."""
    closed_cycles = actual.selectExpr(
        "*", "'actual' AS type", "breakage_usd AS revenue"
    )
    open_cycles = estimated.selectExpr(
        "*", "'predicted' AS type", "estimated_breakage_usd AS revenue"
    )
    return _select_mart_columns(closed_cycles).unionByName(
        _select_mart_columns(open_cycles)
    )


def build_revenue_mart(
    tables: Tables, as_of: date = AS_OF, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Build the mart from `tables`, with one row of actual or predicted revenue per payment."""
    return build_mart_from_usage(build_rated_usage(tables, as_of, cycle_days))


def get_mart_keys(
    tables: Tables, as_of: date = AS_OF, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Return the `payment_id` of each `build_revenue_mart` row without reading lessons."""
    cycles = Cycles.of(tables.payments, cycle_days).frame.withColumn(
        "is_closed", is_closed_by(as_of)
    )
    return with_segments(cycles, tables).where(IS_REPORTED).select("payment_id")


def _select_mart_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "payment_id",
        "payment_date",
        "as_of_date",
        "trunc(payment_date, 'year') AS payment_year",
        "trunc(payment_date, 'quarter') AS payment_quarter",
        "trunc(payment_date, 'month') AS payment_month",
        "type",
        "double(revenue) AS revenue",
        "country_code",
        "acquisition_channel",
        "persona",
        "first_subject AS subject_learned",
    )
