"""Cycle usage: purchased, booked and unbooked hours, and their value in USD."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from unspent.functions.amounts import (
    Expression,
    to_amount,
    as_column,
    clamp_non_negative,
    zero_if_null,
    decimal_divide,
)
from unspent.functions.times import days, end_of_day, timestamp_ntz_lit
from unspent.operators.cycles import SUCCESSOR_COLUMNS, Cycles
from unspent.settings import AS_OF, CYCLE_DAYS, RENEWAL_DAYS
from unspent.sources.scratch import materialize


def is_on_or_before(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is on or before `day`. Supports Parquet predicate pushdown."""
    return col(timestamp_col) <= timestamp_ntz_lit(end_of_day(day))


def is_closed_by(day: date) -> Column:
    """Check whether a cycle ended by the end of `day`. All others are open, even if not started."""
    return is_on_or_before("cycle_end_ts", day)


def is_started_by(day: date) -> Column:
    """Check whether a cycle's payment was made on or before `day`."""
    return is_on_or_before("cycle_start_ts", day)


def hours_where(condition: Expression) -> Column:
    """Return an aggregate that sums booked hours over the lessons matching `condition`."""
    return F.sum(when(as_column(condition), col("hours_booked")))


def booked_hours_aggregates(as_of: date) -> dict[str, Column]:
    """Return named aggregates for a cycle's total booked hours and those booked through `as_of`."""
    return {
        "hours_booked_in_cycle": F.sum("hours_booked"),
        "hours_booked_to_as_of_date": hours_where(is_on_or_before("booking_ts", as_of)),
    }


def cumulative_hours_by_day(day_col: str, day_numbers: Iterable[int]) -> Column:
    """Return an array aggregate of the hours booked up to and including each of `day_numbers`."""
    sum_exprs = (
        f"sum(IF({day_col} <= {int(day)}, hours_booked, NULL))" for day in day_numbers
    )
    return expr(f"array({', '.join(sum_exprs)})")


def remaining_hours(booked_hours: Expression) -> Column:
    """Return purchased hours minus `booked_hours`, floored at 0. Overbooking does not carry over."""
    return to_amount(
        clamp_non_negative(col("hours_purchased") - as_column(booked_hours))
    )


def hours_to_usd(hours: Expression) -> Column:
    """Convert hours to USD at the cycle's hourly price."""
    return to_amount(to_amount(hours) * col("price_per_hour_usd"))


def usage_band() -> Column:
    """Classify a cycle's utilization as 'none', 'low' (below half), 'high' or 'full'."""
    return expr("""CASE WHEN hours_booked_in_cycle <= 0 THEN 'none'
                WHEN hours_booked_in_cycle * 2 < hours_purchased THEN 'low'
                WHEN hours_booked_in_cycle < hours_purchased THEN 'high'
                ELSE 'full' END""")


def is_renewed(renewal_days: int = RENEWAL_DAYS) -> Column:
    """Check whether the student paid again within `renewal_days` of the cycle's start."""
    in_renewal_window = col("next_payment_ts") <= col("cycle_start_ts") + days(
        renewal_days
    )
    return coalesce(in_renewal_window, lit(False))


def with_breakage(usage: DataFrame) -> DataFrame:
    """Add `hours_unbooked`, their value `breakage_usd`, and their share `pct_unbooked`.

    The share is null unless purchased hours are positive, which excludes refunds from all rates.
    """
    return usage.withColumn(
        "hours_unbooked", remaining_hours("hours_booked_in_cycle")
    ).withColumns(
        {
            "pct_unbooked": when(
                col("hours_purchased") > 0,
                decimal_divide("hours_unbooked", "hours_purchased"),
            ),
            "breakage_usd": hours_to_usd("hours_unbooked"),
        }
    )


def materialize_usage(usage: DataFrame) -> DataFrame:
    """Materialize usage so that it can be reused without rescanning lessons.

    Breakage columns are cheaper to recompute than to write. Successor columns are dropped.
    """
    derived_cols = ("hours_unbooked", "pct_unbooked", "breakage_usd")
    return with_breakage(materialize(usage.drop(*derived_cols, *SUCCESSOR_COLUMNS)))


def measure_usage(
    cycles: Cycles, lessons: DataFrame, as_of: date = AS_OF, **aggregates: Column
) -> DataFrame:
    """Compute each cycle's usage at the end of `as_of`, plus any extra lesson `aggregates`.

    `hours_booked_in_cycle` sums all of its lesson rows, including duplicates and negative hours.
    `hours_booked_to_as_of_date` sums those dated on or before `as_of`. All aggregates share one
    pass over lessons. Hours are summed in their source decimal type, usually narrower and faster.
    """
    totals = cycles.with_totals(lessons, **booked_hours_aggregates(as_of), **aggregates)
    usage = totals.withColumns(
        {
            "hours_booked_in_cycle": to_amount(zero_if_null("hours_booked_in_cycle")),
            "hours_booked_to_as_of_date": to_amount(
                zero_if_null("hours_booked_to_as_of_date")
            ),
            "as_of_date": lit(as_of),
            "is_closed": is_closed_by(as_of),
        }
    )
    return with_breakage(usage)


def compute_cycle_usage(
    payments: DataFrame,
    lessons: DataFrame,
    as_of: date = AS_OF,
    cycle_days: int = CYCLE_DAYS,
) -> DataFrame:
    """Compute the cycle, usage and breakage of each timestamped payment at the end of `as_of`."""
    return measure_usage(Cycles.of(payments, cycle_days), lessons, as_of)


def compute_closed_usage(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute usage for the cycles that have closed by `as_of`."""
    return measure_usage(Cycles.of(payments).where(is_closed_by(as_of)), lessons, as_of)


@dataclass(frozen=True)
class Snapshots:
    """A set of snapshot days evaluated in a single pass over lessons.

    `cutoff` maps a snapshot day to its inclusive cutoff timestamp: the end of the day for the
    mart, or the start of the day for the rolling backtest.
    """

    days: Sequence[date]
    cutoff: Callable[[date], datetime]

    @classmethod
    def on(
        cls,
        snapshot_days: Iterable[date],
        cutoff: Callable[[date], datetime] = end_of_day,
    ) -> "Snapshots":
        """Create snapshots for the given days, deduplicated and sorted by date."""
        sorted_days = sorted(set(snapshot_days))
        if not sorted_days:
            raise ValueError("at least one snapshot day is needed")
        return cls(sorted_days, cutoff)

    def hours_seen(self, known_at_col: str = "booking_ts") -> Column:
        """Return an array aggregate of booked hours with `known_at_col` at or before each cutoff."""
        known_ts = col(known_at_col)
        return array(
            *(
                hours_where(known_ts <= timestamp_ntz_lit(self.cutoff(day)))
                for day in self.days
            )
        )

    def measure(self, cycles: Cycles, lessons: DataFrame) -> DataFrame:
        """Return one row per cycle with its final usage and the `hours_seen` array."""
        usage = measure_usage(cycles, lessons, hours_seen=self.hours_seen())
        return usage.drop("as_of_date", "is_closed", "hours_booked_to_as_of_date")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Explode each row per snapshot, adding a 0-based `snapshot_no` and the `label` columns."""
        snapshot_indices = expr(f"sequence(0, {len(self.days) - 1})")
        return self.label(df.withColumn("snapshot_no", explode(snapshot_indices)))

    def label(self, df: DataFrame) -> DataFrame:
        """Add the `as_of_date` and `cutoff_ts` for each row's `snapshot_no`."""
        snapshot_index = col("snapshot_no")
        dates = array(*(lit(day) for day in self.days))
        cutoffs = array(*(timestamp_ntz_lit(self.cutoff(day)) for day in self.days))
        return df.withColumns(
            {"as_of_date": dates[snapshot_index], "cutoff_ts": cutoffs[snapshot_index]}
        )

    def expand(self, cycle_usage: DataFrame) -> DataFrame:
        """Expand the output of `measure` to one usage row per cycle and snapshot."""
        return with_snapshot_state(self.repeat(cycle_usage))


def with_snapshot_state(df: DataFrame) -> DataFrame:
    """Add the closed status and booked hours as of the cutoff to each (cycle, snapshot) row."""
    return df.withColumns(
        {
            "is_closed": expr("cycle_end_ts <= cutoff_ts"),
            "hours_booked_to_as_of_date": to_amount(
                zero_if_null("hours_seen[snapshot_no]")
            ),
        }
    ).drop("hours_seen")
