"""Billing cycles: each payment opens one, and lessons are charged to the cycle they fall in."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, datediff

from unspent.functions.amounts import UNIT_TYPE, Expression
from unspent.functions.times import truncate_to_day, days, intervals_between
from unspent.operators.grid import TimeGrid
from unspent.operators.ordered import (
    find_oversized_keys,
    with_running_totals,
    with_next_values,
)
from unspent.operators.ranking import get_top_n_rows
from unspent.session import run_concurrently
from unspent.settings import CYCLE_DAYS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

SUCCESSOR_COLUMNS = ("next_payment_id", "next_payment_ts")
INTERVAL_COLUMNS = ("payment_id", "student_id", "cycle_start_ts", "cycle_end_ts")


@dataclass(frozen=True)
class Cycles:
    """Billing cycles derived from a payments table, with skew metadata for pooled accounts.

    `frame` has one row per payment: `payment_id`, `student_id`, `hours_purchased`,
    `price_per_hour_usd`, `cycle_start_ts`, `cycle_end_ts`, and the `next_payment_id` and
    `next_payment_ts` of the student's following payment.
    """

    frame: DataFrame
    grid: TimeGrid
    long_histories: DataFrame | None
    scenario: tuple[str, ...] = ()
    is_stored: bool = False

    @classmethod
    def of(
        cls,
        payments: DataFrame,
        cycle_days: int = CYCLE_DAYS,
        scenario: Sequence[str] = (),
    ) -> "Cycles":
        """Build contiguous cycles from payments.

        A cycle runs from its payment (inclusive) to the student's next one (exclusive), regardless
        of the gap. Only the last cycle lasts `cycle_days`. When payments share a timestamp, the
        lower IDs get empty cycles. Payments with a null timestamp are dropped; those with a null
        student form a single sequence.

        `scenario` names columns that identify alternative payment histories, such as snapshots
        of the table on different days. Each history gets its own cycles.
        """
        if cycle_days < 1:
            raise ValueError(f"a cycle must last at least one day, not {cycle_days}")
        valid_payments = payments.where("payment_ts IS NOT NULL").selectExpr(
            *scenario,
            "payment_id",
            "student_id",
            "payment_ts",
            "CAST(hours AS bigint) AS hours_purchased",
            f"CAST(price_per_hour_usd AS {UNIT_TYPE}) AS price_per_hour_usd",
        )
        grid = TimeGrid(valid_payments)
        # Only count oversized cells: elsewhere the date range bounds a student's payment count.
        long_histories = None
        if grid.crowded is not None:
            long_histories = find_oversized_keys(
                grid.crowded, ["student_id"], F.sum("start_count")
            )
        frame = (
            with_next_values(
                valid_payments,
                [*scenario, "student_id"],
                ["payment_ts", "payment_id"],
                long_histories,
            )
            .withColumn(
                "cycle_end_ts",
                coalesce("next_payment_ts", col("payment_ts") + days(cycle_days)),
            )
            .withColumnRenamed("payment_ts", "cycle_start_ts")
        )
        return cls(frame, grid, long_histories, tuple(scenario))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Cycles":
        """Return a copy with `func` applied to `frame`, to filter rows or add columns."""
        return replace(self, frame=func(self.frame))

    def restricted_to(self, frame: DataFrame) -> "Cycles":
        """Return a copy backed by `frame`, which must be a materialized subset of these cycles."""
        return replace(self, frame=frame, is_stored=True)

    def stored(self) -> "Cycles":
        """Materialize the cycles so that later reads do not recompute the window."""
        return self if self.is_stored else self.restricted_to(materialize(self.frame))

    def where(self, condition: Expression) -> "Cycles":
        """Filter the cycles without recomputing their end timestamps."""
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> "Cycles":
        """Add columns once per cycle, to avoid computing them per lesson."""
        return replace(self, frame=self.frame.withColumns(columns))

    def without(self, *columns: str) -> "Cycles":
        """Drop columns that a job does not need, to avoid materializing them with the cycles."""
        return replace(self, frame=self.frame.drop(*columns))

    def for_student_joins(self, tables: Tables) -> Tables:
        """Return `tables`, omitting payments to skip hot key detection if no history is oversized."""
        return tables._replace(payments=None) if self.long_histories is None else tables

    def match(self, lessons: DataFrame) -> DataFrame:
        """Return the lessons that fall in a cycle, joined with that cycle's columns.

        `cycle_day` counts 24-hour days from 1 at the cycle's start, and `days_since_start`
        counts calendar days from 0.
        """
        return self._match(lessons, self.frame, self.grid.hot_cells(lessons))

    def with_totals(self, lessons: DataFrame, **aggregates: Column) -> DataFrame:
        """Return every cycle with aggregates over its lessons, or nulls if it has no lessons."""
        materialized, hot_cells = run_concurrently(
            self.frame.sparkSession, self.stored, lambda: self.grid.hot_cells(lessons)
        )
        intervals = materialized.frame
        keys = ["payment_id"]
        if self.scenario:
            # Scenarios share most intervals, so deduplicate them before joining the lessons.
            keys = list(INTERVAL_COLUMNS)
            intervals = intervals.select(keys).distinct()
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        totals = (
            self._match(lessons, intervals, hot_cells).groupBy(keys).agg(*agg_exprs)
        )
        return materialized.frame.join(totals, keys, "left")

    def _match(
        self, lessons: DataFrame, intervals: DataFrame, hot_cells: DataFrame | None
    ) -> DataFrame:
        return self.grid.join(lessons, intervals, hot_cells).withColumns(
            {
                "cycle_day": cycle_day("booking_ts"),
                "days_since_start": datediff(
                    truncate_to_day("booking_ts"), truncate_to_day("cycle_start_ts")
                ),
            }
        )

    def with_history(self, df: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
        """Add per-student running totals, including the current cycle, to a DataFrame of cycles."""
        if self.long_histories is not None:
            df = materialize(df)
        partition_keys = [*self.scenario, "student_id"]
        sort_keys = ["cycle_start_ts", "payment_id"]
        return with_running_totals(
            df, partition_keys, sort_keys, totals, self.long_histories
        )


def get_first_cycles(
    payments: DataFrame, limit: int, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Return the first `limit` cycles ordered by student and time, numbered in `row_no`.

    Their end timestamps need at most one more payment, so the other payments are never shuffled.
    """

    def sort_keys(ts_column: str) -> list[Column | str]:
        return [asc_nulls_last("student_id"), ts_column, "payment_id"]

    valid_payments = payments.where("payment_ts IS NOT NULL")
    first_payments = materialize(
        get_top_n_rows(valid_payments, limit + 1, sort_keys("payment_ts"))
    )
    return get_top_n_rows(
        Cycles.of(first_payments, cycle_days).frame, limit, sort_keys("cycle_start_ts")
    )


def cycle_day(ts_column: str) -> Column:
    """Return a timestamp's 1-based day in the cycle, counted in 24-hour periods from its start."""
    return (intervals_between(days(1), "cycle_start_ts", ts_column) + 1).cast("int")
