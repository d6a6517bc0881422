"""Booked hours per cycle, persisted between the staging layer and the breakage tables.

This table enables incremental refreshes after a full build. Each update increments `revision` and
writes it to the affected cycles, so downstream tables can find the rows they have yet to process.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from unspent.functions.times import every, truncate_to_month
from unspent.operators.cycles import INTERVAL_COLUMNS, SUCCESSOR_COLUMNS, Cycles
from unspent.operators.joins import filter_payments_by_students
from unspent.operators.revision import update_cycle_totals, find_affected_cycles
from unspent.operators.usage import (
    booked_hours_aggregates,
    is_closed_by,
    is_on_or_before,
    measure_usage,
    with_breakage,
)
from unspent.plans.models import STAGING_MODELS, STG_LESSONS, STG_PAYMENTS
from unspent.plans.staging import is_covered_by_intake
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import LARGE_MONTHLY_TABLE_OPTIONS, Progress, Warehouse

HOURS_COLUMNS = ("hours_booked_in_cycle", "hours_booked_to_as_of_date")


class StoredUsage:
    """Maintains the warehouse's `intermediate/cycle_usage` table."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            "intermediate",
            "cycle_usage",
            "payment_month",
            description="Hours booked per cycle.",
            **LARGE_MONTHLY_TABLE_OPTIONS,
        )

    @property
    def as_of(self) -> date:
        """The as-of date of the stored snapshot."""
        return date.fromisoformat(self.table.progress()["as_of_date"])

    @property
    def stamp(self) -> Progress:
        """Progress metadata for a downstream table built from the current revision."""
        progress = self.table.progress()
        return {
            "revision": progress["revision"],
            "constants": {"as_of_date": str(self.as_of)},
        }

    def months_revised_after(self, revision: int) -> set[date]:
        """Return the `payment_month` partitions updated after `revision`."""
        revisions = self.table.progress()["revised_months"]
        return {
            date.fromisoformat(month)
            for month in revisions
            if revisions[month] > revision
        }

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read each cycle's usage, breakage and `revision`, optionally pruned by payment month."""
        usage_df = (
            self.table.read() if months is None else self.table.read_partitions(months)
        )
        status_columns = {
            "as_of_date": lit(self.as_of),
            "is_closed": is_closed_by(self.as_of),
        }
        return with_breakage(usage_df.withColumns(status_columns))

    def rebuild(self, staged: Tables, as_of: date, cycle_days: int) -> None:
        """Recompute usage for all cycles from the staging tables and overwrite the table."""
        progress = self._next(as_of, cycle_days)
        cycles = Cycles.of(staged.payments, cycle_days).without(*SUCCESSOR_COLUMNS)
        usage_df = measure_usage(cycles, staged.lessons, as_of)
        progress |= {"rebuilt_in": progress["revision"], "revised_months": {}}
        self.table.replace(_as_stored(usage_df, progress["revision"]), progress)

    def can_be_revised(self, cycle_days: int) -> bool:
        """Return whether `cycle_days` matches and staging has only had appends since the last run."""
        previous_progress = self.table.progress()
        return previous_progress.get("cycle_days") == cycle_days and all(
            previous and current and previous["generation"] == current["generation"]
            for previous, current in zip(previous_progress["intakes"], self._intakes())
        )

    def revise(self, raw: Tables, as_of: date) -> None:
        """Upsert the cycles affected by newly staged rows (read from `raw`) or a new `as_of`."""
        previous_progress = self.table.progress()
        previous_as_of = self.as_of
        progress = self._next(as_of, previous_progress["cycle_days"])
        if (progress["intakes"], as_of) == (
            previous_progress["intakes"],
            previous_as_of,
        ):
            return
        increment = Tables._make(
            df.where(is_covered_by_intake(current) & ~is_covered_by_intake(previous))
            for df, previous, current in zip(
                raw, previous_progress["intakes"], progress["intakes"]
            )
        )
        payments_df = STG_PAYMENTS.table(self.warehouse).read()
        lessons_table = STG_LESSONS.table(self.warehouse)

        hours = col("hours_booked")
        booking_keys = ("student_id", "booking_ts")
        new_lessons_df = increment.lessons.select(
            *booking_keys,
            hours,
            when(is_on_or_before("booking_ts", previous_as_of), hours),
        )
        window_lessons_df = lessons_table.read_partitions(
            every(1, *sorted((previous_as_of, as_of)))[1:]
        )
        as_of_deltas_df = window_lessons_df.select(
            *booking_keys, lit(None), hours if as_of > previous_as_of else -hours
        )
        deltas_df = new_lessons_df.union(as_of_deltas_df).toDF(
            *booking_keys, *HOURS_COLUMNS
        )
        # A late-arriving student changes no hours, but invalidates their cycles' downstream rows.
        payment_keys = ("payment_id", "student_id")
        new_students_df = increment.students.select("student_id").hint("merge")
        new_student_payments_df = filter_payments_by_students(
            payments_df, new_students_df, like=payments_df
        )
        affected_payments_df = materialize(
            increment.payments.select(*payment_keys).union(
                new_student_payments_df.select(*payment_keys)
            )
        )

        affected_cycles = find_affected_cycles(
            payments_df,
            affected_payments_df,
            deltas_df,
            previous_progress["cycle_days"],
        )
        updates_df, ids, months = update_cycle_totals(
            affected_cycles, self.table, lessons_table, booked_hours_aggregates(as_of)
        )
        revised_months = dict.fromkeys(
            map(date.isoformat, months), progress["revision"]
        )
        progress["revised_months"] = (
            previous_progress["revised_months"] | revised_months
        )
        self.table.upsert(
            _as_stored(updates_df, progress["revision"]), ids, progress, months
        )

    def _intakes(self) -> list[dict | None]:
        return [
            model.table(self.warehouse).progress().get("intake")
            for model in STAGING_MODELS
        ]

    def _next(self, as_of: date, cycle_days: int) -> dict:
        return {
            "revision": self.table.progress().get("revision", 0) + 1,
            "as_of_date": as_of.isoformat(),
            "cycle_days": cycle_days,
            "intakes": self._intakes(),
        }


def _as_stored(usage_df: DataFrame, revision: int) -> DataFrame:
    return usage_df.select(
        *INTERVAL_COLUMNS,
        "hours_purchased",
        "price_per_hour_usd",
        *HOURS_COLUMNS,
        lit(revision).alias("revision"),
        truncate_to_month("cycle_start_ts").alias("payment_month"),
    )
