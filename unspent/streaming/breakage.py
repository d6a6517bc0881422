"""Streaming jobs that maintain actual breakage, open-cycle estimates and pace alerts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from unspent.functions.amounts import UNIT_TYPE, to_amount, cast_to_doubles
from unspent.functions.times import truncate_to_day, days, truncate_to_month
from unspent.operators.bookings import find_first_threshold_crossings
from unspent.operators.cycles import SUCCESSOR_COLUMNS, Cycles, cycle_day
from unspent.operators.estimates import with_estimate
from unspent.operators.joins import join_salted, bloom_prefilter
from unspent.operators.revision import update_cycle_totals, find_affected_cycles
from unspent.operators.usage import (
    is_closed_by,
    is_on_or_before,
    measure_usage,
    with_breakage,
)
from unspent.settings import AS_OF, RENEWAL_DAYS
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import (
    LARGE_TABLE_OPTIONS,
    LARGE_MONTHLY_TABLE_OPTIONS,
    MERGE_EVERY,
    Warehouse,
)
from unspent.streaming.job import (
    MicroBatch,
    StreamJob,
    get_monthly_partitions_in_window,
)


class CycleClose(StreamJob):
    """Maintain actual breakage for closed cycles from payments and lessons arriving in any order.

    Both streams are persisted, so a lesson may arrive before its payment. Each batch adds its hours
    to the stored cycles, recomputes cycles whose boundaries changed from the days they span, and
    deletes cycles that a late payment has extended past the as-of date.
    """

    layer = "cycle_close"
    inputs = ("raw_payments", "raw_lessons")

    def __init__(self, warehouse: Warehouse, landing: str, as_of: date = AS_OF):
        super().__init__(warehouse, landing)
        self.as_of = as_of
        self.payments = self.table("payments", **LARGE_TABLE_OPTIONS)
        self.lessons = self.table("lessons", "booking_date", **LARGE_TABLE_OPTIONS)
        self.closed = self.table(
            "closed_cycles", "payment_month", **LARGE_MONTHLY_TABLE_OPTIONS
        )

    def apply(self, batch: MicroBatch) -> None:
        new_payments = batch.of("raw_payments").drop("loaded_ts")
        new_lessons = batch.of("raw_lessons").select(
            "student_id", "booking_ts", "hours_booked"
        )
        batch.append_to(self.payments, new_payments)
        batch.append_to(
            self.lessons,
            new_lessons.withColumn("booking_date", truncate_to_day("booking_ts")),
        )
        if not batch.is_new_to(self.closed):
            return
        payments = self.payments.read()
        is_closed = is_closed_by(self.as_of)
        progress = {**batch.progress, "as_of": self.as_of.isoformat()}
        if self.closed.progress().get("as_of") != progress["as_of"]:
            # Do a full refresh on the first batch and whenever the as-of date changes.
            cycles = Cycles.of(payments).where(is_closed).without(*SUCCESSOR_COLUMNS)
            usage = measure_usage(cycles, self.lessons.read())
            self.closed.replace(self._as_stored(usage), progress)
            return
        usage_deltas = new_lessons.selectExpr(
            "student_id", "booking_ts", "hours_booked AS hours_booked_in_cycle"
        )
        affected_cycles = find_affected_cycles(payments, new_payments, usage_deltas)
        aggregations = {"hours_booked_in_cycle": F.sum("hours_booked")}
        updated_cycles, keys, months = update_cycle_totals(
            affected_cycles, self.closed, self.lessons, aggregations, is_closed
        )
        self.closed.upsert(
            self._as_stored(with_breakage(updated_cycles)), keys, progress, months
        )

    def result(self) -> DataFrame:
        return self.closed.read().drop("payment_month")

    @staticmethod
    def _as_stored(usage: DataFrame) -> DataFrame:
        return usage.select(
            "payment_id",
            "student_id",
            "cycle_start_ts",
            "cycle_end_ts",
            "hours_purchased",
            "hours_booked_in_cycle",
            "hours_unbooked",
            "breakage_usd",
            truncate_to_month("cycle_start_ts").alias("payment_month"),
        )


class OpenEstimates(StreamJob):
    """Estimate breakage at a fixed `rate` for known students' open cycles as lessons arrive.

    Each open cycle is initialized with zero booked hours. A batch adds its hours to the matching
    cycles, so earlier lessons are never reread. Every batch affects cycles across the whole open
    date range, so updates are appended with the next `version` instead of rewriting existing data.
    Superseded versions are removed by periodic compaction.
    """

    layer = "open_estimates"
    inputs = ("raw_lessons",)

    OUTPUTS = ("hours_remaining", "estimation_method", "estimated_breakage_usd")

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        cycles: Cycles,
        students: DataFrame,
        rate: Decimal | None,
        as_of: date = AS_OF,
    ):
        super().__init__(warehouse, landing)
        self.as_of = as_of
        self.estimates = self.table("estimates")
        self._cycles = _precompute_grid(cycles)
        self.keep_settings(as_of=as_of, rate=rate)
        if self.estimates.exists():
            return
        open_cycles = materialize(
            cycles.frame.where(~is_closed_by(as_of)).drop(*SUCCESSOR_COLUMNS)
        )
        initial_usage = join_salted(
            open_cycles, students, "student_id", "semi"
        ).withColumns(
            {
                "version": lit(0),
                "as_of_date": lit(as_of),
                "unbooked_rate": lit(rate).cast(UNIT_TYPE),
                "hours_booked_to_as_of_date": to_amount("0"),
            }
        )
        self.estimates.replace(self._estimate(initial_usage))

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.estimates):
            return
        existing_estimates = self.estimates.read()
        lessons_to_date = batch.of("raw_lessons").where(
            is_on_or_before("booking_ts", self.as_of)
        )
        usage_deltas = materialize(
            self._cycles.restricted_to(existing_estimates.where("version = 0"))
            .match(lessons_to_date)
            .groupBy("payment_id")
            .agg(F.sum("hours_booked").alias("added_hours"))
            .where("added_hours != 0")
        )
        updated_usage = self._latest(
            existing_estimates.join(usage_deltas, "payment_id")
        ).withColumns(
            {
                "hours_booked_to_as_of_date": to_amount(
                    "hours_booked_to_as_of_date + added_hours"
                ),
                "version": col("version") + 1,
            }
        )
        new_estimates = self._estimate(updated_usage.drop("added_hours", *self.OUTPUTS))
        if (self.estimates.latest().number + 1) % MERGE_EVERY:
            self.estimates.append(new_estimates, batch.progress)
        else:
            latest_estimates = self._latest(
                existing_estimates.unionByName(new_estimates)
            ).withColumn("version", lit(0))
            self.estimates.replace(latest_estimates, batch.progress)

    def result(self) -> DataFrame:
        return self._latest(self.estimates.read()).select(
            "payment_id", "student_id", "hours_booked_to_as_of_date", *self.OUTPUTS
        )

    def _estimate(self, usage: DataFrame) -> DataFrame:
        estimates = with_estimate(usage).withColumns(
            cast_to_doubles("estimated_breakage_usd")
        )
        return estimates.select(*usage.columns, *self.OUTPUTS)

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        latest = max_by(struct(*versions.columns), "version").alias("latest")
        return versions.groupBy("payment_id").agg(latest).select("latest.*")


class PaceAlerts(StreamJob):
    """Record when a cycle's booked hours first exceed the share expected at a fixed `rate`.

    Late data can change or retract an alert, so bookings are persisted per cycle and each batch
    recomputes the alerts for the cycles it affects. If `rate` is None, there are no alerts.

    Standard-length cycles are partitioned by start month, so a batch reads only the months leading
    up to its lessons. The few longer cycles could match any lesson and go in the null partition.
    """

    layer = "pace_alerts"
    inputs = ("raw_lessons",)

    def __init__(
        self, warehouse: Warehouse, landing: str, cycles: Cycles, rate: Decimal | None
    ):
        super().__init__(warehouse, landing)
        self.keep_settings(rate=rate)
        self.bookings = self.table("bookings", "payment_month")
        self.alerts = self.table("alerts", "payment_month")
        self.expected_share = (1 - lit(rate).cast(UNIT_TYPE)).cast(UNIT_TYPE)
        self.watched = self.table("cycles", "start_month")
        if not self.watched.exists():
            month = truncate_to_month("cycle_start_ts")
            is_standard_length = col("cycle_end_ts") <= col("cycle_start_ts") + days(
                RENEWAL_DAYS
            )
            monitored_cycles = cycles.frame.where("hours_purchased > 0").drop(
                *SUCCESSOR_COLUMNS
            )
            month_columns = {
                "payment_month": month,
                "start_month": when(is_standard_length, month),
            }
            self.watched.replace(monitored_cycles.withColumns(month_columns))
        self._cycles = _precompute_grid(cycles)

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.alerts):
            return
        lessons = batch.of("raw_lessons")
        start_months = get_monthly_partitions_in_window(
            self.watched, lessons, "booking_ts", RENEWAL_DAYS
        )
        cycles = self._cycles.restricted_to(
            self.watched.read_partitions([None, *start_months])
        )
        cycle_columns = ("payment_id", "payment_month", "hours_purchased")
        booking_columns = ("booking_ts", "hours_booked")
        context_columns = ("student_id", "cycle_start_ts")
        matched_bookings = materialize(
            cycles.match(lessons).select(
                *cycle_columns, *booking_columns, *context_columns
            )
        )
        batch.append_to(
            self.bookings, matched_bookings.select(*cycle_columns, *booking_columns)
        )

        affected_cycles = materialize(
            matched_bookings.select(*cycle_columns, *context_columns).distinct()
        )
        months = self.bookings.partitions_of(affected_cycles)
        # Avoid skew: an exact join would send all bookings of a pooled account's cycle to one task.
        keys = affected_cycles.select("payment_id")
        booking_history = bloom_prefilter(
            self.bookings.read_partitions(months), keys, keys.count()
        )
        crossings = find_first_threshold_crossings(
            booking_history, to_amount("hours_purchased") * self.expected_share
        )
        alerts = crossings.join(affected_cycles, "payment_id").select(
            "payment_id",
            "student_id",
            "crossed_ts",
            cycle_day("crossed_ts").alias("cycle_day"),
            "hours_at_crossing",
            "hours_purchased",
            "payment_month",
        )
        self.alerts.upsert(alerts, keys, batch.progress, months)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("payment_month")


def _precompute_grid(cycles: Cycles) -> Cycles:
    """Build the grid before the first batch, since a batch's scratch files do not outlive it."""
    cycles.grid.cut()
    return cycles
