"""Subscription streaming jobs: idle payment detection and payment sessionization."""

import math
from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from unspent.functions.amounts import UNIT_TYPE, to_amount, zero_if_null, total
from unspent.functions.times import time_bucket, days, truncate_to_month
from unspent.operators.usage import is_on_or_before
from unspent.settings import AS_OF, RENEWAL_DAYS
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import Warehouse
from unspent.streaming.job import (
    MicroBatch,
    StreamJob,
    get_monthly_partitions_in_window,
)

PAYMENT_VALUE = (
    f"CAST(hours AS decimal(19,0)) * CAST(price_per_hour_usd AS {UNIT_TYPE})"
)


class IdlePayments(StreamJob):
    """Flag payments whose student books nothing within `idle_days`, an early sign of breakage.

    Only each student's first and last booking per time bucket of `idle_days` is stored. A window of
    that length reaches a boundary of every bucket it overlaps, so it contains a booking if and only
    if it contains one of those. This reduces even a pooled account to two timestamps per bucket.
    Both tables are partitioned by month, and a batch reads only the partitions near its own rows.
    """

    layer = "idle_payments"
    inputs = ("raw_payments", "raw_lessons")

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        as_of: date = AS_OF,
        idle_days: int = 7,
    ):
        super().__init__(warehouse, landing)
        self.keep_settings(idle_days=idle_days)
        self.as_of = as_of
        self.idle_days = idle_days
        self.activity = self.table("activity", "first_month")
        self.idle = self.table("idle_payments", "payment_month")

    def apply(self, batch: MicroBatch) -> None:
        bookings = batch.of("raw_lessons").dropna(subset=["student_id", "booking_ts"])
        new_activity = self._per_block(
            bookings.selectExpr(
                "student_id", "booking_ts AS first_ts", "booking_ts AS last_ts"
            )
        )
        batch.append_to(
            self.activity,
            new_activity.withColumn("first_month", truncate_to_month("first_ts")),
        )
        if not batch.is_new_to(self.idle):
            return
        new_payments = (
            batch.of("raw_payments")
            .where("student_id IS NOT NULL AND payment_ts IS NOT NULL AND hours > 0")
            .select(
                "payment_id",
                "student_id",
                "payment_ts",
                (col("payment_ts") + days(self.idle_days)).alias("deadline_ts"),
                to_amount(PAYMENT_VALUE).alias("value_usd"),
                truncate_to_month("payment_ts").alias("payment_month"),
            )
        )
        months = get_monthly_partitions_in_window(
            self.activity, new_payments, "payment_ts", self.idle_days, self.idle_days
        )
        payers = new_payments.select("student_id").distinct()
        payer_activity = self.activity.read_partitions(months).join(
            payers, "student_id", "semi"
        )
        idle_payments = self._match(
            new_payments, self._per_block(payer_activity), "anti"
        )
        if not self.idle.exists():
            self.idle.replace(idle_payments, batch.progress)
            return
        months = get_monthly_partitions_in_window(
            self.idle, bookings, "booking_ts", self.idle_days
        )
        no_longer_idle = materialize(
            self._match(self.idle.read_partitions(months), new_activity, "semi")
        )
        delete_keys = no_longer_idle.select("payment_id")
        self.idle.upsert(
            idle_payments,
            delete_keys,
            batch.progress,
            self.idle.partitions_of(no_longer_idle),
        )

    def result(self) -> DataFrame:
        """Return the idle payments whose deadline is on or before the snapshot date."""
        return (
            self.idle.read()
            .where(is_on_or_before("deadline_ts", self.as_of))
            .drop("payment_month")
        )

    def _per_block(self, intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(
            "student_id", time_bucket("first_ts", self.idle_days).alias("block")
        ).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))

    def _match(self, payments: DataFrame, activity: DataFrame, how: str) -> DataFrame:
        """Join payments to the last booking in their time bucket and the first in the next."""
        boundary_bookings = activity.selectExpr(
            "student_id AS booker_id",
            "stack(2, block, last_ts, block - 1, first_ts) AS (block, ts)",
        )
        join_condition = (
            col("block") == time_bucket("payment_ts", self.idle_days)
        ) & expr("booker_id = student_id AND payment_ts <= ts AND ts < deadline_ts")
        return payments.join(boundary_bookings, join_condition, how)


class SubscriptionSpells(StreamJob):
    """Sessionize each student's payments into spells with gaps of at most `gap_days`.

    A batch's payments are pre-aggregated per time bucket of `gap_days`, within which no gap can
    exceed that limit. These partial spells are then merged with nearby stored spells, so the window
    function processes a few rows per bucket regardless of an account's payment volume. Spells are
    partitioned by end month, and only the partitions of affected spells are rewritten.
    """

    layer = "subscription_spells"
    inputs = ("raw_payments",)

    def __init__(
        self, warehouse: Warehouse, landing: str, gap_days: int = RENEWAL_DAYS
    ):
        super().__init__(warehouse, landing)
        self.keep_settings(gap_days=gap_days)
        self.gap_days = gap_days
        self.spells = self.table("spells", "last_payment_month")

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.spells):
            return
        new_payments = (
            batch.of("raw_payments")
            .where("student_id IS NOT NULL AND payment_ts IS NOT NULL")
            .selectExpr(
                "student_id",
                "payment_ts AS first_payment_ts",
                "payment_ts AS last_payment_ts",
                "1 AS payment_count",
                "hours AS hours_purchased",
                f"{PAYMENT_VALUE} AS paid_usd",
            )
        )
        partial_spells = self._join_up(
            new_payments.groupBy(
                "student_id",
                time_bucket("first_payment_ts", self.gap_days).alias("run"),
            )
        )
        if not self.spells.exists():
            self.spells.replace(self._merged(partial_spells), batch.progress)
            return
        affected_spells = materialize(self._within_reach(new_payments))
        spells = self._merged(
            partial_spells.unionByName(affected_spells.drop("last_payment_month"))
        )
        delete_keys = affected_spells.select("student_id", "first_payment_ts")
        self.spells.upsert(
            spells,
            delete_keys,
            batch.progress,
            self.spells.partitions_of(affected_spells),
        )

    def result(self) -> DataFrame:
        return self.spells.read().drop("last_payment_month")

    def _within_reach(self, new_payments: DataFrame) -> DataFrame:
        """Return the stored spells that could merge with the new payments.

        A spell may end any time after those payments, so all later partitions are read.
        """
        bounds = new_payments.groupBy("student_id").agg(
            (F.min("first_payment_ts") - days(self.gap_days)).alias("reach_from"),
            (F.max("last_payment_ts") + days(self.gap_days)).alias("reach_to"),
        )
        months = get_monthly_partitions_in_window(
            self.spells, new_payments, "first_payment_ts", self.gap_days, math.inf
        )
        return (
            self.spells.read_partitions(months)
            .join(bounds, "student_id")
            .where("last_payment_ts >= reach_from AND first_payment_ts <= reach_to")
            .drop("reach_from", "reach_to")
        )

    def _merged(self, partial_spells: DataFrame) -> DataFrame:
        student_window = Window.partitionBy("student_id").orderBy("first_payment_ts")
        previous_end = F.max("last_payment_ts").over(
            student_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_break = col("first_payment_ts") > previous_end + days(self.gap_days)
        with_spell_ids = partial_spells.withColumn("is_break", is_break).withColumn(
            "run", count_if("is_break").over(student_window)
        )
        spells = self._join_up(with_spell_ids.groupBy("student_id", "run"))
        return spells.withColumn(
            "last_payment_month", truncate_to_month("last_payment_ts")
        )

    @staticmethod
    def _join_up(grouped_spells: GroupedData) -> DataFrame:
        return grouped_spells.agg(
            F.min("first_payment_ts").alias("first_payment_ts"),
            F.max("last_payment_ts").alias("last_payment_ts"),
            F.sum("payment_count").alias("payment_count"),
            zero_if_null("sum(hours_purchased)").alias("hours_purchased"),
            total("paid_usd").alias("paid_usd"),
        ).drop("run")
