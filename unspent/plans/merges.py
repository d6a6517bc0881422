"""Incremental merges into the lessons and payments tables.

Loads are bounded by `loaded_ts`, never by event time, so late-arriving rows are still ingested,
even months later. Each table records its applied loads in the same commit as the data.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from unspent.functions.times import truncate_to_month
from unspent.operators.staging import stage_lessons
from unspent.operators.updates import (
    stage_corrected_payments,
    get_latest_updates,
    stage_original_payments,
)
from unspent.sources.raw import Load
from unspent.sources.scratch import materialize, self_contained_step
from unspent.sources.warehouse import (
    LARGE_MONTHLY_TABLE_OPTIONS,
    Progress,
    Table,
    Warehouse,
)

# Sort key for deduplicating a lesson's versions: the highest is kept, and nulls sort lowest.
LESSON_PRECEDENCE = ("loaded_ts", "booking_ts", "hours_booked", "student_id")


class LatestLessons:
    """The latest version of each lesson, with its first load time and delivery count."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "current",
            "lessons",
            "booking_month",
            description="The latest version of each lesson.",
            **LARGE_MONTHLY_TABLE_OPTIONS,
        )

    def read(self) -> DataFrame:
        """Return one row per `lesson_id`."""
        return self.table.read().drop("booking_month")

    def merge(self, raw_lessons: DataFrame, loads: Iterable[Load]) -> None:
        """Merge each load that has not been applied yet. Load order does not matter."""
        for load in loads:
            if not _is_load_applied(self.table, load):
                self._merge(load.of(raw_lessons), _progress_with_load(self.table, load))

    @self_contained_step()
    def _merge(self, raw_lessons: DataFrame, progress: Progress) -> None:
        incoming_versions = stage_lessons(
            raw_lessons,
            "loaded_ts",
            "loaded_ts AS first_loaded_ts",
            "1L AS delivery_count",
        )
        if not self.table.exists():
            self.table.replace(self._latest(incoming_versions), progress)
            return
        # A redelivery can change a lesson's booking month, so look up its current partition by id.
        lesson_ids = raw_lessons.select("lesson_id").distinct().hint("merge")
        affected_months = self.table.partitions_of(
            self.table.read().join(lesson_ids, "lesson_id", "semi")
        )
        existing_rows = self.table.read_partitions(affected_months)
        # Lessons with no new version pass through the aggregation unchanged, so one shuffle suffices.
        existing_versions = existing_rows.where("lesson_id IS NOT NULL").drop(
            "booking_month"
        )
        merged = self._latest(incoming_versions.unionByName(existing_versions))
        null_key_rows = existing_rows.where("lesson_id IS NULL")
        self.table.replace_partitions(
            merged.unionByName(null_key_rows), affected_months, progress
        )

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        deduplicated = versions.groupBy("lesson_id").agg(
            F.max(struct(*LESSON_PRECEDENCE)).alias("latest"),
            F.min("first_loaded_ts").alias("first_loaded_ts"),
            F.sum("delivery_count").alias("delivery_count"),
        )
        return deduplicated.selectExpr(
            "lesson_id",
            "latest.student_id",
            "date(latest.booking_ts) AS booking_date",
            "latest.booking_ts",
            "latest.hours_booked",
            "latest.loaded_ts",
            "first_loaded_ts",
            "delivery_count",
        ).withColumn("booking_month", truncate_to_month("booking_ts"))


class CorrectedPayments:
    """Payments after corrections and voids, using the highest `update_id` for each payment."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "current",
            "payments",
            "payment_month",
            description="Payments after all updates.",
        )
        # Voided payments are deleted, so this log prevents an older update from reinserting them.
        self.decisions = warehouse.table("current", "payment_decisions")

    def read(self) -> DataFrame:
        """Return one row per non-voided payment."""
        return self.table.read().drop("payment_month")

    def start_from(self, raw_payments: DataFrame) -> None:
        """Initialize the table with the uncorrected payments if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(self._by_month(stage_original_payments(raw_payments)))

    def merge(self, updates: DataFrame, loads: Iterable[Load]) -> None:
        """Merge each load of updates that has not been applied yet. Load order does not matter."""
        for load in loads:
            if not _is_load_applied(self.decisions, load):
                self._merge(load.of(updates), load)

    @self_contained_step()
    def _merge(self, updates: DataFrame, load: Load) -> None:
        latest_updates = get_latest_updates(updates)
        if self.decisions.exists():
            applied_updates = self.decisions.read().toDF(
                "decided_payment_id", "decided_by"
            )
            is_superseded = expr(
                "payment_id = decided_payment_id AND update_id <= decided_by"
            )
            latest_updates = latest_updates.join(applied_updates, is_superseded, "anti")
        latest_updates = materialize(latest_updates)
        # Write the log last so a retry after a failure between the writes selects the same updates.
        if not _is_load_applied(self.table, load):
            corrected_payments = self._by_month(
                stage_corrected_payments(latest_updates)
            )
            self.table.upsert(
                corrected_payments,
                latest_updates.select("payment_id"),
                _progress_with_load(self.table, load),
            )
        self.decisions.append(
            latest_updates.select("payment_id", "update_id"),
            _progress_with_load(self.decisions, load),
        )

    @staticmethod
    def _by_month(payments: DataFrame) -> DataFrame:
        return payments.withColumn("payment_month", truncate_to_month("payment_ts"))


def _is_load_applied(table: Table, load: Load) -> bool:
    """Return whether the load was applied. Raise if it overlaps another, to avoid double counting."""
    applied_loads = [
        Load.from_name(name) for name in table.progress().get("applied_loads", [])
    ]
    if load in applied_loads:
        return True
    if any(load.overlaps(other) for other in applied_loads):
        raise ValueError(
            f"load {load.name} overlaps one that {table.path} has already applied"
        )
    return False


def _progress_with_load(table: Table, load: Load) -> Progress:
    return {"applied_loads": [*table.progress().get("applied_loads", []), load.name]}
