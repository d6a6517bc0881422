"""History tables for the mart: full snapshots and versioned breakage per payment."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from unspent.functions.amounts import CENTS_TYPE
from unspent.operators.mart import (
    build_mart_from_usage,
    build_rated_usage_snapshots,
    with_revenue,
)
from unspent.plans.models import with_column_descriptions
from unspent.sources.raw import Tables
from unspent.sources.scratch import self_contained_step
from unspent.sources.warehouse import Warehouse

# Snapshots committed per backfill batch. An interrupted run loses at most one batch.
SNAPSHOTS_PER_STEP = 4


class MartSnapshots:
    """Full snapshots of the mart, partitioned by snapshot date."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "history",
            "mart_snapshots",
            "as_of_date",
            description="The revenue mart as of each of many days.",
            gather=False,
        )

    def built(self) -> set[date]:
        """Return the dates of all stored snapshots, including empty ones."""
        return {
            date.fromisoformat(day)
            for day in self.table.progress().get("snapshots", [])
        }

    def backfill(self, tables: Tables, snapshot_days: Iterable[date]) -> None:
        """Build any requested snapshots that do not exist yet."""
        self.rebuild(tables, set(snapshot_days) - self.built())

    @self_contained_step()
    def rebuild(self, tables: Tables, snapshot_days: Iterable[date]) -> None:
        """Build or overwrite only the given snapshots, in a single pass over the lessons."""
        days = sorted(set(snapshot_days))
        if not days:
            return
        mart = with_column_descriptions(
            build_mart_from_usage(build_rated_usage_snapshots(tables, days))
        )
        for start in range(0, len(days), SNAPSHOTS_PER_STEP):
            batch_days = days[start : start + SNAPSHOTS_PER_STEP]
            built_days = sorted(
                day.isoformat() for day in self.built().union(batch_days)
            )
            batch_rows = mart.where(col("as_of_date").isin(batch_days))
            self.table.replace_partitions(
                batch_rows, batch_days, {"snapshots": built_days}
            )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the payment count, future-dated payment count and revenue per snapshot and type."""
    return snapshots.groupBy("as_of_date", "type").agg(
        count("*").alias("payment_count"),
        expr("count_if(payment_date > as_of_date) AS not_started_count"),
        F.sum("revenue").alias("revenue"),
    )


class EstimateHistory:
    """SCD Type 2 history of each payment's breakage, rounded to cents.

    The table is partitioned by `valid_to`. Each run overwrites the partition of current versions
    and adds one for the versions it expires; older partitions are never modified.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "history",
            "estimate_versions",
            "valid_to",
            description="Versions of each payment's breakage.",
            gather=False,
        )

    @self_contained_step()
    def record(self, tables: Tables, run_days: Iterable[date]) -> None:
        """Merge the runs that have not been applied, in date order."""
        applied_days = self._applied()
        pending_days = sorted(set(run_days) - set(applied_days))
        if not pending_days:
            return
        if applied_days and pending_days[0] < applied_days[-1]:
            raise ValueError(
                f"cannot add the run of {pending_days[0]} after that of {applied_days[-1]}"
            )
        snapshots = with_revenue(
            build_rated_usage_snapshots(tables, pending_days)
        ).where("payment_date <= as_of_date")
        for day in pending_days:
            snapshot = snapshots.where(col("as_of_date") == day)
            self._merge(
                snapshot.select("payment_id", "type", col("revenue").cast(CENTS_TYPE)),
                day,
            )

    def _applied(self) -> Sequence[date]:
        return [
            date.fromisoformat(day) for day in self.table.progress().get("runs", [])
        ]

    def _merge(self, snapshot: DataFrame, day: date) -> None:
        def build_version(
            struct_name: str, version_no: Column, valid_from: Column, valid_to: Column
        ) -> Column:
            return struct(
                version_no.alias("version_no"),
                f"{struct_name}.type",
                f"{struct_name}.revenue",
                valid_from.alias("valid_from"),
                valid_to.cast("date").alias("valid_to"),
                valid_to.isNull().alias("is_current"),
            )

        comparison = snapshot.select(
            "payment_id", struct("type", "revenue").alias("new")
        )
        if self.table.exists():
            current_rows = self.table.read_partitions([None])
            old_struct = struct("version_no", "type", "revenue", "valid_from").alias(
                "old"
            )
            comparison = comparison.join(
                current_rows.select("payment_id", old_struct), "payment_id", "full"
            )
            has_changed = expr(
                "new IS NOT NULL AND NOT (new.type <=> old.type AND new.revenue <=> old.revenue)"
            )
            existing_version = build_version(
                "old",
                col("old.version_no"),
                col("old.valid_from"),
                when(has_changed, day),
            )
            new_version = build_version(
                "new", expr("coalesce(old.version_no, 0) + 1"), lit(day), lit(None)
            )
            versions = array(existing_version, when(has_changed, new_version))
        else:
            versions = array(build_version("new", lit(1), lit(day), lit(None)))
        version_rows = comparison.select("payment_id", inline(versions)).where(
            "version_no IS NOT NULL"
        )
        applied_runs = [run_day.isoformat() for run_day in (*self._applied(), day)]
        self.table.replace_partitions(version_rows, [None], {"runs": applied_runs})
