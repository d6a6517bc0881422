"""Incremental updates to stored cycle totals, processing only the cycles affected by new rows."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from unspent.functions.amounts import Expression, to_amount, zero_if_null
from unspent.functions.times import (
    time_bucket,
    truncate_to_day,
    timestamp_ntz_lit,
    truncate_to_month,
)
from unspent.operators.cycles import Cycles
from unspent.operators.joins import filter_payments_by_students, bloom_prefilter
from unspent.settings import CYCLE_DAYS
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import Table

# Time bucket width. The prefilter keeps lessons that share a student and bucket with a cycle.
PREFILTER_BUCKET_DAYS = 32


class Revision(NamedTuple):
    """Updated cycles with their totals, plus the IDs and payment months of all affected cycles."""

    rows: DataFrame
    keys: DataFrame
    months: list[date]


def find_affected_cycles(
    payments: DataFrame,
    new_payments: DataFrame,
    changes: DataFrame,
    cycle_days: int = CYCLE_DAYS,
) -> Cycles:
    """Find the cycles that are opened or ended by a new payment, or contain any of `changes`.

    `payments` must contain all payments, including the new ones. `changes` has `student_id`,
    `booking_ts` and hour columns, which are summed per cycle into `added_<column>`.
    """
    student_ids = (
        new_payments.select("student_id").union(changes.select("student_id")).distinct()
    )
    cycles = Cycles.of(
        materialize(filter_payments_by_students(payments, student_ids, like=payments)),
        cycle_days,
    )
    hour_cols = changes.drop("student_id", "booking_ts").columns
    aggregates = [F.sum(name).alias(f"added_{name}") for name in hour_cols]
    cycles = cycles.without("next_payment_ts").stored()
    # Identify affected cycles by ID only, so that full cycle rows are shuffled only once.
    new_payment_ids = new_payments.select("payment_id")
    successor_ids = new_payment_ids.toDF("next_payment_id").hint("merge")
    ended_cycles = cycles.frame.join(successor_ids, "next_payment_id", "semi")
    cycle_changes = cycles.match(changes).select("payment_id", *hour_cols)
    cycle_changes = cycle_changes.unionByName(
        new_payment_ids.union(ended_cycles.select("payment_id")),
        allowMissingColumns=True,
    )
    deltas = cycle_changes.groupBy("payment_id").agg(*aggregates).hint("merge")
    affected_df = cycles.frame.join(deltas, "payment_id")
    null_id_cycles = ended_cycles.where("payment_id IS NULL")
    affected_df = affected_df.unionByName(
        null_id_cycles, allowMissingColumns=True
    ).drop("next_payment_id")
    affected_df = affected_df.withColumn(
        "payment_month", truncate_to_month("cycle_start_ts")
    )
    return cycles.restricted_to(materialize(affected_df))


def update_cycle_totals(
    affected_cycles: Cycles,
    totals_table: Table,
    lessons: Table,
    totals: Mapping[str, Column],
    condition: Expression = "true",
) -> Revision:
    """Update `totals` (sums over lessons) for the `find_affected_cycles` rows matching `condition`.

    `totals_table` is partitioned by payment month. Cycles stored there with unchanged bounds are
    incremented by the added hours. The rest are recomputed from the `lessons` partitions they span.
    """
    months = totals_table.partitions_of(affected_cycles.frame)
    join_keys = ["payment_id", "cycle_end_ts"]
    previous_totals = totals_table.read_partitions(months).select(
        *join_keys, *totals, lit(True).alias("unmoved")
    )
    cycles = materialize(
        affected_cycles.frame.where(condition).join(
            previous_totals.hint("merge"), join_keys, "left"
        )
    )
    incremented_df = cycles.where("unmoved").withColumns(
        {name: col(name) + to_amount(zero_if_null(f"added_{name}")) for name in totals}
    )
    cycles_to_recompute = affected_cycles.restricted_to(
        cycles.where("unmoved IS NULL").drop(*totals)
    )
    candidate_lessons = lessons.read_partitions(
        _get_covered_days(cycles_to_recompute, lessons.partitions())
    )
    recomputed_df = cycles_to_recompute.with_totals(
        prefilter_lessons(cycles_to_recompute, candidate_lessons),
        **{name: to_amount(total) for name, total in totals.items()},
    )
    updated_df = incremented_df.unionByName(recomputed_df)
    updated_df = updated_df.withColumns(
        {name: to_amount(zero_if_null(name)) for name in totals}
    )
    return Revision(updated_df, affected_cycles.frame.select("payment_id"), months)


def prefilter_lessons(cycles: Cycles, lessons: DataFrame) -> DataFrame:
    """Filter lessons before the shuffle to those that may fall within the cycles.

    Filtering on the cycles' overall time range enables file skipping. A bounded-size Bloom filter
    then drops most lessons that do not share a student and time bucket with any cycle.
    """
    cycle_count, min_start_ts, max_end_ts = cycles.frame.selectExpr(
        "count(*)", "string(min(cycle_start_ts))", "string(max(cycle_end_ts))"
    ).first()
    if cycle_count == 0:
        return lessons.where(lit(False))
    lessons = lessons.where(
        col("booking_ts").between(
            timestamp_ntz_lit(min_start_ts), timestamp_ntz_lit(max_end_ts)
        )
    )
    buckets = sequence(
        time_bucket("cycle_start_ts", PREFILTER_BUCKET_DAYS),
        time_bucket("cycle_end_ts", PREFILTER_BUCKET_DAYS),
    )
    cycle_buckets = cycles.frame.select("student_id", explode(buckets).alias("_block"))
    bucketed_lessons = lessons.withColumn(
        "_block", time_bucket("booking_ts", PREFILTER_BUCKET_DAYS)
    )
    return bloom_prefilter(bucketed_lessons, cycle_buckets, 2 * cycle_count).drop(
        "_block"
    )


def _get_covered_days(cycles: Cycles, days: list[date | None]) -> list[date]:
    """Return the `days` that overlap any cycle. Collects one date range per start day."""
    ranges_df = cycles.frame.groupBy(truncate_to_day("cycle_start_ts")).agg(
        F.max(truncate_to_day("cycle_end_ts"))
    )
    date_ranges = ranges_df.collect()
    return [
        day
        for day in days
        if day and any(start <= day <= end for start, end in date_ranges)
    ]
