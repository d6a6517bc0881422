"""Restatement reports: cycles whose breakage changed after they closed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from unspent.functions.amounts import to_amount, zero_if_null
from unspent.operators.cycles import Cycles
from unspent.operators.joins import filter_payments_by_students
from unspent.operators.updates import apply_updates, stage_original_payments
from unspent.operators.usage import (
    is_closed_by,
    remaining_hours,
    hours_where,
    measure_usage,
    hours_to_usd,
)
from unspent.settings import AS_OF
from unspent.sources.scratch import materialize


def find_payment_update_restatements(
    payments: DataFrame, lessons: DataFrame, updates: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Find closed cycles that are added, removed or changed by payment corrections and voids.

    An update can also shift the end of the previous cycle; such rows are not `directly_updated`.
    Only students who own an updated payment, before or after the update, are recomputed.
    """
    updated_ids = materialize(
        updates.select("payment_id", lit(True).alias("directly_updated")).distinct()
    )
    original_students = payments.join(updated_ids, "payment_id", "semi").select(
        "student_id"
    )
    affected_students = materialize(
        original_students.union(updates.select("student_id")).distinct()
    )
    payment_versions = (
        stage_original_payments(payments)
        .withColumn("is_new", lit(False))
        .unionByName(apply_updates(payments, updates).withColumn("is_new", lit(True)))
    )
    payment_versions = materialize(
        filter_payments_by_students(payment_versions, affected_students, like=payments)
    )
    cycles = Cycles.of(payment_versions, scenario=["is_new"]).where(is_closed_by(as_of))
    return (
        measure_usage(cycles, lessons, as_of)
        .groupBy("payment_id")
        .agg(
            expr(
                """CASE WHEN every(is_new) THEN 'added' WHEN some(is_new) THEN 'changed'
                        ELSE 'removed' END AS change_kind"""
            ),
            expr("max(breakage_usd) FILTER (WHERE NOT is_new) AS old_breakage_usd"),
            expr("max(breakage_usd) FILTER (WHERE is_new) AS new_breakage_usd"),
        )
        .where(
            "change_kind != 'changed' OR old_breakage_usd IS DISTINCT FROM new_breakage_usd"
        )
        .withColumn(
            "delta_usd",
            to_amount(
                zero_if_null("new_breakage_usd") - zero_if_null("old_breakage_usd")
            ),
        )
        .join(updated_ids, "payment_id", "left")
        .withColumn("directly_updated", col("directly_updated").isNotNull())
    )


def find_late_booking_restatements(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Find closed cycles whose breakage changed because of lessons loaded after the end date."""
    cycles = (
        Cycles.of(payments)
        .where(is_closed_by(as_of))
        .with_columns(cycle_end_date=expr("date(cycle_end_ts)"))
    )
    is_late = expr("date(loaded_ts) > cycle_end_date")
    usage = measure_usage(
        cycles,
        lessons,
        as_of,
        late_rows=count_if(is_late),
        late_hours=to_amount(zero_if_null(hours_where(is_late))),
        last_loaded_ts=F.max("loaded_ts"),
    )
    return (
        usage.where("late_rows > 0")
        .select(
            "payment_id",
            "student_id",
            "cycle_end_date",
            "late_rows",
            "late_hours",
            "last_loaded_ts",
            hours_to_usd(remaining_hours("hours_booked_in_cycle - late_hours")).alias(
                "reported_breakage_usd"
            ),
            col("breakage_usd").alias("final_breakage_usd"),
        )
        .where("reported_breakage_usd != final_breakage_usd")
        .withColumn(
            "delta_usd", to_amount("final_breakage_usd - reported_breakage_usd")
        )
    )
