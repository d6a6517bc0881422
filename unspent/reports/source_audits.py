"""Data quality audits of the raw tables: rows that fail checks, and missing or late data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from unspent.functions.amounts import to_amount
from unspent.functions.times import (
    MICROS_PER_HOUR,
    truncate_to_day,
    micros_between,
    truncate_to_month,
)
from unspent.operators import checks
from unspent.operators.cycles import Cycles
from unspent.operators.joins import join_salted
from unspent.operators.ranking import exact_percentile
from unspent.operators.revision import prefilter_lessons
from unspent.operators.series import fill_calendar
from unspent.operators.usage import measure_usage, hours_to_usd
from unspent.settings import ACCEPTED_SEGMENT_VALUES, CYCLE_DAYS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

# Daily volume is compared with the same weekday in the previous four weeks.
BASELINE_LAG_DAYS = (7, 14, 21, 28)
ANOMALY_FACTOR = 2

# Predicates that match invalid payments or lessons. `price_per_hour_usd` exists for payments only.
SOURCE_RULES = {
    "unknown_student": "student_id IS NOT NULL AND is_known_student IS NULL",
    "missing_time": "event_ts IS NULL",
    "before_join": "event_ts < join_ts",
    "bad_hours": "(hours > 0) IS NOT TRUE",
    "bad_price": "source_table = 'raw_payments' AND (price_per_hour_usd > 0) IS NOT TRUE",
}


def find_off_cycle_payments(
    payments: DataFrame, cycle_days: int = CYCLE_DAYS
) -> DataFrame:
    """Find renewals not exactly one cycle after the prior payment: 'simultaneous', 'early' or 'late'."""
    cycles = Cycles.of(payments.where("student_id IS NOT NULL"), cycle_days).frame
    gap = col("gap")
    expected_gap = cycle_days * 24 * MICROS_PER_HOUR
    kind = (
        when(gap == 0, "simultaneous")
        .when(gap < expected_gap, "early")
        .otherwise("late")
    )
    return (
        cycles.withColumn("gap", micros_between("cycle_start_ts", "next_payment_ts"))
        .where(gap != expected_gap)
        .select(
            col("next_payment_id").alias("payment_id"),
            "student_id",
            col("next_payment_ts").alias("payment_ts"),
            col("payment_id").alias("previous_payment_id"),
            to_amount("gap * 0.000001").alias("gap_seconds"),
            kind.alias("kind"),
        )
    )


def find_repeated_payments(cycles: Cycles, within_minutes: int = 60) -> DataFrame:
    """Find cycles whose next payment has the same hours and price and falls within the time limit."""
    is_within_limit = expr(
        f"next_payment_ts <= cycle_start_ts + INTERVAL {int(within_minutes)} MINUTES"
    )
    next_payments = cycles.frame.selectExpr(
        "payment_id AS next_payment_id", "hours_purchased", "price_per_hour_usd"
    )
    candidates = cycles.frame.where(
        is_within_limit & expr("hours_purchased > 0 AND student_id IS NOT NULL")
    )
    return candidates.join(next_payments, next_payments.columns, "semi")


def find_double_charges(
    payments: DataFrame, lessons: DataFrame, within_minutes: int = 60
) -> DataFrame:
    """Find payments duplicated in hours and price by the student's next one within the time limit.

    The duplicate ends the first payment's cycle early, so the mart reports nearly all of its
    `charged_usd` as `breakage_usd`. That amount is more likely a refund owed than revenue earned.
    """
    cycles = Cycles.of(payments).stored()
    cycles = cycles.restricted_to(
        materialize(find_repeated_payments(cycles, within_minutes))
    )
    return measure_usage(cycles, prefilter_lessons(cycles, lessons)).select(
        "payment_id",
        "student_id",
        col("cycle_start_ts").alias("payment_ts"),
        col("next_payment_id").alias("repeat_payment_id"),
        col("next_payment_ts").alias("repeat_ts"),
        hours_to_usd("hours_purchased").alias("charged_usd"),
        "breakage_usd",
    )


def find_duplicate_lessons(lessons: DataFrame) -> DataFrame:
    """Find duplicate lesson IDs. A `version_count` of 1 means the same booking was redelivered."""
    versions = lessons.groupBy(
        "lesson_id", "student_id", "booking_ts", "hours_booked"
    ).agg(
        count("*").alias("rows"),
        F.min("loaded_ts").alias("first"),
        F.max("loaded_ts").alias("last"),
    )
    return (
        versions.groupBy("lesson_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("version_count"),
            F.min("first").alias("first_loaded_ts"),
            F.max("last").alias("last_loaded_ts"),
        )
        .where("row_count > 1")
    )


def find_null_student_rows(payments: DataFrame, lessons: DataFrame) -> DataFrame:
    """Find payments and lessons that fail the not-null check on `student_id`."""
    return checks.find_null_rows(_union_events(payments, lessons), "student_id").select(
        expr("replace(source_table, 'raw_', 'stg_') AS model"),
        "row_id",
        "event_ts",
        to_amount("hours").alias("hours_affected"),
    )


def find_unexpected_segments(
    students: DataFrame,
    accepted_values: Mapping[str, Sequence[str]] = ACCEPTED_SEGMENT_VALUES,
) -> DataFrame:
    """Find segment values outside the accepted lists; these fragment cohorts and dashboard filters."""
    violations = (
        checks.find_unexpected_values(students, column, values)
        .select(lit(column), "*")
        .toDF("column_name", "found_value", "student_count")
        for column, values in accepted_values.items()
    )
    return reduce(DataFrame.unionByName, violations)


def find_payments_missing_from_mart(payments: DataFrame, mart: DataFrame) -> DataFrame:
    """Find payments with no mart row, due to a null timestamp or an unknown student's open cycle."""
    return checks.find_unmatched_rows(payments, "payment_id", mart).selectExpr(
        "payment_id",
        "student_id",
        "date(payment_ts) AS payment_date",
        "IF(payment_ts IS NULL, 'no_time', 'unknown_student') AS reason",
    )


def count_rule_violations(tables: Tables) -> DataFrame:
    """Count the rows that violate each rule, per payment or lesson ID."""
    students = tables.students.selectExpr(
        "student_id", "join_ts", "true AS is_known_student"
    )
    violated_rules = (
        when(expr(condition), name) for name, condition in SOURCE_RULES.items()
    )
    return (
        join_salted(
            _union_events(tables.payments, tables.lessons),
            students,
            "student_id",
            "left",
        )
        .where(" OR ".join(f"({condition})" for condition in SOURCE_RULES.values()))
        .withColumn("rule_name", explode(array(*violated_rules)))
        .where("rule_name IS NOT NULL")
        .groupBy("source_table", "row_id", "rule_name")
        .agg(count("*").alias("row_count"))
    )


def profile_late_arrivals(tables: Tables) -> DataFrame:
    """Profile ingestion delay per table and event month, including the exact 99th percentile."""
    sign_ups = tables.students.selectExpr(
        "'raw_students' AS source_table", "join_ts AS event_ts", "loaded_ts"
    )
    group_keys = ["source_table", "event_month"]
    delays = (
        _union_events(tables.payments, tables.lessons)
        .unionByName(sign_ups, allowMissingColumns=True)
        .where("event_ts IS NOT NULL")
        .select(
            "source_table",
            truncate_to_month("event_ts").alias("event_month"),
            micros_between("event_ts", "loaded_ts").alias("delay"),
        )
    )
    threshold_hours = {"over_1_day": 24, "over_7_days": 7 * 24, "over_28_days": 28 * 24}
    counts = delays.groupBy(group_keys).agg(
        count("*").alias("row_count"),
        *(
            count_if(col("delay") > hours * MICROS_PER_HOUR).alias(name)
            for name, hours in threshold_hours.items()
        ),
        F.max("delay").alias("max_delay"),
    )
    return counts.join(
        exact_percentile(delays, group_keys, "delay", 99), group_keys
    ).select(
        *group_keys,
        "row_count",
        *threshold_hours,
        (col("delay") / MICROS_PER_HOUR).alias("p99_delay_hours"),
        (col("max_delay") / MICROS_PER_HOUR).alias("max_delay_hours"),
    )


def detect_volume_anomalies(payments: DataFrame, lessons: DataFrame) -> DataFrame:
    """Count rows per table and day, and flag a 'drop' or 'spike' against the same-weekday median."""
    daily_counts = (
        _union_events(payments, lessons)
        .where("event_ts IS NOT NULL")
        .groupBy("source_table", truncate_to_day("event_ts").alias("event_date"))
        .agg(count("*").alias("row_count"))
    )
    date_window = Window.partitionBy("source_table").orderBy("event_date")
    lagged_counts = [
        F.lag("row_count", lag).over(date_window) for lag in BASELINE_LAG_DAYS
    ]
    trimmed_sum = sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)
    status = f"""CASE WHEN baseline IS NULL THEN 'no_baseline'
                      WHEN row_count < baseline / {ANOMALY_FACTOR} THEN 'drop'
                      WHEN row_count > baseline * {ANOMALY_FACTOR} THEN 'spike'
                      ELSE 'normal' END"""
    return (
        fill_calendar(daily_counts, "event_date", keys=["source_table"])
        .fillna(0)
        .withColumn("baseline", trimmed_sum / 2)
        .withColumn("status", expr(status))
    )


def _union_events(payments: DataFrame, lessons: DataFrame) -> DataFrame:
    """Union payments and lessons into events with `source_table`, `row_id`, `event_ts` and `hours`."""
    payment_events = payments.withColumnsRenamed(
        {"payment_id": "row_id", "payment_ts": "event_ts"}
    )
    lesson_events = lessons.withColumnsRenamed(
        {"lesson_id": "row_id", "booking_ts": "event_ts", "hours_booked": "hours"}
    )
    return payment_events.withColumn("source_table", lit("raw_payments")).unionByName(
        lesson_events.withColumn("source_table", lit("raw_lessons")),
        allowMissingColumns=True,
    )
