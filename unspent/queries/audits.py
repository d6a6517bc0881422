"""Data quality audits of the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.operators.mart import get_mart_keys
from unspent.reports import source_audits
from unspent.settings import AS_OF
from unspent.sources.raw import Tables, read_payments_and_lessons, read_raw


def off_cycle_payments(spark: SparkSession, source: str) -> DataFrame:
    """Find renewals that did not occur exactly one cycle after the previous payment."""
    return source_audits.find_off_cycle_payments(
        read_raw(spark, source, "raw_payments")
    )


def double_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate charges made within an hour, and the spurious breakage they cause."""
    return source_audits.find_double_charges(*read_payments_and_lessons(spark, source))


def duplicate_lesson_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find lesson IDs with exact duplicates or conflicting versions."""
    return source_audits.find_duplicate_lessons(read_raw(spark, source, "raw_lessons"))


def null_student_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find payments and lessons with a null `student_id`."""
    return source_audits.find_null_student_rows(
        *read_payments_and_lessons(spark, source)
    )


def unexpected_segment_values(spark: SparkSession, source: str) -> DataFrame:
    """Find channels, personas and subjects that do not match the accepted values."""
    return source_audits.find_unexpected_segments(
        read_raw(spark, source, "raw_students")
    )


def uncovered_payments(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Find payments missing from the revenue mart, with the reason for each."""
    tables = Tables.read(spark, source)
    return source_audits.find_payments_missing_from_mart(
        tables.payments, get_mart_keys(tables, as_of)
    )


def source_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Payments and lessons with unknown students, impossible times or unusable amounts."""
    return source_audits.count_rule_violations(Tables.read(spark, source))


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the ingestion lag of raw rows by table and month."""
    return source_audits.profile_late_arrivals(Tables.read(spark, source))


def daily_volume_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Count payments and bookings per day and flag drops and spikes."""
    return source_audits.detect_volume_anomalies(
        *read_payments_and_lessons(spark, source)
    )
