"""Streaming jobs for bookings: CSV ingestion, deduplication and daily aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamReader

from unspent.functions.amounts import total
from unspent.functions.times import truncate_to_day, days
from unspent.operators.joins import join_null_safe
from unspent.operators.staging import LESSON_COLUMNS, stage_lessons
from unspent.sources.csv_feeds import (
    LESSONS,
    accepted_rows,
    parse_data_lines,
    rejected_lines,
    scan_lines,
)
from unspent.sources.scratch import materialize_lookup
from unspent.sources.warehouse import Warehouse, create_empty_df
from unspent.streaming.job import MicroBatch, StreamJob

FILE_LOG_SCHEMA = (
    "file_name string, accepted_rows bigint, rejected_lines bigint, hours_booked decimal(28,9),"
    " first_booking_ts timestamp_ntz, last_booking_ts timestamp_ntz"
)


class LessonCsvIngest(StreamJob):
    """Ingest each lesson CSV file exactly once as it arrives.

    Valid rows are written to `lessons`, malformed lines to `quarantine`, and per-file statistics to
    `file_log`.
    """

    layer = "lesson_csv_ingest"

    def source(self, reader: DataStreamReader) -> DataFrame:
        return scan_lines(reader, self.landing)

    def apply(self, batch: MicroBatch) -> None:
        lines = parse_data_lines(batch.rows, LESSONS)
        file_stats = lines.groupBy("file_name").agg(
            expr("count_if(reason IS NULL) AS accepted_rows"),
            expr("count(reason) AS rejected_lines"),
            total("IF(reason IS NULL, hours_booked, NULL)").alias("hours_booked"),
            expr("min(booking_ts) FILTER (WHERE reason IS NULL) AS first_booking_ts"),
            expr("max(booking_ts) FILTER (WHERE reason IS NULL) AS last_booking_ts"),
        )
        batch.append_to(self.table("lessons"), accepted_rows(lines, LESSONS))
        batch.append_to(self.table("quarantine"), rejected_lines(lines))
        batch.append_to(self.table("file_log"), file_stats)

    def result(self) -> DataFrame:
        """Return one row per file name. A file delivered in parts has one log entry per batch."""
        table = self.table("file_log")
        file_log = (
            table.read()
            if table.exists()
            else create_empty_df(self.warehouse.spark, FILE_LOG_SCHEMA)
        )
        return file_log.groupBy("file_name").agg(
            F.sum("accepted_rows").alias("accepted_rows"),
            F.sum("rejected_lines").alias("rejected_lines"),
            total("hours_booked").alias("hours_booked"),
            F.min("first_booking_ts").alias("first_booking_ts"),
            F.max("last_booking_ts").alias("last_booking_ts"),
        )


class LessonVersions(StreamJob):
    """Deduplicate bookings, dropping exact duplicates and keeping corrections as new versions.

    A duplicate has the same booking timestamp as its original, however late it arrives, so each
    batch is compared only with stored rows that share its date partitions and lesson IDs.
    """

    layer = "lesson_versions"
    inputs = ("raw_lessons",)

    def apply(self, batch: MicroBatch) -> None:
        table = self.table("versions", "booking_date")
        incoming_lessons = stage_lessons(batch.of("raw_lessons"))
        new_versions = incoming_lessons.distinct()
        lesson_ids = (
            materialize_lookup(incoming_lessons.select("lesson_id").distinct())
            if table.exists()
            else None
        )
        if lesson_ids is not None:
            existing_versions = table.read_partitions(
                table.partitions_of(incoming_lessons)
            )
            matched_versions = join_null_safe(
                existing_versions, lesson_ids, ["lesson_id"], "semi"
            )
            new_versions = join_null_safe(
                new_versions, matched_versions, list(LESSON_COLUMNS), "anti"
            )
        batch.append_to(table, new_versions)

    def result(self) -> DataFrame:
        return self.table("versions").read().select(*LESSON_COLUMNS, "booking_date")


class DailyBookings(StreamJob):
    """Aggregate booked hours by day and country.

    Rows with a null timestamp, or loaded more than `max_delay_days` after booking, go to `set_aside`.
    Unlike a watermark, this check depends only on the row, so batch boundaries do not affect it.
    """

    layer = "daily_bookings"
    inputs = ("raw_lessons",)

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        students: DataFrame,
        max_delay_days: int = 7,
    ):
        super().__init__(warehouse, landing)
        self.students = students
        self.max_delay_days = max_delay_days

    def apply(self, batch: MicroBatch) -> None:
        lessons = batch.of("raw_lessons")
        deadline = col("booking_ts") + days(self.max_delay_days)
        is_on_time = (col("loaded_ts") <= deadline).eqNullSafe(True)
        batch.append_to(self.table("set_aside"), lessons.where(~is_on_time))

        totals = self.table("totals")
        if not batch.is_new_to(totals):
            return
        # Aggregate before the join to limit skew: a pooled account is reduced to one row per day.
        student_totals = (
            lessons.where(is_on_time)
            .groupBy("student_id", truncate_to_day("booking_ts").alias("booking_date"))
            .agg(
                count("*").alias("lesson_count"),
                F.sum("hours_booked").alias("hours_booked"),
            )
        )
        partial_totals = student_totals.join(self.students, "student_id", "left")
        if totals.exists():
            partial_totals = partial_totals.unionByName(
                totals.read(), allowMissingColumns=True
            )
        updated_totals = partial_totals.groupBy("booking_date", "country_code").agg(
            F.sum("lesson_count").alias("lesson_count"),
            total("hours_booked").alias("hours_booked"),
        )
        totals.replace(updated_totals, batch.progress)

    def result(self) -> DataFrame:
        return self.table("totals").read()
