"""Queries that replay the raw tables through the streaming jobs in load order.

Each job stops after every load and resumes from its checkpoint for the next.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.settings import AS_OF, LOAD_CUTOFFS
from unspent.sources.raw import split_into_loads, read_raw
from unspent.sources.scratch import new_scratch_path
from unspent.sources.warehouse import Warehouse
from unspent.streaming.launch import create_job


def stream_lessons_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the booking stream while preserving corrections."""
    return _replay("lesson_versions", spark, source)


def stream_daily_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate streamed booked hours by day and country, quarantining very late rows."""
    return _replay("daily_bookings", spark, source)


def stream_cycle_close(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute actual breakage from the payment and booking streams, revising it for late data."""
    return _replay("cycle_close", spark, source, as_of)


def stream_open_estimates(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Update each open cycle's estimated breakage as bookings arrive."""
    return _replay("open_estimates", spark, source, as_of)


def stream_pace_alerts(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect when each cycle's utilization exceeds the historical utilization rate."""
    return _replay("pace_alerts", spark, source, as_of)


def stream_idle_payments(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect payments with no booking by the student within the following week."""
    return _replay("idle_payments", spark, source, as_of)


def stream_subscription_spells(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize the payment stream into continuous subscription periods per student."""
    return _replay("subscription_spells", spark, source)


def _replay(
    name: str, spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    job = create_job(
        name, Warehouse.at(spark), new_scratch_path(spark, "landing"), source, as_of
    )
    tables = {table: read_raw(spark, source, table) for table in job.inputs}
    return job.replay(tables, split_into_loads(LOAD_CUTOFFS))
