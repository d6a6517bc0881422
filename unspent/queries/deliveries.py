"""Queries on the CSV delivery, which is archived in the source directory as tables of raw lines.

Queries that load the delivery first restore its files to the cluster's shared directory.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from unspent.operators.backtest import rolling_backtest
from unspent.operators.scorecards import build_combined_scorecard
from unspent.plans.delivery import (
    get_feed_path,
    load_feed,
    publish_delivery,
    read_delivery,
)
from unspent.plans.models import MART
from unspent.reports.delivery_audits import (
    delivery_audit,
    audit_feed_headers,
    type_profile,
)
from unspent.session import map_concurrently
from unspent.settings import AS_OF
from unspent.sources.csv_feeds import (
    FEEDS,
    LESSONS,
    PAYMENTS,
    STUDENTS,
    Feed,
    parse_archive,
    restore_files,
)
from unspent.sources.raw import read_raw
from unspent.sources.scratch import new_scratch_path
from unspent.sources.warehouse import Warehouse
from unspent.streaming.ingest import LessonCsvIngest


def load_students_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the student files into a typed table and quarantine malformed lines."""
    return _load_archived_feed(spark, source, target, STUDENTS)


def load_payments_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the payment files into a typed table and quarantine malformed lines."""
    return _load_archived_feed(spark, source, target, PAYMENTS)


def load_lessons_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the lesson files into a typed table and quarantine malformed lines."""
    return _load_archived_feed(spark, source, target, LESSONS)


def csv_to_published_mart(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Load and validate the delivery, build and check the models, and return the published mart."""
    warehouse = Warehouse.at(spark, target)
    publish_delivery(_restore_delivery(spark, source, *FEEDS), warehouse, as_of)
    return MART.table(warehouse).read()


def rolling_backtest_from_csv(spark: SparkSession, source: str) -> DataFrame:
    """Build the rolling backtest's per-snapshot and pooled scorecards directly from CSV files."""
    tables, _ = read_delivery(spark, _restore_delivery(spark, source, *FEEDS))
    return build_combined_scorecard(rolling_backtest(tables))


def stream_csv_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream the lesson files with exactly-once semantics and return the per-file ingestion log."""
    landing_path = get_feed_path(_restore_delivery(spark, source, LESSONS), LESSONS)
    job = LessonCsvIngest(Warehouse.at(spark), landing_path)
    job.catch_up()
    return job.result()


def csv_type_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values and cast failures per feed and column."""
    return _audit_feeds(spark, source, type_profile)


def csv_delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's lines by load outcome, along with its missing and duplicate IDs."""
    return _audit_feeds(spark, source, delivery_audit)


def csv_header_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check that each delivered file's header matches the feed's column names and order."""

    def audit_headers(feed: Feed) -> DataFrame:
        lines_df = _read_csv_archive(spark, source, feed).selectExpr(
            "*", "line_no = 1 AS is_header"
        )
        return audit_feed_headers(lines_df, feed, first_by="line_id")

    return reduce(DataFrame.unionByName, map_concurrently(spark, audit_headers, FEEDS))


def _read_csv_archive(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    return read_raw(spark, source, f"{feed.name}_csv")


def _restore_delivery(spark: SparkSession, source: str, *feeds: Feed) -> str:
    delivery_path = new_scratch_path(spark, "delivery")

    def restore_feed(feed: Feed) -> None:
        restore_files(
            _read_csv_archive(spark, source, feed), get_feed_path(delivery_path, feed)
        )

    map_concurrently(spark, restore_feed, feeds)
    return delivery_path


def _load_archived_feed(
    spark: SparkSession, source: str, target: str | None, feed: Feed
) -> DataFrame:
    feed_path = get_feed_path(_restore_delivery(spark, source, feed), feed)
    return load_feed(Warehouse.at(spark, target), feed, feed_path)


def _audit_feeds(
    spark: SparkSession, source: str, audit: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    results = (
        audit(parse_archive(_read_csv_archive(spark, source, feed), feed), feed)
        for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, results)
