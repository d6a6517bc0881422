"""Batch jobs that ingest CSV deliveries.

A delivery is either a directory with `students`, `payments` and `lessons` subdirectories, or a
mapping from each of those three feed names to a file, directory or glob.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from unspent.operators.checks import find_duplicate_values
from unspent.operators.joins import join_salted
from unspent.plans.build import build, write_draft_mart
from unspent.plans.models import (
    INT_BREAKAGE_ACTUAL,
    INT_BREAKAGE_ESTIMATED,
    MART,
    STAGING_MODELS,
)
from unspent.plans.quality import QualityReport, run_checks
from unspent.reports.delivery_audits import audit_feed_headers
from unspent.session import map_concurrently
from unspent.settings import CYCLE_DAYS
from unspent.sources.csv_feeds import (
    FEEDS,
    LESSONS,
    PAYMENTS,
    STUDENTS,
    Feed,
    accepted_rows,
    parse_data_lines,
    flag_header_lines,
    rejected_lines,
    scan_lines,
)
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize, self_contained_step
from unspent.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Delivery = str | Mapping[str, str]

# Decimal amounts have 19 integer digits, so payment values must stay well below that limit.
MAX_PAYMENT_USD = 1e18


def get_feed_path(delivery: Delivery, feed: Feed) -> str:
    """Return the path to a feed's files within a delivery."""
    return (
        f"{delivery}/{feed.name}" if isinstance(delivery, str) else delivery[feed.name]
    )


def audit_headers(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Return the `audit_feed_headers` results for every file in a delivery."""

    def audit_feed(feed: Feed) -> DataFrame:
        raw_lines = scan_lines(spark.read, get_feed_path(delivery, feed))
        return audit_feed_headers(flag_header_lines(raw_lines), feed)

    return reduce(DataFrame.unionByName, map_concurrently(spark, audit_feed, FEEDS))


@self_contained_step()
def load_feed(warehouse: Warehouse, feed: Feed, path: str) -> DataFrame:
    """Load a feed's files into `raw/raw_<feed>` and return that table.

    Malformed lines are written to `quarantine/<feed>_lines`. Both tables are overwritten, so the
    load is idempotent.
    """
    parsed_lines = parse_data_lines(scan_lines(warehouse.spark.read, path), feed)
    warehouse.table("quarantine", f"{feed.name}_lines").replace(
        rejected_lines(parsed_lines)
    )
    table = warehouse.table("raw", f"raw_{feed.name}")
    table.replace(accepted_rows(parsed_lines, feed))
    return table.read()


def validate_rows(
    df: DataFrame, feed: Feed, students: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows, adding a `copies` count and a rejection `reason` (null if valid).

    An id must be non-null and unique after deduplication; all conflicting versions are rejected.
    If `students` is given, payments and lessons also need a timestamp and a matching student, and
    payment values must fit the decimal amount type.
    """
    key = feed.id_column
    deduplicated = materialize(
        df.groupBy(*feed.columns).agg(count("*").alias("copies"))
    )
    joined = join_salted(
        deduplicated, materialize(find_duplicate_values(deduplicated, key)), key, "left"
    )
    reason = when(col(key).isNull(), "missing id").when(
        col("row_count").isNotNull(), "conflicting id"
    )
    if students is not None:
        known_students = students.select("student_id", lit(True).alias("is_known"))
        joined = join_salted(
            joined, known_students, "student_id", "left", like=deduplicated
        )
        reason = reason.when(col(feed.time_column).isNull(), "missing time").when(
            col("is_known").isNull(), "unknown student"
        )
        if feed is PAYMENTS:
            abs_payment_usd = expr("abs(double(hours) * price_per_hour_usd)")
            reason = reason.when(
                abs_payment_usd > MAX_PAYMENT_USD, "value out of range"
            )
    return joined.select(*feed.columns, "copies", reason.alias("reason"))


@self_contained_step()
def publish_delivery(
    delivery: Delivery, warehouse: Warehouse, as_of: date, cycle_days: int = CYCLE_DAYS
) -> QualityReport:
    """Load a delivery, quarantine invalid rows, and publish the mart if all checks pass."""

    def load_raw_feed(feed: Feed) -> tuple[str, DataFrame]:
        return feed.name, load_feed(warehouse, feed, get_feed_path(delivery, feed))

    def validate_and_quarantine(
        feed: Feed, students: DataFrame | None = None
    ) -> DataFrame:
        validated = materialize(validate_rows(raw_by_feed[feed.name], feed, students))
        quarantine_table = warehouse.table("quarantine", f"{feed.name}_rows")
        quarantine_table.replace(validated.where("reason IS NOT NULL"))
        return accepted_rows(validated, feed)

    raw_by_feed = dict(map_concurrently(warehouse.spark, load_raw_feed, FEEDS))
    students = validate_and_quarantine(STUDENTS)
    events = map_concurrently(
        warehouse.spark,
        partial(validate_and_quarantine, students=students),
        (PAYMENTS, LESSONS),
    )
    return build_and_publish_if_valid(
        Tables(students, *events), warehouse, as_of, cycle_days
    )


def build_and_publish_if_valid(
    raw: Tables, warehouse: Warehouse, as_of: date, cycle_days: int = CYCLE_DAYS
) -> QualityReport:
    """Build all layers and publish the mart only if every check passes (write-audit-publish)."""
    build(
        raw,
        warehouse,
        as_of,
        cycle_days,
        (*STAGING_MODELS, INT_BREAKAGE_ACTUAL, INT_BREAKAGE_ESTIMATED),
    )
    mart_table = MART.table(warehouse)
    draft_version = write_draft_mart(warehouse)
    report = run_checks(warehouse, candidate_mart=mart_table.read(draft_version))
    if report.passed:
        mart_table.publish(draft_version)
    return report


def read_delivery(spark: SparkSession, delivery: Delivery) -> tuple[Tables, DataFrame]:
    """Return a delivery's deduplicated rows with valid ids, plus row counts per feed.

    Intended for analysis: nothing is written to the warehouse. The counts are also logged.
    """

    def read_and_validate(feed: Feed) -> DataFrame:
        parsed_lines = parse_data_lines(
            scan_lines(spark.read, get_feed_path(delivery, feed)), feed
        )
        return materialize(validate_rows(accepted_rows(parsed_lines, feed), feed))

    def count_rows(validated: DataFrame, feed: Feed) -> DataFrame:
        return validated.selectExpr(
            f"'{feed.name}' AS feed",
            "coalesce(sum(copies), 0) AS rows_read",
            "coalesce(sum(copies), 0) - count_if(reason IS NULL) AS rows_left_out",
            "count_if(reason IS NULL) AS rows_kept",
        )

    validated_dfs = map_concurrently(spark, read_and_validate, FEEDS)
    counts = reduce(DataFrame.unionByName, map(count_rows, validated_dfs, FEEDS))
    for row in counts.collect():
        logger.info("%s: %d rows read, %d left out, %d kept", *row)
    return Tables(*map(accepted_rows, validated_dfs, FEEDS)), counts
