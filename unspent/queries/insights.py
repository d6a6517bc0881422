"""Reporting queries for the dashboard, finance and product teams.

When a built `warehouse` is provided, dashboard queries read only its published mart. Otherwise they
compute the mart from the source for the `as_of` date. `filters` apply in both cases.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.operators.mart import (
    build_revenue_mart,
    compute_estimated_breakage,
    build_rated_usage,
)
from unspent.operators.usage import compute_closed_usage
from unspent.plans.models import MART
from unspent.plans.refunds import publish_net_breakage
from unspent.plans.sampling import sample_students
from unspent.queries.core import breakage_revenue_mart
from unspent.reports import (
    booking_habits,
    customers,
    dashboard,
    finance,
    restatements,
    sketches,
)
from unspent.reports.dashboard import MartFilter
from unspent.reports.seasonality import compute_seasonal_rates
from unspent.session import map_concurrently
from unspent.settings import AS_OF, MONTH_END_CLOSES
from unspent.sources.raw import Tables, read_payments_and_lessons, read_raw
from unspent.sources.scratch import self_contained_step
from unspent.sources.warehouse import Warehouse

# Plan lengths, in days, compared by the sensitivity report.
PLAN_LENGTHS = (14, 21, 28, 30, 35)

# Filter presets for the saved dashboard pages.
SAVED_PAGES = {
    "all": MartFilter(),
    "quarter": MartFilter(None, date(2026, 1, 1), date(2026, 3, 31)),
    "markets": MartFilter({"country_code": ["US", "GB", "DE"]}, date(2026, 3, 1)),
    "campaign": MartFilter(
        {
            "acquisition_channel": ["Search Ads"],
            "persona": ["hobbyist", None],
            "subject_learned": ["english"],
        },
        date(2025, 11, 28),
        date(2025, 12, 25),
    ),
}


def dashboard_from_published_mart(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    warehouse: str | None = None,
    requests: Mapping[str, MartFilter] = SAVED_PAGES,
) -> DataFrame:
    """Build filtered dashboard pages from the `warehouse` mart, or from a newly published one."""
    if warehouse:
        return dashboard.build_dashboard_pages(
            MART.table(Warehouse(spark, warehouse)).read(), requests
        )
    return dashboard.build_dashboard_pages(
        breakage_revenue_mart(spark, source, as_of=as_of), requests
    )


def revenue_by_period(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    warehouse: str | None = None,
    filters: MartFilter = MartFilter(),
) -> DataFrame:
    """Aggregate actual and predicted breakage revenue by day, month, quarter and year."""
    return dashboard.revenue_by_period(
        _get_filtered_mart(spark, source, as_of, warehouse, filters)
    )


def revenue_by_segment(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    warehouse: str | None = None,
    filters: MartFilter = MartFilter(),
) -> DataFrame:
    """Aggregate actual and predicted breakage revenue by country, channel, persona and subject."""
    return dashboard.revenue_by_segment(
        _get_filtered_mart(spark, source, as_of, warehouse, filters)
    )


@self_contained_step()
def revenue_dashboard_cube(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    warehouse: str | None = None,
    filters: MartFilter = MartFilter(),
) -> DataFrame:
    """Write a cube of monthly breakage revenue for every combination of dashboard filters."""
    table = Warehouse.at(spark, target).table(
        "mart",
        "revenue_dashboard_cube",
        description="Monthly revenue per combination of filters.",
    )
    table.replace(
        dashboard.build_revenue_cube(
            _get_filtered_mart(spark, source, as_of, warehouse, filters)
        )
    )
    return table.read()


def breakage_net_of_refunds(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish each closed cycle's breakage net of refunds on its payment."""
    payments, lessons = read_payments_and_lessons(spark, source)
    refunds = read_raw(spark, source, "refunds")
    return publish_net_breakage(
        payments, lessons, refunds, Warehouse.at(spark, target), as_of
    )


def unbooked_rate_seasonality(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose monthly unbooked rates from archive and raw tables into trend and seasonality."""

    def load_closed_usage(dataset: str) -> DataFrame:
        return compute_closed_usage(
            *read_payments_and_lessons(spark, source, dataset), as_of
        )

    archive, current = map_concurrently(spark, load_closed_usage, ("archive", "raw"))
    return compute_seasonal_rates(archive.unionByName(current))


def closing_schedule(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return predicted breakage and its upper bound by the week in which it becomes actual."""
    rated_usage = build_rated_usage(Tables.read(spark, source), as_of)
    return finance.closing_schedule(compute_estimated_breakage(rated_usage))


def estimate_evolution(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute a daily time series of the unbooked rate and actual and predicted breakage."""
    return finance.estimate_evolution(Tables.read(spark, source), as_of)


def estimate_true_up(spark: SparkSession, source: str) -> DataFrame:
    """Split month-end changes in reported breakage into new payments, true-ups and re-estimates."""
    return finance.estimate_true_up(Tables.read(spark, source), MONTH_END_CLOSES)


def prepaid_balance_rollforward(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the monthly prepaid rollforward: purchases, booked value, breakage and open balance."""
    return finance.build_prepaid_rollforward(
        *read_payments_and_lessons(spark, source), as_of
    )


def cycle_length_sensitivity(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute actual and predicted breakage for alternative plan lengths."""
    return finance.cycle_length_sensitivity(
        Tables.read(spark, source), PLAN_LENGTHS, as_of
    )


def payment_update_restatement(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Find closed cycles whose breakage changes after applying payment corrections and voids."""
    updates = read_raw(spark, source, "payment_updates")
    return restatements.find_payment_update_restatements(
        *read_payments_and_lessons(spark, source), updates, as_of
    )


def late_booking_restatement(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Find closed cycles whose breakage changed due to lessons loaded after the close date."""
    return restatements.find_late_booking_restatements(
        *read_payments_and_lessons(spark, source), as_of
    )


def top_breakage_students(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten students by breakage in each country."""
    return customers.get_top_students(Tables.read(spark, source), as_of=as_of)


def breakage_concentration(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative share of actual breakage by student percentile."""
    return customers.compute_breakage_concentration(
        *read_payments_and_lessons(spark, source), as_of=as_of
    )


def join_cohort_breakage(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize retention and breakage by sign-up month and cycle number."""
    return customers.summarize_signup_cohorts(Tables.read(spark, source), as_of)


def renewal_by_utilization(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the renewal rate by plan utilization."""
    return customers.renewal_by_utilization(
        *read_payments_and_lessons(spark, source), as_of
    )


def unused_cycle_streaks(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Find students with consecutive paid cycles that had no booked hours."""
    return customers.find_unused_streaks(
        *read_payments_and_lessons(spark, source), as_of
    )


def booking_pace_curve(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute average cumulative utilization by plan size and cycle day."""
    return booking_habits.compute_pace_curve(
        *read_payments_and_lessons(spark, source), as_of
    )


def last_day_bookings(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize bookings in the last 24 hours of a cycle and the breakage they avoid."""
    return booking_habits.last_day_bookings(Tables.read(spark, source), as_of)


def overbooked_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Find overbooked cycles and when booked hours first exceeded purchased hours."""
    return booking_habits.overbooked_cycles(*read_payments_and_lessons(spark, source))


def unbooked_rate_drift(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare trailing and cumulative unbooked rates by country and week."""
    return booking_habits.compute_rate_drift(Tables.read(spark, source), as_of)


def approx_active_students(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct students with bookings per day and over a trailing one-cycle window."""
    return sketches.estimate_active_students(read_raw(spark, source, "raw_lessons"))


def approx_breakage_quantiles(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate median and tail quantiles of actual breakage per payment, by month and overall."""
    return sketches.estimate_breakage_quantiles(
        *read_payments_and_lessons(spark, source), as_of
    )


def approx_heavy_bookers(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: pooled accounts with a disproportionate share of all bookings."""
    return sketches.find_heavy_hitter_students(read_raw(spark, source, "raw_lessons"))


def sampled_unbooked_rate(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write a deterministic 10% sample of students and estimate the unbooked rate from it."""
    warehouse = Warehouse.at(spark, target)
    return sample_students(
        *read_payments_and_lessons(spark, source), warehouse, as_of=as_of
    )


def _get_filtered_mart(
    spark: SparkSession,
    source: str,
    as_of: date,
    warehouse: str | None,
    filters: MartFilter,
) -> DataFrame:
    if warehouse:
        return MART.table(Warehouse(spark, warehouse)).read().where(filters.keeps())
    return build_revenue_mart(Tables.read(spark, source), as_of).where(filters.keeps())
