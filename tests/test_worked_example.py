"""Test the mart and backtests against exact, hand-calculated results for twelve payments."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat_ws

from tests.rows import collect_by_key, make_student, make_tables
from unspent.operators.backtest import backtest_single_day, rolling_backtest
from unspent.operators.mart import (
    compute_actual_breakage,
    compute_estimated_breakage,
    build_mart_from_usage,
    build_rated_usage,
)
from unspent.operators.rates import global_rate
from unspent.operators.scorecards import (
    build_combined_scorecard,
    build_day_scorecard,
    build_pooled_scorecard,
)
from unspent.reports.source_audits import find_payments_missing_from_mart

STUDENTS = [
    make_student(1, "ES", "Search Ads", "newcomer"),
    make_student(2, "ES", "Email", "test_taker"),
    make_student(3, "US", "Referral", "newcomer"),
    make_student(4, "JP", "Organic", "hobbyist"),
]
PAYMENTS = [
    (101, 1, "2026-01-01 10:00", 10, 20),
    (102, 1, "2026-01-29 10:00", 10, 20),
    (103, 1, "2026-02-26 10:00", 4, 20),
    (104, 1, "2026-03-26 10:00", 10, 20),
    (201, 2, "2026-02-01 09:00", 8, 15),
    (202, 2, "2026-03-20 09:00", 8, 15),
    (301, 3, "2026-01-18 12:00", 5, 30),
    (302, 3, "2026-02-15 12:00", 0, 30),
    (303, 3, "2026-04-01 12:00", 10, 30),
    (401, 4, "2026-02-10 08:00", 4, 25),
    (901, 9, "2026-03-05 00:00", 2, 10),
    (902, 9, "2026-04-02 00:00", 2, 10),
]
LESSONS = [
    (1, 1, "2025-12-31 10:00", 1),
    (2, 1, "2026-01-01 10:00", 8),
    (3, 1, "2026-01-29 10:00", 7),
    (4, 1, "2026-02-20 10:00", 2),
    (5, 1, "2026-03-01 10:00", 5),
    (6, 1, "2026-04-17 23:00", 9),
    (7, 2, "2026-02-15 18:00", 2),
    (8, 2, "2026-03-10 09:00", 2),
    (9, 3, "2026-01-20 12:00", 2),
    (10, 3, "2026-04-10 12:00", 1.5),
    (11, 3, "2026-04-18 00:00", 6),
    (12, 4, "2026-03-01 08:00", 1),
    (13, 4, "2026-03-10 08:00", 2),
    (14, 9, "2026-03-06 00:00", 1.5),
]
METRIC_COLUMNS = (
    "payment_count",
    "total_estimated_usd",
    "total_actual_usd",
    "mean_error_usd",
    "mae_usd",
    "wape",
)


@pytest.fixture(scope="module")
def example(spark):
    return make_tables(spark, STUDENTS, PAYMENTS, LESSONS)


@pytest.fixture(scope="module")
def rated(example):
    return build_rated_usage(example, date(2026, 4, 17))


def test_global_rate_averages_unbooked_shares_and_includes_unknown_students(rated):
    rate = global_rate(rated).first()
    assert (rate.training_cycles, rate.avg_pct_unbooked) == (8, Decimal("0.425"))
    assert rate.hours_weighted_rate == pytest.approx(21.5 / 51)


def test_mart_reports_actual_and_predicted_revenue(rated):
    assert collect_by_key(
        build_mart_from_usage(rated), "payment_id", "type", "revenue"
    ) == {
        101: ("actual", 40),
        102: ("actual", 20),
        103: ("actual", 0),
        104: ("predicted", 20),
        201: ("actual", 60),
        202: ("actual", 120),
        301: ("actual", 90),
        302: ("actual", 0),
        303: ("predicted", 127.5),
        401: ("actual", 75),
        901: ("actual", 5),
    }


def test_estimated_breakage_uses_both_methods(rated):
    columns = ("estimation_method", "days_into_cycle", "days_remaining")
    assert collect_by_key(
        compute_estimated_breakage(rated), "payment_id", *columns
    ) == {
        104: ("remaining_hours", 22, 6),
        303: ("global_rate", 16, 12),
    }


def test_unknown_student_closed_cycle_is_included_and_open_cycle_is_excluded(
    example, rated
):
    assert (
        collect_by_key(compute_actual_breakage(rated), "payment_id", "country_code")[
            901
        ]
        is None
    )
    missing_payments = find_payments_missing_from_mart(
        example.payments, build_mart_from_usage(rated)
    )
    assert collect_by_key(missing_payments, "payment_id", "reason") == {
        902: "unknown_student"
    }


@pytest.mark.parametrize(
    ("day", "started_only", "wanted"),
    [
        (
            date(2026, 2, 15),
            False,
            {
                "hierarchy": "6 144 275 -21.83 33.83 0.7382 2",
                "generic_only": "6 144 275 -21.83 33.83 0.7382 2",
                "global_only": "6 228 275 -7.83 31.83 0.6945 1",
            },
        ),
        (
            date(2026, 3, 20),
            False,
            {
                "hierarchy": "3 60 120 -20 20 0.5 1",
                "generic_only": "3 32 120 -29.33 29.33 0.7333 3",
                "global_only": "3 51.6 120 -22.8 22.8 0.57 2",
            },
        ),
        (
            date(2026, 2, 15),
            True,
            {
                "hierarchy": "4 104 155 -12.75 22.75 0.5871 2",
                "generic_only": "4 104 155 -12.75 22.75 0.5871 2",
                "global_only": "4 148 155 -1.75 21.75 0.5613 1",
            },
        ),
    ],
)
def test_single_day_backtest(example, day, started_only, wanted):
    scorecard = build_day_scorecard(
        backtest_single_day(example, day, started_only=started_only)
    )
    assert collect_by_key(
        scorecard, "cohort_strategy", *METRIC_COLUMNS, "strategy_rank"
    ) == {
        strategy: tuple(map(Decimal, metrics.split()))
        for strategy, metrics in wanted.items()
    }


def test_rolling_backtest_pools_only_snapshots_with_training_data(example):
    predictions = rolling_backtest(
        example, [date(2026, month, 15) for month in (3, 1, 2)]
    )
    key = concat_ws(" ", "as_of_date", "cohort_strategy")
    actual = collect_by_key(
        build_combined_scorecard(predictions).withColumn("key", key),
        "key",
        *METRIC_COLUMNS
    )
    expected = {
        "2026-02-15 hierarchy": (5, 130, 245, -23, 37.4, 187 / 245),
        "2026-02-15 generic_only": (5, 130, 245, -23, 37.4, 187 / 245),
        "2026-02-15 global_only": (5, 130, 245, -23, 37.4, 187 / 245),
        "2026-03-15 hierarchy": (2, 18, 60, -21, 21, 0.7),
        "2026-03-15 generic_only": (2, 18, 60, -21, 21, 0.7),
        "2026-03-15 global_only": (2, 49.5, 60, -5.25, 5.25, 0.175),
        "hierarchy": (7, 148, 305, -157 / 7, 229 / 7, 229 / 305),
        "generic_only": (7, 148, 305, -157 / 7, 229 / 7, 229 / 305),
        "global_only": (7, 179.5, 305, -125.5 / 7, 197.5 / 7, 197.5 / 305),
    }
    assert actual == {
        name: pytest.approx(metrics) for name, metrics in expected.items()
    }
    assert build_pooled_scorecard(predictions).first().cohort_strategy == "global_only"


def test_rolling_backtest_filters_to_selected_strategies_and_started_cycles(example):
    predictions = rolling_backtest(
        example, [date(2026, 2, 15)], strategies=["global_only"], started_only=True
    )
    strategies = collect_by_key(predictions, "payment_id", "cohort_strategy")
    assert strategies == dict.fromkeys([102, 201, 301, 401], "global_only")


def test_unknown_strategy_is_rejected(example):
    with pytest.raises(ValueError, match="by_star_sign"):
        rolling_backtest(example, strategies=["hierarchy", "by_star_sign"])
