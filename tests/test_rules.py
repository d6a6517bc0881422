"""Test business rule edge cases with small inputs and explicit expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.rows import collect_by_key, frame, make_student, make_tables
from unspent.functions.amounts import (
    clamp_non_negative,
    decimal_divide,
    divide_and_round,
    least_or_null,
)
from unspent.operators.backtest import backtest_single_day
from unspent.operators.cycles import Cycles
from unspent.operators.mart import (
    build_revenue_mart,
    compute_estimated_breakage,
    build_rated_usage,
)
from unspent.operators.scorecards import build_day_scorecard
from unspent.operators.staging import stage_payments
from unspent.operators.usage import compute_cycle_usage
from unspent.reports.dashboard import MartFilter, revenue_by_segment


def test_staging_casts_strings_and_rejects_fractional_hours(spark):
    def stage_row(hours):
        raw = spark.sql(
            "SELECT '1' AS payment_id, '2' AS student_id, '2026-03-08 02:30:00.123' AS payment_ts,"
            f" '{hours}' AS hours, '22.5' AS price_per_hour_usd"
        )
        return stage_payments(raw).first()

    assert stage_row("8") == (
        date(2026, 3, 8),
        1,
        2,
        datetime(2026, 3, 8, 2, 30, 0, 123000),
        8,
        22.5,
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        stage_row("7.5")


def test_simultaneous_payments_assign_full_breakage_to_lower_id(spark):
    _, payments, lessons = make_tables(
        spark,
        payments=[(2, 1, "2026-01-01 10:00", 4, 10), (1, 1, "2026-01-01 10:00", 4, 10)],
        lessons=[(1, 1, "2026-01-01 10:00", 3)],
    )
    assert collect_by_key(
        compute_cycle_usage(payments, lessons), "payment_id", "breakage_usd"
    ) == {1: 40, 2: 10}


def test_cycle_days_applies_only_to_last_cycle_and_ignores_dst(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    payments = frame(
        spark,
        "raw_payments",
        [(1, 1, "2025-10-01", 4, 10), (2, 1, "2026-03-01 02:30", 4, 10)],
    )
    assert collect_by_key(
        Cycles.of(payments, cycle_days=7).frame, "payment_id", "cycle_end_ts"
    ) == {
        1: datetime(2026, 3, 1, 2, 30),
        2: datetime(2026, 3, 8, 2, 30),
    }


def test_pace_threshold_is_exclusive_and_null_utilization_uses_global_rate(spark):
    payments = [(1, 1, "2026-01-01", 4, 10)]
    payments += [
        (n, n, "2026-04-10", hours, 10) for n, hours in enumerate([4, 4, 0, None], 2)
    ]
    lessons = [
        (1, 1, "2026-01-02", 3),
        (2, 2, "2026-04-11", 3),
        (3, 3, "2026-04-11", 3.01),
    ]
    rated = build_rated_usage(
        make_tables(spark, [make_student(n) for n in range(1, 6)], payments, lessons)
    )
    columns = ("is_above_booking_pace", "estimation_method", "estimated_breakage_usd")
    assert collect_by_key(
        compute_estimated_breakage(rated), "payment_id", *columns
    ) == {
        2: (False, "global_rate", 10),
        3: (True, "remaining_hours", 9.9),
        4: (None, "global_rate", 0),
        5: (None, "global_rate", None),
    }


def test_open_cycles_have_null_revenue_without_closed_cycles(spark):
    mart = build_revenue_mart(
        make_tables(spark, [make_student(1)], [(1, 1, "2026-04-10", 4, 10)])
    )
    assert collect_by_key(mart, "payment_id", "type", "revenue") == {
        1: ("predicted", None)
    }


def test_null_segments_fall_back_and_zero_actuals_give_null_wape(spark):
    students = [
        make_student(1, country=None),
        make_student(2, persona=None),
        make_student(3),
    ]
    payments = [(n, n, "2026-01-01", 4, 10) for n in (1, 2, 3)]
    payments += [(10 + n, n, "2026-02-01", 4, 10) for n in (1, 2, 3)]
    lessons = [(n, n, "2026-02-20", 4) for n in (1, 2, 3)]
    predictions = backtest_single_day(
        make_tables(spark, students, payments, lessons), date(2026, 2, 15)
    )
    levels = collect_by_key(predictions, "payment_id", "hierarchy_level")
    assert levels == {11: "global", 12: "country", 13: "specific"}
    scores = collect_by_key(
        build_day_scorecard(predictions), "cohort_strategy", "wape", "strategy_rank"
    )
    assert set(scores.values()) == {(None, 1)}


def test_dashboard_filters_apply_before_computing_shares(spark):
    students = [make_student(1, "DE"), make_student(2, None), make_student(3, "FR")]
    payments = [(n, n, "2026-01-10", n, 10) for n in (1, 2, 3)] + [
        (4, 1, "2026-02-10", 9, 10)
    ]
    mart_filter = MartFilter(
        {"country_code": ["DE", None]}, date(2026, 1, 10), date(2026, 1, 10)
    )
    mart = build_revenue_mart(make_tables(spark, students, payments))
    breakdown = revenue_by_segment(mart.where(mart_filter.keeps()), ["country_code"])
    assert collect_by_key(breakdown, "segment", "revenue_share") == {
        "DE": 1 / 3,
        None: 2 / 3,
    }


@pytest.mark.parametrize(
    ("part", "whole", "wanted"),
    [
        ("2", 3, "0.666666667"),
        ("-2", 3, "-0.666666667"),
        ("1", -3, "-0.333333333"),
        ("0.000000001", 2, "0.000000001"),
        ("-0.000000001", 2, "-0.000000001"),
        ("0.000000001", 3, "0"),
        ("1000000000000000000", 3, "333333333333333333.333333333"),
        ("1", 2**63 - 1, "0"),
        ("1", 0, None),
    ],
)
def test_decimal_divide_rounds_half_away_from_zero(spark, part, whole, wanted):
    df = spark.sql(f"SELECT CAST('{part}' AS decimal(28,9)) AS part, {whole}L AS whole")
    assert df.select(decimal_divide("part", "whole")).first()[0] == (
        wanted and Decimal(wanted)
    )


@pytest.mark.parametrize(
    ("part", "whole", "wanted"),
    [
        ("0.014999999", "3", "0.00"),
        ("0.015", "3", "0.01"),
        ("-0.015", "3", "-0.01"),
        ("1", "0", None),
    ],
)
def test_divide_and_round_avoids_double_rounding(spark, part, whole, wanted):
    actual = spark.range(1).select(divide_and_round(part, whole, 2)).first()[0]
    assert actual == (wanted and Decimal(wanted))


def test_amount_functions_propagate_nulls(spark):
    df = spark.sql("SELECT CAST(NULL AS int) AS unknown")
    assert df.select(
        clamp_non_negative("unknown"), least_or_null("unknown", "1")
    ).first() == (None, None)
