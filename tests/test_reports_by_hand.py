"""Test reports against hand-calculated results on a small dataset.

All hours cost $10. Five cycles are closed, with unbooked shares of 0.5, 0, 0.75, 1 and 1, giving
$210 of actual breakage and an unbooked rate of 0.65. Two cycles are open.
"""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.rows import make_arrow_table, collect_by_key, frame, make_student
from unspent.operators.usage import compute_closed_usage
from unspent.queries import audits, catalog, insights
from unspent.reports.seasonality import compute_seasonal_rates
from unspent.session import map_concurrently

HEADER = "lesson_id,student_id,booking_ts,hours_booked"
# Synthetic CSV files with deliberate data quality issues.
FILES = {
    "a.csv": [
        f"﻿{HEADER}",
        "1,7,,1",
        "01,7,,1.0",
        "",
        HEADER,
        "2,7,,1",
        "2,8,,1",
        ",7,,",
        "3",
    ],
    "b.csv": ['student_id, "lesson_id" ,booking_ts,hours_booked'],
    "c.csv": [f"{HEADER},teacher"],
    "d.csv": ["lesson_id,Student_id,booking_ts"],
    "e.csv": [""],
}

RAW_ROWS = {
    "raw_students": [make_student(1), make_student(2), make_student(3, "FR")],
    "raw_payments": [
        (1, 1, "2026-01-01", 4, 10),
        (2, 1, "2026-01-29", 4, 10),
        (3, 1, "2026-02-26", 4, 10),
        (4, 1, "2026-03-26", 4, 10),
        (5, 2, "2026-01-01", 8, 10),
        (6, 2, "2026-01-29", 8, 10),
        (7, 3, "2026-04-10", 10, 10),
    ],
    "raw_lessons": [
        (1, 1, "2026-01-02", 1),
        (2, 1, "2026-01-28 12:00:00", 1, "2026-02-05"),
        (3, 1, "2026-02-01", 5),
        (4, 1, "2026-03-01", 1),
        (5, 1, "2026-04-01", 3),
    ],
    "payment_updates": [
        (1, 6, 2, "2026-01-29", 8, 10, True),
        (2, 2, 1, "2026-01-28", 4, 10, False),
    ],
    "students_csv": [],
    "payments_csv": [],
    "lessons_csv": [
        (100 * file_no + line_no, name, line_no, line)
        for file_no, (name, lines) in enumerate(FILES.items())
        for line_no, line in enumerate(lines, start=1)
    ],
}

# Query name -> (expected row count, all or a subset of the expected rows).
EXPECTED_REPORTS = {
    "closing_schedule": (
        2,
        [("2026-04-20", 1, 10, 10, 10), ("2026-05-04", 1, 100, 65, 75)],
    ),
    "estimate_evolution": (
        107,
        [
            ("2026-01-01", None, 0, 0, 2, 0, 0, 100),
            ("2026-01-29", 0.75, 2, 100, 2, 0, 90, 80),
            ("2026-04-17", 0.65, 5, 210, 2, 1, 75, 110),
        ],
    ),
    "estimate_true_up": (
        12,
        [
            ("2026-01-31", 0, 190, 0, 0, 0, 190),
            ("2026-02-28", 190, 25, 2, -10, 0, 205),
            ("2026-03-31", 205, 26, 1, 5, 0, 236),
        ],
    ),
    "prepaid_balance_rollforward": (
        4,
        [
            ("2026-01-01", 0, 240, 20, 100, 120),
            ("2026-02-01", 120, 40, 40, 80, 40),
            ("2026-03-01", 40, 40, 10, 30, 40),
            ("2026-04-01", 40, 100, 0, 0, 140),
        ],
    ),
    "cycle_length_sensitivity": (
        10,
        [
            (14, "actual", 3.5 / 6, 6, 220),
            (14, "predicted", 3.5 / 6, 1, 350 / 6),
            (28, "actual", 0.65, 5, 210),
            (28, "predicted", 0.65, 2, 75),
        ],
    ),
    "top_breakage_students": (2, [("DE", 1, 2, 2, 16, 160), ("DE", 2, 1, 3, 5, 50)]),
    "breakage_concentration": (2, [(1, 1, 160, 160, 160 / 210), (51, 1, 50, 50, 1)]),
    "join_cohort_breakage": (
        4,
        [
            ("2025-01-01", 1, 3, 3, 1, 2, 0.75, 100),
            ("2025-01-01", 2, 3, 2, 2 / 3, 2, 0.5, 80),
            ("2025-01-01", 4, 3, 1, 1 / 3, 0, None, None),
        ],
    ),
    "renewal_by_utilization": (
        4,
        [
            ("2026-01-01", "none", 2, 1, 0.5, 160),
            ("2026-01-01", "high", 1, 1, 1, 20),
            ("2026-01-01", "full", 1, 1, 1, 0),
            ("2026-02-01", "low", 1, 1, 1, 30),
        ],
    ),
    "unused_cycle_streaks": (1, [(2, 5, "2026-01-01", "2026-02-26", 2, 16, 160)]),
    "booking_pace_curve": (
        56,
        [
            ("small", 1, 3, 0, 0),
            ("small", 2, 3, 0.25 / 3, 0),
            ("small", 4, 3, 1.75 / 3, 1 / 3),
            ("small", 28, 3, 2 / 3, 1 / 3),
            ("medium", 28, 2, 0, 0),
        ],
    ),
    "last_day_bookings": (
        3,
        [
            ("2026-01-01", "hobbyist", 2, 1, 2, 1, 10),
            ("2026-02-01", "hobbyist", 2, 0, 5, 0, 0),
        ],
    ),
    "overbooked_cycles": (1, [(2, 1, 4, 5, 1, 10, "2026-02-01")]),
    "unbooked_rate_drift": (
        3,
        [
            ("DE", "2026-02-23", 2, 0.5, 0.5, 0.625, 0.625),
            ("DE", "2026-03-23", 1, 0.75, 0.75, 0.65, 0.65),
        ],
    ),
    "payment_update_restatement": (
        2,
        [(1, "changed", 20, 30, 10, False), (6, "removed", 80, None, -80, True)],
    ),
    "late_booking_restatement": (
        1,
        [(1, 1, "2026-01-29", 1, 1, "2026-02-05", 30, 20, -10)],
    ),
    "point_in_time_backtest": (
        9,
        [("2026-01-30", "global_only", 2, 105, 80, 22.5, 45 / 80)],
    ),
    "cohort_definition_search": (32, [("persona", 1, 5, 170, 170, 60 / 170)]),
    "pace_aware_estimate": (
        2,
        [
            (4, 1, 22, 1, 21 / 22, 21 / 22, 210 / 22),
            (7, 3, 7, 10, 21 / 22, 210 / 22, 2100 / 22),
        ],
    ),
    "bayes_student_estimate": (2, [(4, 1, 3, 0.51, 1, 10), (7, 3, 0, 0.65, 6.5, 65)]),
    "lifetime_breakage_by_state": (
        3,
        [
            ("hobbyist", "none", 2, 80, 0.5, 80 * (2 - 0.5**12)),
            ("hobbyist", "high", 1, 20, 1, 20),
            ("hobbyist", "full", 1, 0, 1, 0),
        ],
    ),
    "estimator_comparison": (
        3,
        [
            (name, 2, 80 * ratio, 80, 40 * (1 - ratio), 1 - ratio, ratio)
            for name, ratio in (
                ("production", 0.75),
                ("pace_aware", 10 / 11),
                ("student_prior", 5 / 6),
            )
        ],
    ),
    "csv_type_profile": (
        15,
        [
            ("lessons", "lesson_id", 6, 1, 1, 4, 2),
            ("lessons", "booking_ts", 6, 5, 1, 0, 0),
        ],
    ),
    "csv_delivery_audit": (
        3,
        [("lessons", 5, 6, 2, 5, 1, 2, 1), ("students", 0, 0, 0, 0, 0, 0, 0)],
    ),
    "csv_header_audit": (
        5,
        [
            ("lessons", "a.csv", "ok", None, 7, 1),
            ("lessons", "b.csv", "reordered", None, 0, 0),
            ("lessons", "c.csv", "extra_columns", None, 0, 0),
            ("lessons", "d.csv", "missing_columns", "student_id,hours_booked", 0, 0),
            ("lessons", "e.csv", "no_header", HEADER, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("books")
    for name, rows in RAW_ROWS.items():
        pq.write_table(make_arrow_table(name, rows), source_dir / f"{name}.parquet")
    results = map_concurrently(
        spark,
        lambda name: catalog()[name](spark, source_dir).collect(),
        EXPECTED_REPORTS,
    )
    return dict(zip(EXPECTED_REPORTS, results))


def plain(value):
    if isinstance(value, date | datetime):
        return str(value).removesuffix(" 00:00:00")
    return float(value) if isinstance(value, Decimal) else value


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_hand_calculated_values(reports, name):
    expected_count, expected_rows = EXPECTED_REPORTS[name]
    actual_rows = [tuple(map(plain, row)) for row in reports[name]]
    assert len(actual_rows) == expected_count
    for row in expected_rows:
        assert pytest.approx(row) in actual_rows


def test_triple_charge_refunds_apply_to_duplicate_payments_first(
    spark, odd_source, warehouse
):
    charges = audits.double_charges(spark, odd_source).where("student_id = 8")
    assert collect_by_key(
        charges, "payment_id", "repeat_payment_id", "charged_usd", "breakage_usd"
    ) == {
        30: (31, 40, 40),
        31: (32, 40, 40),
    }
    net_breakage = insights.breakage_net_of_refunds(spark, odd_source, warehouse.root)
    amounts = collect_by_key(
        net_breakage,
        "payment_id",
        "refunded_usd",
        "net_breakage_usd",
        "other_refund_usd",
    )
    assert {key: amounts[key] for key in (30, 31, 32, 1, 2, 8, 12)} == {
        30: (40, 0, 0),
        31: (25, 15, 0),
        32: (0, 40, 0),
        1: (0, 80, 0),
        2: (999, 0, Decimal("908.80")),
        8: (3, -42, 3),
        12: (3, None, None),
    }
    quarantined = (
        warehouse.table("quarantine", "refunds").read().where("refund_id < 100")
    )
    assert collect_by_key(quarantined, "refund_id", "reason") == {
        8: "missing payment",
        9: "missing time",
        10: "missing amount",
        11: "payment without a cycle",
        12: "unknown payment",
    }


def test_purely_seasonal_series_has_constant_adjusted_rate(spark):
    starts = [(n, n, date(2022 + n // 12, n % 12 + 1, 1)) for n in range(36)]
    payments = frame(spark, "raw_payments", [(*start, 10, 1) for start in starts])
    lessons = [(*start, 2 if start[2].month == 12 else 6) for start in starts]
    usage = compute_closed_usage(payments, frame(spark, "raw_lessons", lessons))
    months = compute_seasonal_rates(usage).orderBy("month_start").collect()
    mean_rate = (11 * 0.4 + 0.8) / 12
    expected_trend = [None] * 6 + [mean_rate] * 24 + [None] * 6
    assert [row.trend_rate for row in months] == pytest.approx(expected_trend)
    assert [row.adjusted_rate for row in months] == pytest.approx([mean_rate] * 36)
    assert months[11].seasonal_index == pytest.approx(0.8 / mean_rate)
