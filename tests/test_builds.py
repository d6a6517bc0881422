"""Test the layered build, its data quality checks, and publishing from CSV files."""

from datetime import date

import pytest

from tests.comparison import assert_tables_equal
from tests.plans import watching_plans
from tests.rows import collect_by_key, make_student, make_tables
from unspent.operators.mart import build_revenue_mart
from unspent.plans.build import build, register
from unspent.plans.delivery import (
    load_feed,
    publish_delivery,
    build_and_publish_if_valid,
    read_delivery,
)
from unspent.plans.models import INT_BREAKAGE_ESTIMATED, MART, MODELS
from unspent.plans.quality import run_checks
from unspent.sources.csv_feeds import LESSONS

AS_OF = date(2026, 4, 17)
PAYMENTS = [(1, 1, "2026-03-01", 4, 10), (2, 1, "2026-03-29", 4, 10)]

# A synthetic CSV delivery with one example of each data quality issue.
FILES = {
    "students/a.csv": [
        "1,2026-01-01 00:00:00,DE,Email,hobbyist,english",
        "2,2026-01-01 00:00:00,DE,Email,hobbyist,english",
    ],
    "students/b.csv": [
        "01,2026-01-01 00:00:00,DE,Email,hobbyist,english",
        "2,2026-01-01 00:00:00,de,Email,hobbyist,english",
    ],
    "payments/a.csv": [
        "1,1,2026-03-01 00:00:00,4,10",
        "2,2,2026-03-01 00:00:00,4,10",
        "3,1,,4,10",
        ",1,2026-03-05 00:00:00,4,10",
        "5,1,2026-03-06 00:00:00,4,$10",
    ],
    "lessons/a.csv": ["1,1,2026-03-02 00:00:00,1", "1,1,2026-03-02 00:00:00,1.0"],
}


@pytest.fixture
def clean(spark):
    return make_tables(spark, [make_student(1)], PAYMENTS, [(1, 1, "2026-03-02", 1)])


@pytest.fixture
def delivery(tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(["header", *lines]))
    return str(tmp_path / "delivery")


def test_interrupted_build_can_resume_table_by_table(
    spark, warehouse, clean, stopped_before
):
    with stopped_before(INT_BREAKAGE_ESTIMATED.name):
        build(clean, warehouse, AS_OF)
    assert not MART.table(warehouse).exists()
    build(None, warehouse, AS_OF, models=[INT_BREAKAGE_ESTIMATED])
    build(None, warehouse, AS_OF, models=[MART])
    assert {model.table(warehouse).latest().number for model in MODELS.values()} == {1}

    view = register(warehouse, MART, "test_")
    assert_tables_equal(spark.table(view), build_revenue_mart(clean, AS_OF))
    assert spark.catalog.getTable(view).description == MART.description
    assert all(column.description for column in spark.catalog.listColumns(view))
    parquet_df = spark.read.parquet(*MART.table(warehouse).read().inputFiles())
    assert all(field.metadata["comment"] for field in parquet_df.schema)


def test_mart_is_not_published_when_quality_checks_fail(spark, warehouse, clean):
    assert build_and_publish_if_valid(clean, warehouse, AS_OF).passed
    invalid_tables = make_tables(
        spark,
        [make_student(1), make_student(1), make_student(None)],
        [*PAYMENTS, (1, 7, "2026-01-01", 4, 10), (None, None, "2026-01-01", 4, 10)],
        [
            (1, 1, "2026-03-02", 1),
            (1, None, "2026-03-02", 1),
            (None, 1, "2026-03-02", 1),
        ],
    )
    report = build_and_publish_if_valid(invalid_tables, warehouse, AS_OF)
    assert not report.passed and len(report.failed) == 11
    assert {row.column_name for row in report.rows.where("passed").collect()} == {
        "type"
    }
    published_df = MART.table(warehouse).read()
    assert collect_by_key(published_df, "payment_id", "revenue") == {1: 30, 2: 30}

    mislabelled_df = published_df.selectExpr(
        "payment_id", "IF(payment_id = 1, 'Actual', NULL) AS type"
    )
    assert run_checks(warehouse, MART, mislabelled_df).failed == [
        "mart_breakage_revenue.type accepted_values (1)",
        "mart_breakage_revenue.type not_null (1)",
    ]


def test_quality_checks_do_not_use_broadcast_joins(warehouse, clean):
    build(clean, warehouse, AS_OF)
    plans = []
    with watching_plans(plans.append):
        assert run_checks(warehouse).passed
    assert any("LeftAnti" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_publish_delivery_quarantines_invalid_rows_with_reasons(warehouse, delivery):
    assert publish_delivery(delivery, warehouse, AS_OF).passed
    assert collect_by_key(MART.table(warehouse).read(), "payment_id", "revenue") == {
        1: 30
    }
    quarantined_payments_df = warehouse.table("quarantine", "payments_rows").read()
    assert collect_by_key(quarantined_payments_df, "payment_id", "reason") == {
        2: "unknown student",
        3: "missing time",
        None: "missing id",
    }
    quarantined_students_df = warehouse.table("quarantine", "students_rows").read()
    assert set(
        collect_by_key(quarantined_students_df, "country_code", "reason").items()
    ) == {
        ("DE", "conflicting id"),
        ("de", "conflicting id"),
    }
    assert warehouse.table("audit", "check_results").read().count() == 13


def test_read_delivery_reports_dropped_row_counts(spark, delivery):
    _, counts_df = read_delivery(spark, delivery)
    assert collect_by_key(
        counts_df, "feed", "rows_read", "rows_left_out", "rows_kept"
    ) == {
        "students": (4, 3, 1),
        "payments": (4, 1, 3),
        "lessons": (2, 1, 1),
    }


def test_skips_only_first_line_of_file_split_across_partitions(
    warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    header = "lesson_id,student_id,booking_ts,hours_booked"
    # Synthetic malformed lines, mapped to their expected quarantine reasons.
    malformed_lines = {
        header: "invalid lesson_id",
        " ": "wrong number of fields",
        '1,1,"2026-03-02 00:00:00,1': "stray or unclosed quote",
        "1,1,2026-02-30 00:00:00,1": "invalid booking_ts",
    }
    valid_lines = [f"{n},1,2026-03-02 00:00:00,1.5" for n in range(200)]
    path = tmp_path / "march + april.csv"
    path.write_bytes(
        "\r\n".join(
            [f"﻿{header}", *valid_lines[:99], "", *malformed_lines, *valid_lines[99:]]
        ).encode()
    )
    for _ in range(2):
        loaded_df = load_feed(warehouse, LESSONS, str(path))
    assert collect_by_key(loaded_df, "lesson_id", "hours_booked") == dict.fromkeys(
        range(200), 1.5
    )
    quarantine_df = warehouse.table("quarantine", "lessons_lines").read()
    assert collect_by_key(quarantine_df, "line_text", "reason", "file_name") == {
        line: (reason, path.name) for line, reason in malformed_lines.items()
    }
