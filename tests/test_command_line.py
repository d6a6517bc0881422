"""Test that CLI subcommands pass their arguments to the right jobs."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.comparison import assert_tables_equal
from tests.rows import collect_by_key, make_student, make_tables
from unspent import cli
from unspent.plans.models import MART, STG_STUDENTS
from unspent.queries import catalog


@pytest.fixture(autouse=True)
def restore_time_zone(configure):
    """Restore the shared session's time zone after each test, since the CLI sets it to UTC."""
    configure({"spark.sql.session.timeZone": "UTC"})


def test_builds_from_catalog_and_exits_nonzero_on_failed_checks(
    spark, warehouse, odd_tables
):
    for name, df in odd_tables._asdict().items():
        df.createOrReplaceGlobalTempView(f"raw_{name}")
    source = ["--source", "catalog:global_temp"]
    target = ["--target", warehouse.root]
    assert cli.main(["build", *source, *target, "--as-of", "2026-03-01"]) == 0
    assert MART.table(warehouse).read().first().as_of_date == date(2026, 3, 1)
    assert cli.main(["check", *target, "--only", STG_STUDENTS.name]) == 0
    assert cli.main(["check", *target, "--only", "stg_lessons"]) == 1


def test_registered_views_and_dashboard_reflect_each_job(spark, warehouse, tmp_path):
    students = [make_student(1), make_student(2, country=None)]
    payments = [(1, 1, "2026-01-01", 4, 10), (2, 2, "2026-01-20", 4, 10)]
    lessons = [(1, 1, "2026-01-02", 1)]
    source = "catalog:global_temp"

    def run_cli(command):
        for name, df in (
            make_tables(spark, students, payments, lessons)._asdict().items()
        ):
            df.createOrReplaceGlobalTempView(f"raw_{name}")
        assert (
            cli.main([*command.split(), "--source", source, "--target", warehouse.root])
            == 0
        )
        mart = spark.table("mart.mart_breakage_revenue")
        return str(mart.first().as_of_date), collect_by_key(
            mart, "payment_id", "revenue"
        )

    assert run_cli("build --register --as-of 2026-02-01") == (
        "2026-02-01",
        {1: 30, 2: 30},
    )
    lessons += [
        (2, 1, "2026-01-03", 1, "2026-02-10"),
        (3, 2, "2026-02-09", 3, "2026-02-10"),
    ]
    reloaded = run_cli("reload-lessons --start-date 2026-01-01 --end-date 2026-01-31")
    assert reloaded == ("2026-02-01", {1: 20, 2: 20})
    assert run_cli("refresh --as-of 2026-04-17") == ("2026-04-17", {1: 20, 2: 10})
    assert spark.table("stg.stg_lessons").count() == 3
    assert cli.main(["check", "--target", warehouse.root]) == 0

    filters = "--segment country_code --segment country_code=FR --paid-from 2026-01-05".split()
    output = str(tmp_path / "page")
    assert (
        cli.main(
            ["dashboard", "--target", warehouse.root, *filters, "--output", output]
        )
        == 0
    )
    assert set(
        collect_by_key(spark.read.parquet(output), "tile", "actual_usd").values()
    ) == {10}
    for name in ("revenue_by_period", "revenue_by_segment", "revenue_dashboard_cube"):
        warehouse_df = catalog()[name](
            spark, "no source is read", warehouse=warehouse.root
        )
        assert_tables_equal(warehouse_df, catalog()[name](spark, source))


def test_publishes_csv_delivery_and_reports_header_mismatch(
    spark, warehouse, tmp_path, caplog
):
    # Synthetic data: the lessons header is reordered, and one payment has an out-of-range
    # number of hours.
    contents = {
        "students": (
            "student_id,join_ts,country_code,acquisition_channel,persona,first_subject\n1,,,,,"
        ),
        "payments": (
            "payment_id,student_id,payment_ts,hours,price_per_hour_usd\n"
            "1,1,2026-01-01 00:00:00,4,10\n2,1,2026-01-29 00:00:00,9223372036854775807,10"
        ),
        "lessons": "student_id,lesson_id,booking_ts,hours_booked\n7,1,2026-01-02 00:00:00,1",
    }
    for name, text in contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    delivery = ["--delivery", *(str(tmp_path / f"{name}.csv") for name in contents)]

    target = ["--target", warehouse.root, "--as-of", "2026-04-17"]
    assert cli.main(["publish", *delivery, *target]) == 0
    assert (
        "lessons.csv (reordered)" in caplog.text and "payments.csv" not in caplog.text
    )
    assert collect_by_key(MART.table(warehouse).read(), "payment_id", "revenue") == {
        1: 30
    }
    quarantined_df = warehouse.table("quarantine", "payments_rows").read()
    assert collect_by_key(quarantined_df, "payment_id", "reason") == {
        2: "value out of range"
    }

    headers_path = str(tmp_path / "headers")
    scores_path = str(tmp_path / "scores")
    assert cli.main(["check-headers", *delivery, "--output", headers_path]) == 0
    statuses = collect_by_key(spark.read.parquet(headers_path), "feed", "status")
    assert statuses == {"students": "ok", "payments": "ok", "lessons": "reordered"}
    date_args = ["--snapshots", "2026-02-01", "--dataset-end", "2026-04-17"]
    assert (
        cli.main(["backtest-csv", *delivery, *date_args, "--output", scores_path]) == 0
    )
    assert spark.read.parquet(scores_path).first().total_actual_usd == pytest.approx(
        10 * 2**63
    )


def test_defaults_to_yesterday_and_lists_queries(capsys):
    args = cli.parse_args(["build", "--source", "raw", "--target", "warehouse"])
    assert args.as_of == datetime.now(UTC).date() - timedelta(days=1)
    assert cli.main(["list"]) == 0
    assert "breakage_revenue_mart: " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "progress"),
    [
        (
            "refresh --as-of 2026-03-01",
            "mart/mart_breakage_revenue",
            {"as_of_date": "2026-03-01"},
        ),
        ("backfill --days 2026-03-01", "history/mart_snapshots", ["2026-03-01"]),
        (
            "record-estimates --as-of 2026-03-01",
            "history/estimate_versions",
            ["2026-03-01"],
        ),
        (
            "merge-lessons --loads ..2026-03-01",
            "current/lessons",
            ["..2026-03-01T00:00:00"],
        ),
        (
            "merge-payments --loads 2026-03-01..",
            "current/payments",
            ["2026-03-01T00:00:00.."],
        ),
    ],
)
def test_incremental_jobs_record_their_progress(
    warehouse, odd_source, command, table, progress
):
    assert (
        cli.main([*command.split(), "--source", odd_source, "--target", warehouse.root])
        == 0
    )
    assert progress in warehouse.table(*table.split("/")).progress().values()


def test_day_option_requires_query_with_as_of_parameter(spark, odd_source, tmp_path):
    output = str(tmp_path / "rate")
    options = ["--source", odd_source, "--day", "2026-03-01", "--output", output]
    assert cli.main(["query", "global_unbooked_rate", *options]) == 0
    assert spark.read.parquet(output).first().as_of_date == date(2026, 3, 1)
    with pytest.raises(SystemExit, match="as_of"):
        cli.main(["query", "payment_cycles", *options])
