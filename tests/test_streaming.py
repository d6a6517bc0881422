"""Test that streaming matches batch results despite out-of-order data and mid-batch failures."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparison import assert_tables_equal, get_expected_result
from tests.plans import watching_plans
from tests.rows import collect_by_key, frame, make_student
from unspent.operators import ordered
from unspent.operators.cycles import Cycles
from unspent.sources.csv_feeds import restore_files
from unspent.sources.raw import Load, split_into_loads, read_raw
from unspent.streaming import breakage
from unspent.streaming.breakage import CycleClose, OpenEstimates, PaceAlerts
from unspent.streaming.ingest import LessonCsvIngest, LessonVersions
from unspent.streaming.job import MicroBatch
from unspent.streaming.launch import create_job
from unspent.streaming.subscriptions import IdlePayments, SubscriptionSpells

OLDER, NEWER = split_into_loads([datetime(2025, 12, 5)])


@pytest.mark.parametrize(
    ("name", "last_table", "query"),
    [
        ("lesson_versions", "versions", "stream_lessons_dedup"),
        ("daily_bookings", "totals", "stream_daily_bookings"),
        ("cycle_close", "closed_cycles", "stream_cycle_close"),
        ("open_estimates", "estimates", "stream_open_estimates"),
        ("pace_alerts", "alerts", "stream_pace_alerts"),
        ("idle_payments", "idle_payments", "stream_idle_payments"),
        ("subscription_spells", "spells", "stream_subscription_spells"),
    ],
)
def test_stream_handles_out_of_order_data_and_mid_batch_failure(
    spark, warehouse, odd_source, tmp_path, stopped_before, name, last_table, query
):
    job = create_job(name, warehouse, str(tmp_path / "landing"), odd_source)
    inputs = {table: read_raw(spark, odd_source, table) for table in job.inputs}
    with stopped_before(last_table, nth=2):
        job.replay(inputs, [NEWER, OLDER])
    job = create_job(name, warehouse, job.landing, odd_source)
    job.catch_up()
    assert_tables_equal(job.result(), get_expected_result(query, odd_source))
    if name == "daily_bookings":
        lesson_count = job.result().selectExpr("sum(lesson_count)").first()[0]
        assert (
            lesson_count + job.table("set_aside").read().count()
            == inputs["raw_lessons"].count()
        )


def test_csv_files_are_ingested_exactly_once(
    spark, warehouse, odd_source, tmp_path, stopped_before
):
    job = LessonCsvIngest(warehouse, str(tmp_path / "landing"))
    assert job.result().count() == 0
    restore_files(read_raw(spark, odd_source, "lessons_csv"), job.landing)
    with stopped_before("quarantine", nth=2):
        job.catch_up(max_files=2)
    for _ in range(2):
        job.catch_up(max_files=2)
    expected_log = get_expected_result("stream_csv_ingest", odd_source)
    assert_tables_equal(job.result(), expected_log)
    assert_tables_equal(
        job.table("lessons").read(), get_expected_result("load_lessons_csv", odd_source)
    )
    assert job.table("quarantine").read().count() == sum(
        expected_log["rejected_lines"].to_pylist()
    )


def test_cycle_close_counts_early_lesson_and_retracts_cycle_on_late_payment(
    spark, warehouse, tmp_path
):
    job = CycleClose(warehouse, str(tmp_path / "landing"), date(2026, 4, 17))

    def run_batch(payments=(), lessons=()):
        rows = {"raw_payments": payments, "raw_lessons": lessons}
        result = job.replay(
            {name: frame(spark, name, rows[name]) for name in rows}, [Load()]
        )
        return collect_by_key(result, "payment_id", "breakage_usd")

    assert run_batch(lessons=[(1, 1, "2026-01-02", 1)]) == {}
    assert run_batch(payments=[(1, 1, "2026-01-01", 4, 10)]) == {1: 30}
    assert run_batch(payments=[(2, 1, "2026-04-19", 4, 10)]) == {}


def run_next_batch(job, **rows):
    """Process the given rows as one micro-batch and return the job's updated result."""
    inputs = {
        name: frame(job.warehouse.spark, name, rows.get(name, []))
        for name in job.inputs
    }
    return job.replay(inputs, [Load()])


def test_late_row_does_not_trigger_scan_of_intervening_months(
    spark, warehouse, tmp_path, unreadable
):
    payments = [(n, 1, f"2025-0{n}-01", 4, 10) for n in range(1, 9)]
    lessons = [(n, 1, f"2025-0{n}-10", 1) for n in range(1, 8)]
    cycles = Cycles.of(frame(spark, "raw_payments", payments))
    close_job = CycleClose(warehouse, str(tmp_path / "close"))
    alerts_job = PaceAlerts(warehouse, str(tmp_path / "alerts"), cycles, Decimal("0.5"))
    versions_job = LessonVersions(warehouse, str(tmp_path / "versions"))
    for job in (close_job, alerts_job, versions_job):
        run_next_batch(job, raw_payments=payments[:-1], raw_lessons=lessons)

    new_lessons = [(8, 1, "2025-08-01", 3), (9, 1, "2025-01-20", 2)]
    with unreadable("2025-0[2-5]-*"):
        for job in (close_job, alerts_job, versions_job):
            run_next_batch(job, raw_payments=payments[-1:], raw_lessons=new_lessons)
    expected = {1: 10, **dict.fromkeys(range(2, 8), 30), 8: 10}
    assert collect_by_key(close_job.result(), "payment_id", "breakage_usd") == expected
    assert collect_by_key(alerts_job.result(), "payment_id", "cycle_day") == {
        1: 20,
        8: 1,
    }
    assert versions_job.result().count() == 9


@pytest.mark.parametrize(("max_window_rows", "is_sliced"), [(100, False), (3, True)])
def test_alerts_aggregate_by_timestamp_only_for_oversized_cycles(
    spark, warehouse, tmp_path, monkeypatch, max_window_rows, is_sliced
):
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", max_window_rows)
    cycles = Cycles.of(
        frame(spark, "raw_payments", [(n, n, "2026-04-01", 4, 10) for n in (1, 2)])
    )
    job = PaceAlerts(warehouse, str(tmp_path / "landing"), cycles, Decimal("0.5"))
    bookings = [
        (1, 2, 3),
        (1, 2, -2),
        (1, 3, None),
        (1, 4, 2),
        (1, 4, 2),
        (2, 2, 3),
        (2, 2, 1),
    ]
    lessons = [
        (n, student_id, f"2026-04-0{day}", hours)
        for n, (student_id, day, hours) in enumerate(bookings)
    ]
    plans = []
    with watching_plans(plans.append):
        alerts = run_next_batch(job, raw_lessons=lessons)
    assert collect_by_key(alerts, "payment_id", "cycle_day", "hours_at_crossing") == {
        1: (4, 5),
        2: (2, 4),
    }
    timestamp_agg_pattern = re.compile(
        r"HashAggregate\(keys=\[payment_id#\w+, booking_ts#"
    )
    assert any(map(timestamp_agg_pattern.search, plans)) == is_sliced


def test_cycle_close_logs_only_required_columns_and_writes_without_rebalance(
    warehouse, tmp_path
):
    job = CycleClose(warehouse, str(tmp_path / "landing"))
    plans = []
    lessons = [(1, 1, "2026-01-02", 1), (2, 1, "2026-01-20", 2)]
    with watching_plans(plans.append):
        run_next_batch(
            job, raw_payments=[(1, 1, "2026-01-01", 4, 10)], raw_lessons=lessons
        )
        closed_cycles = run_next_batch(job, raw_payments=[(2, 1, "2026-01-10", 4, 10)])
    assert collect_by_key(closed_cycles, "payment_id", "breakage_usd") == {1: 30, 2: 20}
    assert not {"lesson_id", "loaded_ts"} & set(job.lessons.read().columns)
    assert not any(re.search(r"\(payment_month#.*REBALANCE", plan) for plan in plans)


def test_lessons_clear_idle_payments_across_months_reading_only_nearby_partitions(
    warehouse, tmp_path, unreadable
):
    job = IdlePayments(warehouse, str(tmp_path / "landing"))
    payments = [(n, 1, f"2025-0{n}-27", 4, 10) for n in range(1, 9)]
    lessons = [
        *((n, 1, f"2025-0{n}-15", 1) for n in range(1, 8)),
        (8, 1, "2025-09-02", 1),
    ]
    assert (
        run_next_batch(job, raw_payments=payments[:-1], raw_lessons=lessons).count()
        == 7
    )
    with unreadable("2025-0[3-7]-*"):
        run_next_batch(
            job, raw_payments=payments[-1:], raw_lessons=[(9, 1, "2025-02-02", 1)]
        )
    assert collect_by_key(job.result(), "payment_id", "value_usd") == dict.fromkeys(
        range(2, 8), 40
    )


def test_renewal_at_gap_boundary_does_not_scan_older_spells(
    warehouse, tmp_path, unreadable
):
    job = SubscriptionSpells(warehouse, str(tmp_path / "landing"))
    run_next_batch(
        job, raw_payments=[(n, 1, f"2025-0{n}-30", n, 10) for n in (1, 4, 7)]
    )
    with unreadable("2025-0[1-6]-*"):
        run_next_batch(job, raw_payments=[(9, 1, "2025-09-03", 9, 10)])
    assert collect_by_key(job.result(), "hours_purchased", "payment_count") == {
        1: 1,
        4: 1,
        16: 2,
    }


def test_open_estimates_append_changed_rows_and_drop_old_versions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(breakage, "MERGE_EVERY", 3)
    cycles = Cycles.of(
        frame(spark, "raw_payments", [(n, n, "2026-04-01", 4, 10) for n in (1, 2)])
    )
    students = frame(spark, "raw_students", [make_student(1), make_student(2)])
    job = OpenEstimates(
        warehouse, str(tmp_path / "landing"), cycles, students, Decimal("0.5")
    )
    for n, (expected_estimate, expected_count) in enumerate(
        [(20, 3), (20, 2), (10, 3)]
    ):
        result = run_next_batch(job, raw_lessons=[(n, 1, "2026-04-02", 1)])
        assert collect_by_key(result, "payment_id", "estimated_breakage_usd") == {
            1: expected_estimate,
            2: 20,
        }
        assert job.estimates.read().count() == expected_count


def test_late_payment_merges_two_spells(spark, warehouse, tmp_path):
    payments = [
        (1, 1, "2025-01-01", 1, 10, "2025-01-01"),
        (2, 1, "2025-03-12", 2, 10, "2025-03-12"),
        (3, 1, "2025-02-05", 4, 10, "2026-01-01"),
    ]
    inputs = {"raw_payments": frame(spark, "raw_payments", payments)}
    job = SubscriptionSpells(warehouse, str(tmp_path / "landing"))
    assert job.replay(inputs, [OLDER]).count() == 2
    spells = job.replay(inputs, [NEWER])
    assert collect_by_key(spells, "student_id", "payment_count", "paid_usd") == {
        1: (3, 70)
    }
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.apply(MicroBatch(inputs["raw_payments"], 0))
    with pytest.raises(ValueError, match="gap_days"):
        SubscriptionSpells(warehouse, job.landing, gap_days=10)
