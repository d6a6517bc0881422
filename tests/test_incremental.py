"""Test that incremental jobs match a full rebuild, even when interrupted, rerun or reordered."""

import re
from datetime import date, datetime

import pytest

from tests.comparison import assert_tables_equal, get_expected_result
from tests.plans import watching_plans
from tests.rows import collect_by_key, frame, make_student, make_tables
from unspent.operators.mart import build_revenue_mart
from unspent.plans import history
from unspent.plans.build import build
from unspent.plans.merges import CorrectedPayments, LatestLessons
from unspent.plans.models import MART, MODELS, STG_LESSONS
from unspent.plans.quality import summarize_published_models
from unspent.plans.refresh import refresh
from unspent.plans.staging import reload_lessons, stage
from unspent.plans.stored_usage import StoredUsage
from unspent.queries import incremental
from unspent.session import run_concurrently
from unspent.settings import AS_OF
from unspent.sources.raw import Load, Tables, split_into_loads, read_raw
from unspent.sources.warehouse import Warehouse

LOADS = split_into_loads([datetime(2026, 1, 15)])


def list_input_files(table, substring=""):
    return {path for path in table.read().inputFiles() if substring in path}


def test_reload_overwrites_only_partitions_in_date_range(
    spark, warehouse, stopped_before
):
    initial_rows = [(n, 1, f"2026-01-0{n}", 1) for n in (1, 2, 3)] + [(4, 1, None, 1)]
    new_df = frame(
        spark,
        "raw_lessons",
        [(5, 1, "2026-01-01", 1), (6, 1, "2026-01-03 23:59:59", 1)],
    )
    stage(warehouse, STG_LESSONS, frame(spark, "raw_lessons", initial_rows))
    staged = STG_LESSONS.table(warehouse)
    untouched_files = list_input_files(staged, "2026-01-01")
    with stopped_before(STG_LESSONS.name):
        reload_lessons(warehouse, new_df, date(2026, 1, 2), date(2026, 1, 3))
    assert staged.read().count() == 4
    for _ in range(2):
        reload_lessons(warehouse, new_df, date(2026, 1, 2), date(2026, 1, 3))
    assert set(collect_by_key(staged.read(), "lesson_id", "booking_date")) == {1, 4, 6}
    assert list_input_files(staged, "2026-01-01") == untouched_files


def test_lesson_merge_is_idempotent_and_order_independent(
    warehouse, odd_source, odd_tables, stopped_before
):
    with stopped_before("lessons", nth=2):
        LatestLessons(warehouse).merge(odd_tables.lessons, reversed(LOADS))
    lessons = LatestLessons(warehouse)
    for _ in range(2):
        lessons.merge(odd_tables.lessons, LOADS)
    assert lessons.table.latest().number == 2
    assert_tables_equal(
        lessons.read(), get_expected_result("lessons_upsert", odd_source)
    )
    with pytest.raises(ValueError, match="overlaps"):
        lessons.merge(odd_tables.lessons, [Load(since=datetime(2026, 1, 1))])


def test_lesson_merge_uses_single_shuffle(spark, warehouse):
    initial_rows = [
        (n, 1, f"2025-0{month}-02", 1) for n, month in ((1, 1), (2, 1), (3, 2))
    ]
    raw_df = frame(
        spark, "raw_lessons", [*initial_rows, (1, 1, "2025-03-02", 2, "2026-02-01")]
    )
    lessons, plans = LatestLessons(warehouse), []
    lessons.merge(raw_df, LOADS[:1])
    february_files = list_input_files(lessons.table, "2025-02-01")
    with watching_plans(plans.append):
        lessons.merge(raw_df, LOADS)
    assert collect_by_key(
        lessons.read(), "lesson_id", "booking_date", "delivery_count"
    ) == {
        1: (date(2025, 3, 2), 2),
        2: (date(2025, 1, 2), 1),
        3: (date(2025, 2, 2), 1),
    }
    assert list_input_files(lessons.table, "2025-02-01") == february_files
    assert "Join" not in plans[-1] and "REBALANCE" not in plans[-1]


def test_payment_merge_recovers_from_interruption_between_table_writes(
    spark, warehouse, odd_source, odd_tables, stopped_before
):
    def run_merge():
        payments = CorrectedPayments(warehouse)
        payments.start_from(odd_tables.payments)
        payments.merge(read_raw(spark, odd_source, "payment_updates"), reversed(LOADS))
        return payments.read()

    with stopped_before("payment_decisions"):
        run_merge()
    run_merge()
    assert_tables_equal(run_merge(), get_expected_result("payments_merge", odd_source))


def test_interrupted_refresh_resumes_with_different_date(
    warehouse, odd_tables, stopped_before
):
    def get_tables_loaded_before(month):
        return Tables(*map(Load(before=datetime(2026, month, 1)).of, odd_tables))

    mart = MART.table(warehouse)
    refresh(get_tables_loaded_before(2), warehouse, date(2026, 3, 31))
    with stopped_before(MART.name):
        refresh(get_tables_loaded_before(4), warehouse, date(2026, 4, 10))
    assert mart.read().first().as_of_date == date(2026, 3, 31)
    for _ in range(2):
        refresh(odd_tables, warehouse, date(2026, 2, 20))
    assert mart.latest().number == 2
    assert_tables_equal(mart.read(), build_revenue_mart(odd_tables, date(2026, 2, 20)))


def test_refresh_reads_and_rewrites_only_affected_partitions(
    spark, warehouse, unreadable
):
    payments = [(n, 1, f"2026-0{n}-01", 4, 10) for n in (1, 2, 3)] + [
        (4, 2, "2026-04-01", 4, 10)
    ]
    students = [make_student(1), make_student(2)]
    lessons = [(0, 1, "2026-03-05", 0)]
    mart = MART.table(warehouse)
    refresh(
        make_tables(spark, students, payments, lessons), warehouse, date(2026, 4, 10)
    )
    january_files = list_input_files(mart, "2026-01-01")
    lessons += [(1, 1, "2026-02-02", 3, "2026-04-12")]
    refresh(
        make_tables(spark, students, payments, lessons), warehouse, date(2026, 4, 17)
    )
    revisions = collect_by_key(StoredUsage(warehouse).read(), "payment_id", "revision")
    assert revisions == {1: 1, 2: 2, 3: 1, 4: 1}
    assert collect_by_key(mart.read(), "payment_id", "revenue") == {
        1: 40,
        2: 10,
        3: 40,
        4: 30,
    }
    assert list_input_files(mart, "2026-01-01") == january_files

    lessons += [
        (2, 1, "2026-01-02", 3, "2026-04-18"),
        (3, 2, "2026-04-18", 1, "2026-04-18"),
    ]
    with unreadable("2026-02-*", "2026-03-*"):
        refresh(
            make_tables(spark, students, payments, lessons),
            warehouse,
            date(2026, 4, 18),
        )
    assert collect_by_key(mart.read(), "payment_id", "revenue") == {
        1: 10,
        2: 10,
        3: 40,
        4: 20,
    }


def test_refresh_and_quality_checks_do_not_broadcast_key_lists(spark, warehouse):
    payments = [(1, 1, "2026-03-01", 4, 10)]
    lessons = [(1, 1, "2026-03-12", 1)]
    refresh(
        make_tables(spark, [make_student(1)], payments, lessons),
        warehouse,
        date(2026, 4, 10),
    )
    payments += [(2, 1, "2026-03-10", 4, 10, "2026-04-12")]
    students = [make_student(1), (*make_student(2), "2026-04-12")]
    plans = []
    with watching_plans(plans.append):
        refresh(make_tables(spark, students, payments, lessons), warehouse, AS_OF)
        summary = summarize_published_models(
            lambda model: model.table(warehouse).read()
        )
        assert collect_by_key(summary, "model", "total_usd", "check_failures")[
            MART.name
        ] == (70, 0)
    key_broadcast = re.compile(
        r"BroadcastHashJoin \[(payment|next_payment|student)_id#.*Left(Anti|Semi)"
    )
    assert not any(map(key_broadcast.search, plans))
    new_students_plan = next(
        plan for plan in plans if "Join [coalesce(student_id" in plan
    )
    assert "Broadcast" not in new_students_plan


def test_build_and_refresh_write_compressed_partitions_without_rebalance(
    spark, warehouse
):
    payments = [(1, 1, "2026-03-01", 4, 10)]
    lessons = [(1, 1, "2026-03-12", 1, "2026-04-12")]
    plans = []
    with watching_plans(plans.append):
        build(
            make_tables(spark, [make_student(1)], payments),
            warehouse,
            date(2026, 4, 10),
        )
        refresh(
            make_tables(spark, [make_student(1)], payments, lessons), warehouse, AS_OF
        )
    assert collect_by_key(MART.table(warehouse).read(), "payment_id", "revenue") == {
        1: 30
    }
    assert not any(re.search(r"\(payment_month#.*REBALANCE", plan) for plan in plans)
    for model in MODELS.values():
        assert list_input_files(model.table(warehouse), ".zstd.") == list_input_files(
            model.table(warehouse)
        )


def test_build_reload_and_refresh_match_full_rebuild(
    spark, warehouse, odd_source, odd_tables, tmp_path
):
    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    stages, _ = run_concurrently(
        spark,
        lambda: incremental.keep_warehouse_current(spark, odd_source, warehouse.root),
        lambda: build(odd_tables, rebuilt, AS_OF),
    )
    for model in MODELS.values():
        assert_tables_equal(
            spark.table(f"{model.layer}.{model.name}"), model.table(rebuilt).read()
        )
    assert StoredUsage(warehouse).read().select("revision").distinct().count() == 2

    actual = {(row.stage, row.model): row for row in stages.collect()}
    initial = Tables(*map(Load(before=datetime(2026, 2, 1)).of, odd_tables))
    reload_predicate = (
        "loaded_ts < '2026-02-01' OR trunc(booking_ts, 'month') = '2026-01-01'"
    )
    reloaded = initial._replace(lessons=odd_tables.lessons.where(reload_predicate))
    for step, raw in (("build", initial), ("reload", reloaded)):
        expected = build_revenue_mart(raw, date(2026, 1, 31)).selectExpr(
            "count(*)", "sum(revenue)"
        )
        assert actual[step, MART.name][3:5] == pytest.approx(tuple(expected.first()))
        assert actual[step, MART.name].as_of_date == date(2026, 1, 31)
        assert actual[step, STG_LESSONS.name][2:5] == (None, raw.lessons.count(), None)
    checks = get_expected_result("quality_report", odd_source).to_pylist()
    for name in MODELS:
        failures = sum(check["failures"] for check in checks if check["model"] == name)
        assert actual["refresh", name].check_failures == failures
    assert len(actual) == 18


def test_backfill_resumes_with_missing_snapshots(
    warehouse, odd_tables, stopped_before, monkeypatch
):
    monkeypatch.setattr(history, "SNAPSHOTS_PER_STEP", 1)
    snapshot_dates = [date(2026, 1, 31), date(2026, 2, 28)]
    snapshots = history.MartSnapshots(warehouse)
    with stopped_before("mart_snapshots", nth=2):
        snapshots.backfill(odd_tables, snapshot_dates)
    assert snapshots.built() == {snapshot_dates[0]}
    january_files = list_input_files(snapshots.table)
    snapshots.backfill(odd_tables, snapshot_dates)
    snapshots.rebuild(odd_tables, snapshot_dates[1:])
    assert list_input_files(snapshots.table, "2026-01-31") == january_files
    february_df = snapshots.table.read().where("as_of_date = '2026-02-28'")
    assert_tables_equal(february_df, build_revenue_mart(odd_tables, snapshot_dates[1]))


def test_estimate_history_is_resumable_and_idempotent(spark, warehouse, stopped_before):
    payments = [(1, 1, "2026-01-01", 4, 10), (2, 2, "2026-02-01", 4, 10)]
    raw = make_tables(
        spark, [make_student(1), make_student(2)], payments, [(1, 2, "2026-02-20", 1)]
    )
    run_dates = [date(2026, 2, 5), date(2026, 2, 10), date(2026, 3, 5)]
    versions = history.EstimateHistory(warehouse)
    with stopped_before("estimate_versions", nth=3):
        versions.record(raw, run_dates)
    for _ in range(2):
        versions.record(raw, run_dates)
    revised_df = versions.table.read().where("payment_id = 2")
    assert collect_by_key(
        revised_df, "version_no", "type", "revenue", "valid_from", "valid_to"
    ) == {
        1: ("predicted", 40, run_dates[0], run_dates[2]),
        2: ("actual", 30, run_dates[2], None),
    }
    with pytest.raises(ValueError, match="after"):
        versions.record(raw, [date(2026, 2, 20)])
