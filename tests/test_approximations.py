"""Test that sketch, sample and bootstrap estimates stay within their error bounds."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests.comparison import assert_tables_equal, run_reference_sql
from unspent.plans.sampling import sample_students
from unspent.queries import backtests, insights
from unspent.reports.sketches import (
    estimate_active_students,
    find_heavy_hitter_students,
)
from unspent.sources.raw import read_payments_and_lessons


def test_active_student_estimates_are_within_tolerance_for_every_day(spark, odd_source):
    bookings = run_reference_sql(
        "SELECT booking_ts::DATE AS day, list(student_id) AS students FROM raw_lessons"
        " WHERE student_id IS NOT NULL AND booking_ts IS NOT NULL GROUP BY day",
        odd_source,
    ).to_pydict()
    students_by_day = dict(zip(bookings["day"], bookings["students"]))
    rows = insights.approx_active_students(spark, odd_source).collect()
    assert len(rows) == (max(students_by_day) - min(students_by_day)).days + 1
    for day, lesson_count, daily_count, rolling_count in rows:
        window = [
            students_by_day.get(day - timedelta(days=lag), []) for lag in range(28)
        ]
        assert lesson_count == len(window[0])
        assert daily_count == pytest.approx(
            len(set(window[0])), rel=0.05, abs=2 * bool(window[0])
        )
        assert rolling_count == pytest.approx(
            len(set().union(*window)), rel=0.05, abs=2
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    lessons_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3"
        " ELSE id END AS student_id",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(int(id % 2) * 40) AS booking_ts",
    )
    heavy_hitters = {
        row.student_id: row.estimated_rows
        for row in find_heavy_hitter_students(lessons_df).collect()
    }
    assert heavy_hitters == pytest.approx({-1: 100_000, -2: 1000}, abs=300)
    daily_estimates = (
        estimate_active_students(lessons_df).orderBy("activity_date").collect()
    )
    assert daily_estimates[27].students_28_days == pytest.approx(100_002, rel=0.05)
    assert (
        daily_estimates[27].daily_students,
        daily_estimates[28].students_28_days,
    ) == (0, 0)


def test_heavy_hitters_with_empty_partitions_and_tables(odd_tables, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert find_heavy_hitter_students(odd_tables.lessons).collect()
    assert not find_heavy_hitter_students(
        odd_tables.lessons.where("student_id < 0")
    ).collect()


def test_finds_all_heavy_hitters_within_error_bounds(spark, odd_source):
    ids = run_reference_sql(
        "SELECT student_id FROM raw_lessons WHERE student_id IS NOT NULL", odd_source
    )
    counts = Counter(ids["student_id"].to_pylist())
    total = ids.num_rows
    rows = insights.approx_heavy_bookers(spark, odd_source).collect()
    heavy_hitters = {key for key, count in counts.items() if count >= 0.002 * total}
    assert heavy_hitters <= {row.student_id for row in rows}
    for student_id, estimate, total_rows in rows:
        assert total_rows == total and counts[student_id] >= 0.001 * total
        assert abs(estimate - counts[student_id]) <= 0.001 * total


def test_breakage_quantiles_are_within_rank_error_bounds(spark, odd_source):
    exact = run_reference_sql(
        "-- uses: usage\n"
        "SELECT date_trunc('month', payment_date)::DATE AS month, list(breakage_usd) AS amounts"
        " FROM usage WHERE is_closed AND breakage_usd IS NOT NULL GROUP BY ROLLUP (month)",
        odd_source,
    ).to_pydict()
    amounts_by_month = dict(zip(exact["month"], exact["amounts"]))
    rows = insights.approx_breakage_quantiles(spark, odd_source).collect()
    assert len(rows) == len(amounts_by_month)
    for month, count, *estimates, max_amount in rows:
        amounts = amounts_by_month[month]
        assert (count, max_amount) == (len(amounts), max(amounts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                sum(value < estimate for value in amounts)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(value <= estimate for value in amounts)
                >= (quantile - 0.002) * count - 1
            )


def test_sample_is_deterministic_and_keeps_full_student_histories(
    spark, medium_source, warehouse
):
    payments_df, lessons_df = read_payments_and_lessons(spark, medium_source)
    sample = sample_students(payments_df, lessons_df, warehouse).toArrow()
    assert_tables_equal(
        sample_students(
            payments_df.repartition(5), lessons_df.repartition(3), warehouse
        ),
        sample,
    )

    population = run_reference_sql(
        "-- uses: usage\n"
        "SELECT student_id, count(*) AS cycles, sum(pct_unbooked) AS shares FROM usage"
        " WHERE is_closed AND hours_purchased > 0 AND student_id IS NOT NULL GROUP BY student_id",
        medium_source,
    )
    population = population.to_pandas().set_index("student_id")
    sample = sample.to_pandas().set_index("student_id")
    expected = population.loc[sample.index]
    assert (
        abs(len(expected) - len(population) / 10)
        <= 1.5 * math.sqrt(len(population)) + 1
    )
    assert (sample.training_cycles == expected.cycles).all()
    assert np.allclose(sample.student_rate, expected.shares / expected.cycles)
    assert np.allclose(
        sample.estimated_rate, expected.shares.sum() / expected.cycles.sum()
    )
    error = (
        sample.estimated_rate.iloc[0]
        - population.shares.sum() / population.cycles.sum()
    )
    assert abs(error) <= 0.005 + 1.5 / math.sqrt(len(expected))
    for name, df in {"payments": payments_df, "lessons": lessons_df}.items():
        expected_history_df = df.where(df.student_id.isin(sample.index.tolist()))
        assert_tables_equal(warehouse.table("sample", name).read(), expected_history_df)


def test_wape_intervals_match_reference_bootstrap(spark, medium_source):
    students = run_reference_sql(
        "-- uses: predictions\n"
        "SELECT student_id, cohort_strategy, sum(abs_err) AS error, sum(actual_usd) AS actual"
        " FROM predictions WHERE estimated_usd IS NOT NULL GROUP BY ALL",
        medium_source,
    )
    students = students.to_pandas().pivot(index="student_id", columns="cohort_strategy")
    count = len(students)
    draws = np.random.default_rng(0).multinomial(count, np.full(count, 1 / count), 4000)

    def wape(weights, strategy):
        return (
            weights @ students.error[strategy] / (weights @ students.actual[strategy])
        )

    rows = backtests.wape_confidence_intervals(spark, medium_source).collect()
    assert len(rows) == 3
    for row in rows:
        point_estimate = wape(np.ones(count), row.cohort_strategy)
        assert (row.student_count, row.wape) == (count, pytest.approx(point_estimate))
        assert row.wape_gap == pytest.approx(
            point_estimate - wape(np.ones(count), "global_only")
        )
        wapes = wape(draws, row.cohort_strategy)
        intervals = [(wapes, row.wape_low, row.wape_high)]
        if row.cohort_strategy == "global_only":
            assert row.gap_low == row.gap_high == 0
        else:
            intervals.append(
                (wapes - wape(draws, "global_only"), row.gap_low, row.gap_high)
            )
        for replicates, low, high in intervals:
            assert 0.003 <= np.mean(replicates < low) <= 0.07
            assert 0.93 <= np.mean(replicates < high) <= 0.997
