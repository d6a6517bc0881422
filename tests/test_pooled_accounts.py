"""Test that skewed accounts are distributed across tasks without changing results."""

import math
import random
from bisect import bisect_right
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.comparison import assert_tables_equal, get_expected_result
from tests.plans import watching_plans
from tests.rows import collect_by_key, frame
from unspent.operators import grid, joins, ordered, rates
from unspent.operators.cycles import Cycles
from unspent.operators.ranking import exact_percentile
from unspent.operators.usage import compute_cycle_usage
from unspent.queries import catalog
from unspent.sources import scratch

START = datetime(2026, 1, 1)
COPIES = 400_000


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def eager_salting(monkeypatch):
    """Treat every key with more than a few rows as hot."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)


@pytest.fixture
def copies(spark):
    """Return many copies of one student's booking, with a computed key to avoid constant folding."""
    return spark.range(0, COPIES, 1, 64).selectExpr(
        "id AS payment_id",
        "IF(id >= 0, 1L, id) AS student_id",
        "TIMESTAMP_NTZ '2026-01-02' AS booking_ts",
        "1.00 AS hours_booked",
    )


def generate_bursty_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate timestamps clustered at scales ranging from years down to a single instant."""
    scales = [1, 10**3, 10**8, 10**12, 10**14]
    return [
        START + timedelta(microseconds=rng.randrange(rng.choice(scales)))
        for _ in range(count)
    ]


def make_single_account_cycles(spark, payment_times: list[datetime]) -> Cycles:
    payments = [(n, 1, ts, 4, 10) for n, ts in enumerate(payment_times)]
    return Cycles.of(frame(spark, "raw_payments", payments))


@pytest.mark.parametrize("max_broadcast_rows", [scratch.MAX_BROADCAST_ROWS, 0])
def test_cycle_assignment_matches_binary_search_for_bursty_payments(
    spark, many_tasks, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", 100)
    rng = random.Random(1)
    payment_times = sorted(
        [datetime(1950, 1, 1), *generate_bursty_timestamps(rng, 1500)]
    )
    booking_times = [
        *generate_bursty_timestamps(rng, 1500),
        *payment_times[::7],
        datetime(1900, 1, 1),
        datetime(2100, 1, 1),
    ]
    cycles = make_single_account_cycles(spark, payment_times)
    assert len(cycles.grid.cut()) > 1 and cycles.long_histories is not None

    lessons = frame(
        spark, "raw_lessons", [(n, 1, ts, 1) for n, ts in enumerate(booking_times)]
    )
    assert collect_by_key(cycles.match(lessons), "lesson_id", "payment_id") == {
        n: bisect_right(payment_times, ts) - 1
        for n, ts in enumerate(booking_times)
        if payment_times[0] <= ts < payment_times[-1] + timedelta(days=28)
    }


def test_grid_bounds_range_join_fanout(spark):
    payment_times = generate_bursty_timestamps(random.Random(2), 3000)
    cycles = make_single_account_cycles(spark, payment_times)
    cell_counts = cycles.grid.cover(cycles.frame).groupBy(*cycles.grid.keys).count()
    max_cycles_per_cell, total_rows = cell_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_cycles_per_cell <= grid.MAX_STARTS_PER_CELL + 2
    assert total_rows < 3 * len(payment_times)


@pytest.mark.parametrize(
    ("max_words", "most_rows"), [(joins.MAX_FILTER_WORDS, 300), (1, 10_000)]
)
def test_bloom_prefilter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_rows
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    df = spark.range(-5000, 5000).selectExpr("int(id) AS id")
    keys_df = spark.range(-5000, 5000, 50)
    candidate_ids = [
        row.id for row in joins.bloom_prefilter(df, keys_df, 200).collect()
    ]
    assert set(range(-5000, 5000, 50)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) <= most_rows


def test_sliced_windows_match_standard_windows(spark, many_tasks):
    rng = random.Random(3)
    keys = [rng.choice([None, 1, 1, 2]) for _ in range(600)]
    values = [rng.choice([None, Decimal(f"{rng.uniform(-10, 10):.9f}")]) for _ in keys]
    columns = {
        "key": keys,
        "n": range(600),
        "value": pa.array(values, pa.decimal128(28, 9)),
    }
    df = spark.createDataFrame(pa.table(columns))
    hot_keys = df.select("key").where("key IS DISTINCT FROM 2").distinct()
    totals = {"so_far": col("value"), "position": lit(1)}
    assert_tables_equal(
        ordered.with_next_values(df, ["key"], ["n"], hot_keys),
        ordered.with_next_values(df, ["key"], ["n"], None),
    )
    totals_df = ordered.with_running_totals(df, ["key"], ["n"], totals, hot_keys)
    assert_tables_equal(
        totals_df, ordered.with_running_totals(df, ["key"], ["n"], totals, None)
    )
    null_key_indices = [n for n, key in enumerate(keys) if key is None]
    expected = dict(
        zip(null_key_indices, accumulate(values[n] or 0 for n in null_key_indices))
    )
    assert collect_by_key(totals_df.where("key IS NULL"), "n", "so_far") == expected


@pytest.mark.parametrize(
    "name",
    [
        "unused_cycle_streaks",
        "overbooked_cycles",
        "payment_update_restatement",
        "lesson_cycle_assignment",
        "breakage_revenue_mart",
        "source_rule_violations",
        "backtest_scorecard",
        "rolling_backtest_pooled",
        "cohort_definition_search",
        "breakage_net_of_refunds",
    ],
)
def test_queries_are_unchanged_when_accounts_are_sliced_and_salted(
    spark, odd_source, many_tasks, eager_salting, configure, monkeypatch, name
):
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", 3)
    monkeypatch.setattr(rates, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    assert_tables_equal(
        catalog()[name](spark, odd_source), get_expected_result(name, odd_source)
    )


def test_hot_key_is_distributed_across_tasks(
    odd_tables, copies, many_tasks, eager_salting
):
    for joined_df in (
        Cycles.of(odd_tables.payments).match(copies.drop("payment_id")),
        joins.with_segments(copies, odd_tables._replace(payments=copies)),
    ):
        counts_df = (
            joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        rows_per_task = collect_by_key(counts_df, "task", "count").values()
        assert sum(rows_per_task) == COPIES and max(rows_per_task) <= COPIES / 4


def test_skewed_cohort_is_distributed_across_tasks(
    spark, many_tasks, eager_salting, monkeypatch
):
    monkeypatch.setattr(rates, "MAX_BROADCAST_BYTES", 10_000)
    cycles = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS payment_id",
        "DATE '2026-01-01' AS as_of_date",
        "'US' AS country_code",
        "'hobbyist' AS persona",
        "IF(id % 2 = 0, 'Email', string(id)) AS acquisition_channel",
        "true AS is_closed",
        "1 AS hours_purchased",
        "id % 2 AS hours_unbooked",
    )
    joined_df = rates.with_cohort_rates(
        cycles, rates.compute_unrounded_cohort_rates(cycles, [START.date()])
    )
    num_correct = expr(
        "count_if(specific_rate = hours_unbooked AND country_rate = 0.5)"
    )
    counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(num_correct)
    )
    rows_per_task = dict(counts_df.collect()).values()
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) <= 20_000 / 5


def test_aqe_splits_skewed_partitions_in_unsalted_joins(
    odd_tables, copies, many_tasks, configure, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10 * COPIES)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    usage = compute_cycle_usage(odd_tables.payments, copies.drop("payment_id"))
    for result in (
        usage.agg(F.sum("hours_booked_in_cycle")),
        joins.with_segments(copies, odd_tables).selectExpr(
            "count(payment_id, country_code)"
        ),
    ):
        assert result.collect()[0][0] == COPIES
        result.explain()
        assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("percent", [1, 99])
def test_exact_percentile_matches_nearest_rank(spark, percent):
    rng = random.Random(4)
    groups = {
        "single": [7],
        "equal": [-3] * 200,
        "close": [rng.randrange(1000) for _ in range(300)],
        "wide": [rng.randrange(-(2**45), 2**45) for _ in range(301)],
    }
    rows = [
        {"name": name, "value": value}
        for name, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert collect_by_key(
        exact_percentile(df, ["name"], "value", percent), "name", "value"
    ) == {
        name: sorted(values)[math.ceil(len(values) * percent / 100) - 1]
        for name, values in groups.items()
    }


def test_lessons_scan_uses_column_pruning_and_predicate_pushdown(odd_tables, capsys):
    compute_cycle_usage(odd_tables.payments, odd_tables.lessons).explain("formatted")
    (scan,) = [
        node for node in capsys.readouterr().out.split("\n\n") if "raw_lessons" in node
    ]
    assert "IsNotNull(student_id)" in scan
    assert "lesson_id" not in scan and "loaded_ts" not in scan


def test_mart_avoids_recomputation_and_cleans_up_scratch_files(
    spark, odd_source, warehouse, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scratch_dir = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    initial_paths = set(scratch_dir.iterdir())
    plans = []
    with watching_plans(plans.append):
        catalog()["breakage_revenue_mart"](spark, odd_source, warehouse.root)
    assert set(scratch_dir.iterdir()) == initial_paths
    assert sum(plan.count("Window [") for plan in plans) == 1
    sampling_plans = [plan for plan in plans if "Sample " in plan]
    assert ["raw_lessons" in plan for plan in sampling_plans] == [True]
    assert sum(plan.count("raw_lessons") for plan in plans) == 2
