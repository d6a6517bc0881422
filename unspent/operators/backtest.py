"""Backtests: estimate breakage at a past snapshot, then compare it with the actual breakage.

The three backtests differ in the data visible to a snapshot:

* `backtest_single_day` replays the mart. It includes the whole snapshot day and uses decimals.
* `rolling_backtest` retrains at several snapshots. Each cuts off at 00:00 of its day, scores only
  cycles with purchased hours, and uses floating point.
* `point_in_time_backtest` is the rolling backtest without look-ahead bias. The first two use all
  payments, so each cycle's end is known in advance, and unless `started_only` is set they also
  score cycles that had not started. This one uses only the rows loaded by the snapshot.

Snapshots are a column rather than a loop, so lessons are joined once regardless of the number of
snapshots. Only students in the students table are used for training and scoring.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, greatest, least, when

from unspent.functions.amounts import to_amount, cast_to_doubles, float_divide
from unspent.functions.times import timestamp_ntz_lit, start_of_day
from unspent.operators.cycles import SUCCESSOR_COLUMNS, Cycles
from unspent.operators.estimates import (
    estimated_hours,
    exact_value_usd,
    with_cycle_progress,
)
from unspent.operators.joins import join_by_student, join_known_students, with_segments
from unspent.operators.rates import (
    COHORT_KEYS,
    STRATEGIES,
    validate_strategies,
    compute_exact_cohort_rates,
    explode_strategies,
    strategy_rate,
    compute_unrounded_cohort_rates,
    with_cohort_rates,
)
from unspent.operators.usage import (
    Snapshots,
    with_snapshot_state,
    is_closed_by,
    remaining_hours,
    materialize_usage,
    measure_usage,
    is_started_by,
)
from unspent.settings import AS_OF, BACKTEST_DAY, BACKTEST_SNAPSHOTS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

# Errors below this tolerance are floating-point noise and are treated as zero.
ERROR_FLOOR_USD = 1e-6

# Sentinel snapshot that includes every row, so actuals are computed in the same pass as the others.
UNBOUNDED_AS_OF = date.max


def validate_snapshot_days(snapshot_days: Sequence[date], dataset_end: date) -> None:
    """Reject a snapshot after the data's last complete day, since no outcome could be known."""
    if invalid_days := [day for day in snapshot_days if day > dataset_end]:
        raise ValueError(
            f"snapshot {invalid_days[0]} lies after dataset_end {dataset_end}"
        )


def backtest_single_day(
    tables: Tables,
    backtest_day: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
    started_only: bool = False,
) -> DataFrame:
    """Return the actual breakage alongside one estimate column per strategy.

    The result has one row per cycle that was open on `backtest_day` and closed by `dataset_end`.
    `hierarchy_level` names the most specific cohort that had a rate for it.
    """
    validate_snapshot_days([backtest_day], dataset_end)
    cycles = Cycles.of(tables.payments).where(is_closed_by(dataset_end))
    usage = measure_usage(cycles, tables.lessons, backtest_day)
    usage = materialize_usage(
        join_known_students(usage, cycles.for_student_joins(tables))
    )
    open_cycles = usage.where("NOT is_closed")
    if started_only:
        open_cycles = open_cycles.where(is_started_by(backtest_day))
    with_rates = with_cohort_rates(
        with_cycle_progress(open_cycles),
        compute_exact_cohort_rates(usage, [backtest_day]),
    )
    hierarchy_level = (
        when(col("specific_rate").isNotNull(), "specific")
        .when(col("country_rate").isNotNull(), "country")
        .otherwise("global")
    )
    return with_rates.select(
        "payment_id",
        col("as_of_date").alias("backtest_as_of_date"),
        hierarchy_level.alias("hierarchy_level"),
        col("breakage_usd").alias("actual_breakage_usd"),
        *(
            to_amount(exact_value_usd(estimated_hours(strategy_rate(name)))).alias(
                f"{name}_estimated_usd"
            )
            for name in STRATEGIES
        ),
    )


def build_rolling_usage(
    tables: Tables,
    snapshot_days: Sequence[date] = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Return the training cycles (`is_closed`) and the scorable cycles for each snapshot.

    Amounts are floating point. The result is cheap to read more than once.
    """
    validate_snapshot_days(snapshot_days, dataset_end)
    snapshots = Snapshots.on(snapshot_days, start_of_day)
    cycles = Cycles.of(tables.payments).where("hours_purchased > 0")
    usage = snapshots.measure(cycles, tables.lessons)
    usage = join_known_students(usage, cycles.for_student_joins(tables))
    usage = usage.drop(*SUCCESSOR_COLUMNS, "pct_unbooked", "hours_booked_in_cycle")
    usage = usage.withColumns(cast_to_doubles("hours_unbooked", "price_per_hour_usd"))
    return (
        snapshots.expand(materialize(usage.drop("breakage_usd")))
        .where(col("is_closed") | _ends_by_start_of(dataset_end))
        .withColumn(
            "hours_remaining",
            remaining_hours("hours_booked_to_as_of_date").cast("double"),
        )
        .withColumn("actual_usd", expr("hours_unbooked * price_per_hour_usd"))
    )


def capped_estimated_hours(rate: Column) -> Column:
    """Estimate unbooked hours for a cycle with purchased hours, capped at the hours remaining."""
    return least("hours_remaining", col("hours_purchased") * rate)


def rolling_backtest(
    tables: Tables,
    snapshot_days: Sequence[date] = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
    strategies: Sequence[str] = tuple(STRATEGIES),
    started_only: bool = False,
) -> DataFrame:
    """Return the estimate and its error for each snapshot, strategy and scorable cycle.

    A snapshot without training cycles produces no rows.
    """
    validate_strategies(strategies)
    usage = build_rolling_usage(tables, snapshot_days, dataset_end)
    open_cycles = usage.where("NOT is_closed")
    if started_only:
        open_cycles = open_cycles.where("cycle_start_ts <= cutoff_ts")
    return _predict(
        open_cycles, compute_unrounded_cohort_rates(usage, snapshot_days), strategies
    )


def point_in_time_backtest(
    tables: Tables,
    snapshot_days: Sequence[date] = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
    strategies: Sequence[str] = tuple(STRATEGIES),
) -> DataFrame:
    """Like `rolling_backtest`, but apply each snapshot's cutoff to both event time and load time.

    The tables must have `loaded_ts`. Only estimates whose actual breakage is known are returned.
    """
    validate_strategies(strategies)
    validate_snapshot_days(snapshot_days, dataset_end)
    snapshots = Snapshots.on([*snapshot_days, UNBOUNDED_AS_OF], start_of_day)
    usage = materialize(_build_point_in_time_usage(tables, snapshots))
    is_unbounded_snapshot = col("as_of_date") == UNBOUNDED_AS_OF
    actuals = (
        usage.where(is_unbounded_snapshot & _ends_by_start_of(dataset_end))
        .selectExpr("payment_id", "hours_unbooked * price_per_hour_usd AS actual_usd")
        .where("actual_usd IS NOT NULL")
    )
    usage = usage.where(~is_unbounded_snapshot)
    open_cycles = usage.where("NOT is_closed").join(actuals, "payment_id")
    return _predict(
        open_cycles, compute_unrounded_cohort_rates(usage, snapshot_days), strategies
    )


def compute_control_totals(
    tables: Tables, snapshot_day: date, dataset_end: date = AS_OF
) -> DataFrame:
    """Return one row of control totals for a single snapshot of the rolling backtest."""
    validate_snapshot_days([snapshot_day], dataset_end)
    usage = measure_usage(
        Cycles.of(tables.payments), tables.lessons, lesson_count=count("*")
    )
    is_eligible = expr("is_known_student AND hours_purchased > 0")
    is_training = is_eligible & _ends_by_start_of(snapshot_day)
    is_scorable = (
        is_eligible & ~_ends_by_start_of(snapshot_day) & _ends_by_start_of(dataset_end)
    )
    totals = with_segments(usage, tables).agg(
        count("lesson_count").alias("cycles_with_bookings"),
        count_if(is_training).alias("training_cycles"),
        avg(when(is_training, float_divide("hours_unbooked", "hours_purchased"))).alias(
            "global_rate"
        ),
        count_if(is_scorable).alias("scorable_cycles"),
    )
    row_counts = (
        table.agg(count("*")).scalar().alias(name)
        for name, table in zip(("student_rows", "payment_rows", "lesson_rows"), tables)
    )
    return totals.select(*row_counts, "*")


def _ends_by_start_of(day: date) -> Column:
    return col("cycle_end_ts") <= timestamp_ntz_lit(start_of_day(day))


def _build_point_in_time_usage(tables: Tables, snapshots: Snapshots) -> DataFrame:
    """Build each snapshot's cycles and usage from the rows available at its cutoff."""
    payments = snapshots.repeat(tables.payments).where(
        "payment_ts <= cutoff_ts AND loaded_ts <= cutoff_ts"
    )
    cycles = Cycles.of(payments, scenario=["snapshot_no"]).where("hours_purchased > 0")
    lessons = tables.lessons.withColumn("known_ts", greatest("booking_ts", "loaded_ts"))
    totals = cycles.with_totals(lessons, hours_seen=snapshots.hours_seen("known_ts"))
    students = tables.students.select("student_id", *COHORT_KEYS, "loaded_ts")
    # A snapshot excludes later lessons, so a closed cycle's remaining hours are its unbooked hours.
    hours_remaining = remaining_hours("hours_booked_to_as_of_date").cast("double")
    return (
        join_by_student(
            with_snapshot_state(snapshots.label(totals)), students, tables.payments
        )
        .where("loaded_ts <= cutoff_ts")
        .select(
            "as_of_date",
            "payment_id",
            "cycle_end_ts",
            "is_closed",
            "hours_purchased",
            col("price_per_hour_usd").cast("double"),
            hours_remaining.alias("hours_unbooked"),
            hours_remaining.alias("hours_remaining"),
            *COHORT_KEYS,
        )
    )


def _predict(
    open_cycles: DataFrame, rates: DataFrame, strategies: Sequence[str]
) -> DataFrame:
    """Add `estimated_usd`, its signed `err` and its `abs_err`, once per strategy."""
    with_rates = with_cohort_rates(open_cycles, rates).where("global_rate IS NOT NULL")
    estimate = col("price_per_hour_usd") * capped_estimated_hours(col("unbooked_rate"))
    error = expr("estimated_usd - actual_usd")
    return (
        explode_strategies(with_rates, strategies)
        .withColumn("estimated_usd", estimate)
        .withColumn("err", when(F.abs(error) < ERROR_FLOOR_USD, 0.0).otherwise(error))
        .withColumn("abs_err", F.abs("err"))
    )
