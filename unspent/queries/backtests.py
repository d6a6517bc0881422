"""Backtests and error analyses of the cohort strategies.

`as_of` is a single snapshot date, and `days` is a sequence of them. `dataset_end` is the last
complete day of data: cycles that end after it have no known outcome and are not scored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from unspent.functions.amounts import cast_to_doubles
from unspent.operators import backtest, scorecards
from unspent.operators.joins import join_known_students
from unspent.operators.rates import COHORT_KEYS, STRATEGIES, compute_exact_cohort_rates
from unspent.operators.usage import compute_closed_usage
from unspent.reports import backtest_studies
from unspent.settings import AS_OF, BACKTEST_DAY, BACKTEST_SNAPSHOTS
from unspent.sources.raw import Tables

Days = Sequence[date]


def cohort_rates(
    spark: SparkSession, source: str, as_of: date = BACKTEST_DAY
) -> DataFrame:
    """Compute unbooked rates at the specific, country and global cohort levels."""
    tables = Tables.read(spark, source)
    usage_df = join_known_students(
        compute_closed_usage(tables.payments, tables.lessons, as_of), tables
    )
    return compute_exact_cohort_rates(usage_df, [as_of]).select(
        "cohort_level",
        *COHORT_KEYS,
        "cycle_count",
        col("rate").cast("double").alias("avg_pct_unbooked"),
    )


def strategy_predictions(
    spark: SparkSession,
    source: str,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Return the three strategies' estimates and actual breakage for each cycle open on `as_of`."""
    predictions_df = backtest.backtest_single_day(
        Tables.read(spark, source), as_of, dataset_end
    )
    return predictions_df.withColumns(
        cast_to_doubles(*(f"{strategy}_estimated_usd" for strategy in STRATEGIES))
    )


def backtest_scorecard(
    spark: SparkSession,
    source: str,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Rank the three strategies by weighted absolute error for a single snapshot."""
    predictions_df = backtest.backtest_single_day(
        Tables.read(spark, source), as_of, dataset_end
    )
    return scorecards.build_day_scorecard(predictions_df)


def backtest_errors(
    spark: SparkSession,
    source: str,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Return the scorecard's detail rows: the estimate and error per strategy and cycle."""
    predictions_df = backtest.backtest_single_day(
        Tables.read(spark, source), as_of, dataset_end
    )
    return scorecards.compute_prediction_errors(predictions_df)


def started_cycles_scorecard(
    spark: SparkSession,
    source: str,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Build the scorecard, excluding cycles paid for after `as_of`."""
    tables = Tables.read(spark, source)
    predictions_df = backtest.backtest_single_day(
        tables, as_of, dataset_end, started_only=True
    )
    return scorecards.build_day_scorecard(predictions_df)


def rolling_backtest_predictions(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Compare each strategy's estimates with actual breakage at each snapshot (nine by default)."""
    return _run_rolling_backtest(spark, source, days, dataset_end).select(
        "as_of_date",
        "payment_id",
        "cohort_strategy",
        "estimated_usd",
        "actual_usd",
        "err",
        "abs_err",
    )


def rolling_backtest_by_snapshot(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Score each strategy per snapshot to show whether the best strategy changes over time."""
    return scorecards.build_snapshot_scorecard(
        _run_rolling_backtest(spark, source, days, dataset_end)
    )


def rolling_backtest_pooled(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Return each strategy's score pooled across all snapshots, best first."""
    return scorecards.build_pooled_scorecard(
        _run_rolling_backtest(spark, source, days, dataset_end)
    )


def backtest_run_counts(
    spark: SparkSession,
    source: str,
    as_of: date = date(2026, 2, 28),
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Compute a snapshot's control totals: input counts, training cycles, rate, scorable cycles."""
    return backtest.compute_control_totals(
        Tables.read(spark, source), as_of, dataset_end
    )


def point_in_time_backtest(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Score each strategy per snapshot, using only the rows ingested by the snapshot date."""
    predictions_df = backtest.point_in_time_backtest(
        Tables.read(spark, source), days, dataset_end
    )
    return scorecards.score(predictions_df, "as_of_date", "cohort_strategy")


def backtest_error_by_cycle_stage(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Aggregate backtest error by the cycle's stage on the snapshot date."""
    return backtest_studies.score_by_cycle_stage(
        _run_rolling_backtest(spark, source, days, dataset_end)
    )


def guard_effect_backtest(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Measure how much the high-utilization guard reduces the estimates and their error."""
    return backtest_studies.measure_guard_effect(
        _run_rolling_backtest(spark, source, days, dataset_end)
    )


def cohort_definition_search(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Grid-search all cohort definitions by pooled score, with and without a minimum size."""
    tables = Tables.read(spark, source)
    return backtest_studies.grid_search_cohorts(
        tables, snapshot_days=days, dataset_end=dataset_end
    )


def wape_confidence_intervals(
    spark: SparkSession,
    source: str,
    days: Days = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Bootstrap intervals for each strategy's pooled WAPE and its gap to the global baseline."""
    return backtest_studies.bootstrap_wape_intervals(
        _run_rolling_backtest(spark, source, days, dataset_end)
    )


def _run_rolling_backtest(
    spark: SparkSession, source: str, days: Days, dataset_end: date
) -> DataFrame:
    return backtest.rolling_backtest(Tables.read(spark, source), days, dataset_end)
