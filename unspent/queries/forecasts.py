"""Queries for alternative breakage estimators and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from unspent.learning import (
    comparison,
    forecast,
    lifetime,
    pace,
    portfolio,
    segment_effects,
    student_prior,
    styles,
)
from unspent.operators.backtest import validate_snapshot_days
from unspent.operators.usage import (
    is_closed_by,
    compute_closed_usage,
    compute_cycle_usage,
    materialize_usage,
)
from unspent.settings import AS_OF, BACKTEST_DAY
from unspent.sources.raw import Tables, read_payments_and_lessons
from unspent.sources.warehouse import Warehouse

# The conservative forecast aims to overestimate at most this fraction of cycles.
CAUTIOUS_QUANTILE = 0.2


def pace_aware_estimate(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate active cycles using the historical breakage rate of remaining hours by cycle day."""
    students_df, payments_df, lessons_df = Tables.read(spark, source)
    return pace.pace_aware_estimate(
        pace.compute_daily_usage(payments_df, lessons_df, as_of), students_df
    )


def bayes_student_estimate(
    spark: SparkSession, source: str, prior_weight: float = 2, as_of: date = AS_OF
) -> DataFrame:
    """Estimate open cycles using a global-rate prior updated with each student's closed cycles."""
    students_df, payments_df, lessons_df = Tables.read(spark, source)
    usage_df = materialize_usage(compute_cycle_usage(payments_df, lessons_df, as_of))
    return student_prior.bayes_estimate(usage_df, students_df, prior_weight)


def estimator_comparison(
    spark: SparkSession,
    source: str,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Score the production, pace-aware and per-student estimators on a historical snapshot."""
    return comparison.compare_estimators(Tables.read(spark, source), as_of, dataset_end)


def fit_student_prior(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit the prior that weights a student's own history against the global rate."""
    prior = student_prior.fit_prior(
        compute_closed_usage(*read_payments_and_lessons(spark, source), as_of)
    )
    prior_columns = (
        lit(value).cast("bigint" if name.endswith("_count") else "double").alias(name)
        for name, value in prior._asdict().items()
    )
    return spark.range(0, 1, 1, 1).select(*prior_columns)


def bayes_portfolio_forecast(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    prior_swing: float = portfolio.PRIOR_VOLATILITY,
) -> DataFrame:
    """Forecast expected total breakage across all open cycles, with a 90% credible interval."""
    posteriors = portfolio.compute_cycle_posteriors(
        Tables.read(spark, source), as_of, prior_swing
    )
    return portfolio.compute_total_credible_interval(posteriors).select(
        lit(as_of).alias("as_of_date"), "*"
    )


def fit_segment_effects(
    spark: SparkSession, source: str, penalty: float = 50, as_of: date = AS_OF
) -> DataFrame:
    """Fit the separate effects of country, channel, persona and subject on the unbooked rate."""
    return segment_effects.fit_effects(Tables.read(spark, source), penalty, as_of)


def lifetime_breakage_by_state(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute expected one-year breakage per subscriber, by persona and current usage band."""
    return lifetime.lifetime_breakage(Tables.read(spark, source), as_of=as_of)


def booking_style_clusters(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Cluster students into early, steady and late bookers."""
    quarter_shares_df = styles.compute_quarter_shares(
        *read_payments_and_lessons(spark, source), as_of
    )
    return styles.cluster_booking_styles(quarter_shares_df, Warehouse.at(spark, target))


def learned_breakage_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
    observing: forecast.ObservationSchedule = forecast.ObservationSchedule(),
) -> DataFrame:
    """Return model-predicted, baseline and actual unbooked hours for a historical snapshot."""
    forecaster = forecast.BreakageForecaster(Warehouse.at(spark, target))
    inference_df = _train(forecaster, spark, source, as_of, dataset_end, observing)
    return forecaster.predict(inference_df).selectExpr(
        "payment_id",
        "forecast_hours AS predicted_unbooked_hours",
        "forecast_usd AS predicted_breakage_usd",
        "baseline_unbooked_hours",
        "hours_unbooked AS actual_unbooked_hours",
    )


def cautious_breakage_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
    observing: forecast.ObservationSchedule = forecast.ObservationSchedule(),
) -> DataFrame:
    """Return a conservative, low-quantile forecast and the actuals for a historical snapshot."""
    forecaster = forecast.BreakageForecaster(Warehouse.at(spark, target))
    inference_df = _train(forecaster, spark, source, as_of, dataset_end, observing)
    return forecaster.predict(inference_df, CAUTIOUS_QUANTILE).selectExpr(
        "payment_id",
        "forecast_hours AS cautious_unbooked_hours",
        "forecast_usd AS cautious_breakage_usd",
        "hours_unbooked AS actual_unbooked_hours",
    )


def last_day_booking_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = BACKTEST_DAY,
    dataset_end: date = AS_OF,
    observing: forecast.ObservationSchedule = forecast.ObservationSchedule(),
) -> DataFrame:
    """Return the last-day booking probability and actual outcome of cycles active on `as_of`."""
    model = forecast.LastDayRisk(Warehouse.at(spark, target))
    inference_df = _train(model, spark, source, as_of, dataset_end, observing)
    return model.predict(inference_df).select(
        "payment_id", "student_id", "last_day_probability", "booked_last_day"
    )


def _train(
    model: forecast.BreakageForecaster | forecast.LastDayRisk,
    spark: SparkSession,
    source: str,
    day: date,
    dataset_end: date,
    observing: forecast.ObservationSchedule,
) -> DataFrame:
    """Train on data as of `day`; return the cycles active then that closed by `dataset_end`."""
    validate_snapshot_days([day], dataset_end)
    tables = Tables.read(spark, source)
    cycle_history = forecast.build_cycle_history(
        tables.payments, tables.lessons, day, observing
    )
    model.train(cycle_history)
    return forecast.build_inference_rows(cycle_history, tables.students).where(
        is_closed_by(dataset_end)
    )
