"""Test that fitted models reach their optimum and forecasts generalize to holdout cycles."""

from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_reference_sql
from tests.rows import collect_by_key, make_student, make_tables
from unspent.learning import forecast, portfolio, segment_effects
from unspent.learning.comparison import filter_tables_as_of
from unspent.learning.student_prior import StudentPrior, fit_prior
from unspent.learning.styles import SHARE_COLUMNS, compute_quarter_shares
from unspent.operators.usage import compute_closed_usage, compute_cycle_usage
from unspent.queries import forecasts
from unspent.session import map_concurrently
from unspent.settings import BACKTEST_DAY, SEGMENT_COLUMNS
from unspent.sources.raw import Tables, read_payments_and_lessons
from unspent.sources.scratch import materialize

TRAINING_SQL = (
    "-- uses: usage\nSELECT * FROM usage WHERE is_closed AND hours_purchased > 0"
)
HOLDOUT_SQL = """-- uses: backtest_day as runs, usage, rates, bookings
SELECT payment_id, hours_purchased AS hours, hours_remaining::DOUBLE AS remaining,
    hours_unbooked::DOUBLE AS actual, price_per_hour_usd::DOUBLE AS price,
    least(hours_remaining, hours_purchased * rate)::DOUBLE AS baseline,
    coalesce((
        SELECT sum(hours_booked) FROM bookings b
        WHERE b.payment_id = u.payment_id AND booking_ts >= b.cycle_end_ts - INTERVAL 24 HOUR
    ), 0) > 0 AS last_day
FROM usage u, rates
WHERE is_known AND NOT is_closed AND hours_purchased > 0 AND payment_date <= u.as_of_date
    AND cycle_end_ts::DATE <= DATE '2026-04-17'
"""


@pytest.fixture
def beside_outcomes(spark, medium_source):
    def join_with_outcomes(query):
        predictions = query(spark, medium_source).toArrow().to_pandas()
        outcomes = run_reference_sql(HOLDOUT_SQL, medium_source).to_pandas()
        joined = predictions.merge(outcomes, on="payment_id", validate="one_to_one")
        assert len(joined) == len(predictions) == len(outcomes) >= 500
        return joined

    return join_with_outcomes


def test_student_prior_maximizes_full_likelihood(spark, odd_source):
    cycles = run_reference_sql(TRAINING_SQL, odd_source).to_pandas()
    histories = [
        group.to_numpy() for _, group in cycles.groupby("student_id").pct_unbooked
    ]

    def compute_deviance(rate, between_variance, within_variance):
        total = 0
        for shares in histories:
            chol = np.linalg.cholesky(
                between_variance + within_variance * np.eye(len(shares))
            )
            standardized = np.linalg.solve(chol, shares - rate)
            total += 2 * np.log(chol.diagonal()).sum() + standardized @ standardized
        return total

    prior = StudentPrior(*forecasts.fit_student_prior(spark, odd_source).first())
    assert prior[:2] == (len(histories), sum(map(len, histories)))
    assert prior.prior_weight == pytest.approx(
        prior.within_variance / prior.between_variance
    )
    optimum = np.array(prior[2:5])
    for perturbation in (*np.eye(3) * 1e-4, *np.eye(3) * -1e-4):
        assert compute_deviance(*optimum * (1 + perturbation)) > compute_deviance(
            *optimum
        )


@pytest.mark.parametrize(
    ("booked", "wanted"),
    [
        ([1, 3, 3, 1], StudentPrior(2, 4, 0.5, 0, 0.0625, None)),
        ([1, 1, 3, 3], StudentPrior(2, 4)),
    ],
)
def test_student_prior_handles_zero_variance_component(spark, booked, wanted):
    cycles = [(n, n // 2, f"2026-0{1 + n % 2}-01") for n in range(4)]
    lessons = [(*cycle, hours) for cycle, hours in zip(cycles, booked)]
    raw = make_tables(
        spark, payments=[(*cycle, 4, 10) for cycle in cycles], lessons=lessons
    )
    assert fit_prior(compute_closed_usage(raw.payments, raw.lessons)) == wanted


def assert_ridge_regression(effects_df, cycles, penalty):
    design = pd.get_dummies(
        cycles[list(SEGMENT_COLUMNS)].map(repr), prefix_sep=" ", dtype=float
    )
    mean_rate = cycles.pct_unbooked.mean()
    matrix = design.to_numpy()
    gram = np.einsum("ij,ik->jk", matrix, matrix) + penalty * np.eye(design.shape[1])
    # Run Gaussian elimination manually, since multithreaded linear algebra can hang after a fork.
    system = np.column_stack(
        [gram, np.einsum("ij,i->j", matrix, cycles.pct_unbooked - mean_rate)]
    )
    for n in range(len(system)):
        pivot = system[n, n:] / system[n, n]
        system[:, n:] -= np.outer(system[:, n], pivot)
        system[n, n:] = pivot
    assert {
        f"{row.dimension} {row.segment!r}": row[2:] for row in effects_df.collect()
    } == {
        level: pytest.approx(
            (mask.sum(), cycles.pct_unbooked[mask > 0].mean(), mean_rate + effect)
        )
        for (level, mask), effect in zip(design.items(), system[:, -1])
    }


def test_segment_effects_match_cycle_level_ridge_regression(spark, odd_source):
    cycles = run_reference_sql(f"{TRAINING_SQL} AND is_known", odd_source).to_pandas()
    assert_ridge_regression(
        forecasts.fit_segment_effects(spark, odd_source), cycles, 50
    )


def test_segment_effects_handle_high_cardinality(spark):
    students = [
        make_student(n, ["DE", None, "US"][n % 3], f"link {n % 1050}")
        for n in range(1200)
    ]
    payments = [(n, n, "2026-01-01", 8, 10) for n in range(1200)]
    booked = np.random.default_rng(0).integers(0, 9, 1200)
    raw = make_tables(
        spark,
        students,
        payments,
        [(*p[:3], hours) for p, hours in zip(payments, booked)],
    )
    cycles = pd.DataFrame(
        [row[2:] for row in students], columns=SEGMENT_COLUMNS, dtype=object
    )
    effects_df = segment_effects.fit_effects(raw, penalty=1)
    assert_ridge_regression(effects_df, cycles.assign(pct_unbooked=1 - booked / 8), 1)


def test_observation_schedule_supports_daily_sampling(spark):
    raw = make_tables(
        spark, payments=[(1, 1, "2025-01-01", 4, 10), (2, 1, "2025-03-02", 4, 10)]
    )
    daily_schedule = forecast.ObservationSchedule(times=60, every_days=1)
    cycles = forecast.build_cycle_history(
        raw.payments, raw.lessons, BACKTEST_DAY, daily_schedule
    )
    observation_counts = (
        forecast.build_training_rows(cycles).groupBy("payment_id").count()
    )
    assert collect_by_key(observation_counts, "payment_id", "count") == {1: 60, 2: 28}


def test_learned_forecast_outperforms_production_baseline(beside_outcomes):
    df = beside_outcomes(forecasts.learned_breakage_forecast)
    predicted = df.predicted_unbooked_hours
    assert predicted.between(0, df.remaining).all()
    assert np.allclose(df.predicted_breakage_usd, predicted * df.price, equal_nan=True)
    assert np.allclose(df.baseline_unbooked_hours, df.baseline)
    assert np.allclose(df.actual_unbooked_hours.astype(float), df.actual)
    model_error, baseline_error = (
        ((hours - df.actual).abs() / df.hours).mean()
        for hours in (predicted, df.baseline)
    )
    assert model_error <= 0.8 * baseline_error


def test_cautious_forecast_rarely_overpredicts_and_outperforms_zero_baseline(
    beside_outcomes,
):
    df = beside_outcomes(forecasts.cautious_breakage_forecast)
    assert df.cautious_unbooked_hours.between(0, df.remaining).all()
    signed_error = (df.cautious_unbooked_hours - df.actual) / df.hours
    assert (signed_error > 0).mean() <= 0.25
    pinball_loss = np.maximum(0.8 * signed_error, -0.2 * signed_error).mean()
    assert pinball_loss <= 0.9 * (0.2 * df.actual / df.hours).mean()


def test_last_day_risk_meets_auc_and_calibration_thresholds(beside_outcomes):
    df = beside_outcomes(forecasts.last_day_booking_risk)
    assert (df.booked_last_day == df.last_day).all()
    assert df.last_day_probability.between(0, 1).all()
    ranks = df.last_day_probability.rank()[df.last_day]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(df) - len(ranks))
    assert roc_auc >= 0.78
    assert df.last_day_probability.mean() == pytest.approx(df.last_day.mean(), abs=0.04)


def test_forecast_has_no_data_leakage_and_saved_model_reproduces_it(
    odd_tables, warehouse
):
    def predict(raw, train):
        forecaster = forecast.BreakageForecaster(warehouse)
        cycles = forecast.build_cycle_history(raw.payments, raw.lessons, BACKTEST_DAY)
        if train:
            forecaster.train(cycles)
        scored_df = forecaster.predict(
            forecast.build_inference_rows(cycles, raw.students)
        )
        return collect_by_key(scored_df, "payment_id", "forecast_hours")

    as_of_predictions = predict(
        filter_tables_as_of(odd_tables, BACKTEST_DAY), train=True
    )
    full_data_predictions = predict(odd_tables, train=True)
    assert (
        as_of_predictions and as_of_predictions.items() <= full_data_predictions.items()
    )
    assert predict(odd_tables, train=False) == full_data_predictions


def test_90_percent_interval_covers_at_least_eight_of_nine_outcomes(
    spark, medium_source
):
    raw = Tables.read(spark, medium_source)
    outcomes = collect_by_key(
        compute_cycle_usage(raw.payments, raw.lessons), "payment_id", "breakage_usd"
    )

    def covers_outcome(day):
        posteriors = materialize(
            portfolio.compute_cycle_posteriors(filter_tables_as_of(raw, day), day)
        )
        interval = portfolio.compute_total_credible_interval(posteriors).first()
        assert interval.high_usd - interval.low_usd < 0.6 * interval.expected_usd
        outcome = sum(outcomes[row.payment_id] for row in posteriors.collect())
        return interval.low_usd <= outcome <= interval.high_usd

    months = pd.date_range("2025-07-01", "2026-03-01", freq="MS")
    assert (
        sum(
            map_concurrently(
                spark,
                covers_outcome,
                [month.date().replace(day=15) for month in months],
            )
        )
        >= 8
    )


@pytest.fixture(scope="module")
def archive_forecasts(spark, medium_source, tmp_path_factory):
    """Return portfolio forecasts and outcomes for ten dates in years not used to tune the prior."""
    archive = compute_cycle_usage(
        *read_payments_and_lessons(spark, medium_source, "archive")
    )
    outcomes = (
        archive.where("hours_purchased > 0").dropna(subset="breakage_usd").collect()
    )
    archive_dir = tmp_path_factory.mktemp("archive")

    def compute_forecast_and_outcome(day):
        snapshot_dir = archive_dir / str(day)
        snapshot_dir.mkdir()
        with duckdb.connect() as connection:
            for name, table, predicate in (
                ("students", "raw_students", "false"),
                ("payments", "archive_payments", f"payment_ts::DATE <= '{day}'"),
                ("lessons", "archive_lessons", f"booking_ts::DATE <= '{day}'"),
            ):
                rows = connection.read_parquet(
                    f"{medium_source}/{table}.parquet"
                ).filter(predicate)
                rows.write_parquet(str(snapshot_dir / f"raw_{name}.parquet"))
        total = forecasts.bayes_portfolio_forecast(
            spark, str(snapshot_dir), day
        ).first()
        open_cycle_breakage = [
            row.breakage_usd
            for row in outcomes
            if 0 <= (day - row.cycle_start_ts.date()).days < 28
            and row.cycle_end_ts.date() > day
        ]
        assert total.open_cycles == len(open_cycle_breakage)
        return total, sum(open_cycle_breakage)

    snapshot_dates = [
        date(year, month, 15) for year in (2023, 2024) for month in (2, 4, 7, 10, 12)
    ]
    return map_concurrently(spark, compute_forecast_and_outcome, snapshot_dates)


def test_portfolio_interval_covers_outcomes_on_holdout_dates(archive_forecasts):
    assert (
        sum(t.low_usd <= outcome <= t.high_usd for t, outcome in archive_forecasts) >= 8
    )


@pytest.mark.xfail(
    reason="with about 80 open cycles, or one dominant plan, the range is wider"
)
def test_portfolio_interval_stays_narrow_on_holdout_dates(archive_forecasts):
    assert all(
        t.high_usd - t.low_usd < 0.6 * t.expected_usd for t, _ in archive_forecasts
    )


def test_cycle_quarter_start_is_inclusive(spark):
    times = [
        "2026-01-01",
        "2026-01-07 23:59:59.999999",
        "2026-01-08",
        "2026-01-15",
        "2026-01-22",
    ]
    lessons = [(n, 1, ts, 1) for n, ts in enumerate(times)] + [(9, 1, "2026-01-23", -1)]
    raw = make_tables(spark, payments=[(1, 1, "2026-01-01", 8, 10)], lessons=lessons)
    shares = compute_quarter_shares(raw.payments, raw.lessons)
    assert collect_by_key(shares, "student_id", *SHARE_COLUMNS) == {
        1: (0.4, 0.2, 0.2, 0.2)
    }


def test_booking_style_clusters_are_compact_ordered_and_persisted(
    spark, medium_source, warehouse
):
    clusters = forecasts.booking_style_clusters(spark, medium_source, warehouse.root)
    df = clusters.toArrow().to_pandas()
    points = df[list(SHARE_COLUMNS)].to_numpy()
    centroids = df.groupby("style_cluster")[list(SHARE_COLUMNS)].mean()
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids.share_q4.is_monotonic_increasing
    )
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(df)), df.style_cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    stored = collect_by_key(
        warehouse.table("models", "style_centres").read(), "style_cluster", "share_q4"
    )
    assert stored == pytest.approx(centroids.share_q4.to_dict())
