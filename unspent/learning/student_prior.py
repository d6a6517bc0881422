"""Bayesian shrinkage of per-student rates towards the global rate, and prior weight estimation."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, var_pop

from unspent.functions.amounts import zero_if_null, least_or_null
from unspent.operators.joins import join_by_student
from unspent.operators.rates import training_cycles, with_global_rate
from unspent.operators.usage import remaining_hours
from unspent.sources.scratch import materialize

# Initial search grid for the ratio of between-student to within-student variance.
VARIANCE_RATIOS = np.concatenate([[0.0], np.logspace(-10, 24, 681)])


class StudentPrior(NamedTuple):
    """Fitted random-effects model: cycle share = `prior_rate` + student effect + noise.

    `prior_weight` is the cycle count at which a student's mean has the same weight as the prior.
    The fitted values are None if no student has two distinct shares.
    """

    student_count: int
    cycle_count: int
    prior_rate: float | None = None
    between_variance: float | None = None
    within_variance: float | None = None
    prior_weight: float | None = None


def aggregate_student_histories(usage: DataFrame) -> DataFrame:
    """Count each student's training cycles and sum their unbooked shares."""
    return (
        training_cycles(usage)
        .groupBy("student_id")
        .agg(
            count("*").alias("history_cycles"),
            F.sum("pct_unbooked").cast("double").alias("history_shares"),
        )
    )


def bayes_estimate(
    usage: DataFrame, students: DataFrame, prior_weight: float = 2
) -> DataFrame:
    """Estimate breakage for known students' open cycles using per-student posterior rates.

    The rate is the mean share over the student's closed cycles plus `prior_weight`
    pseudo-observations at the global rate. `usage` should already be materialized.
    """
    if prior_weight <= 0:
        raise ValueError(f"the prior must weigh more than 0 cycles, not {prior_weight}")
    histories = students.select("student_id").join(
        aggregate_student_histories(usage), "student_id", "left"
    )
    cycle_count = zero_if_null("history_cycles")
    prior_shares = col("unbooked_rate").cast("double") * prior_weight
    rate = (prior_shares + zero_if_null("history_shares")) / (
        cycle_count + prior_weight
    )
    remaining = remaining_hours("hours_booked_to_as_of_date").cast("double")
    unbooked_hours = least_or_null(remaining, col("hours_purchased") * rate)
    open_cycles = with_global_rate(usage).where("NOT is_closed AND hours_purchased > 0")
    return join_by_student(open_cycles, materialize(histories), usage).select(
        "payment_id",
        "student_id",
        cycle_count.alias("history_cycles"),
        rate.alias("posterior_rate"),
        unbooked_hours.alias("estimated_unbooked_hours"),
        (unbooked_hours * col("price_per_hour_usd")).alias("estimated_breakage_usd"),
    )


def fit_prior(usage: DataFrame) -> StudentPrior:
    """Fit the model by maximum likelihood, assuming normally distributed effects and noise.

    Spark computes a few sufficient statistics per history length. With n cycles there are fewer
    than sqrt(2n) distinct lengths, so the search is cheap enough to run on the driver.
    """
    share = col("pct_unbooked").cast("double")
    stats = (
        training_cycles(usage)
        .where("student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(
            count("*").alias("cycles"),
            avg(share).alias("own_rate"),
            var_pop(share).alias("own_variance"),
            (F.min(share) < F.max(share)).alias("varies"),
        )
        .groupBy("cycles")
        .agg(
            count("*").alias("students"),
            avg("own_rate").alias("rate"),
            var_pop("own_rate").alias("spread"),
            expr("sum(IF(varies, own_variance * cycles, 0)) AS within_squares"),
        )
        .toArrow()
        .to_pandas()
    )
    student_count = int(stats.students.sum())
    cycle_count = int((stats.students * stats.cycles).sum())
    if not stats.within_squares.any():
        return StudentPrior(student_count, cycle_count)
    ratio = _optimize_variance_ratio(stats)
    fit = _compute_profile_likelihood(stats, ratio)
    weight = 1 / ratio if ratio else None
    return StudentPrior(
        student_count, cycle_count, fit.rate, ratio * fit.within, fit.within, weight
    )


class _ProfileLikelihood(NamedTuple):
    rate: float
    within: float
    deviance: float
    slope: float


def _compute_profile_likelihood(
    stats: pd.DataFrame, ratio: float
) -> _ProfileLikelihood:
    """Fit the rate and noise variance at a fixed variance ratio, with the deviance and its slope."""
    n, student_counts, means, variances, within_squares = (
        stats[name].to_numpy(float)
        for name in ("cycles", "students", "rate", "spread", "within_squares")
    )
    precision = n / (1 + n * ratio)
    rate = np.average(means, weights=student_counts * precision)
    between_squares = student_counts * (variances + (means - rate) ** 2)
    within_var = (within_squares.sum() + precision @ between_squares) / (
        student_counts @ n
    )
    deviance = (student_counts @ n) * math.log(within_var) + student_counts @ np.log1p(
        n * ratio
    )
    slope = student_counts @ precision - precision**2 @ between_squares / within_var
    return _ProfileLikelihood(
        float(rate), float(within_var), float(deviance), float(slope)
    )


def _optimize_variance_ratio(stats: pd.DataFrame) -> float:
    """Grid search the deviance, which can have several local minima, then bisect on its slope."""
    best_idx = int(
        np.argmin(
            [
                _compute_profile_likelihood(stats, ratio).deviance
                for ratio in VARIANCE_RATIOS
            ]
        )
    )
    low, high = VARIANCE_RATIOS.take([best_idx - 1, best_idx + 1], mode="clip")
    if _compute_profile_likelihood(stats, low).slope >= 0:
        return float(low)
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _compute_profile_likelihood(stats, mid).slope < 0
            else (low, mid)
        )
    return float(high)
