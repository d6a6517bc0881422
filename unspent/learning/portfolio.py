"""Credible interval for the total breakage across all open cycles.

Each cycle's final unbooked share is modeled as a normal distribution, estimated in three steps:

1. The prior mean is the student's cohort rate, shrunk towards the global rate.
2. The student's closed cycles update the prior, using the variances estimated by `fit_prior`.
3. Bookings to date update it again. The likelihood is fitted on closed cycles, relating the share
   still unbooked on each cycle day to the final unbooked share.

Per-student errors largely cancel in the total, but holidays and seasonality affect all students.
This common shock applies to future bookings, so none of the three steps reduces it. Its volatility
is estimated from past months and dominates the interval width for a large portfolio.
"""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    var_pop,
)

from unspent.functions.amounts import float_divide, zero_if_null
from unspent.functions.times import truncate_to_month
from unspent.learning.pace import (
    days_elapsed,
    replay_closed_cycles,
    compute_daily_usage,
)
from unspent.learning.student_prior import (
    StudentPrior,
    fit_prior,
    aggregate_student_histories,
)
from unspent.operators.joins import join_salted
from unspent.operators.rates import training_cycles
from unspent.operators.usage import remaining_hours
from unspent.settings import AS_OF
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

COHORT_COLUMNS = ["persona", "acquisition_channel"]
# Cycle count at which a cohort's mean has the same weight as the global rate.
COHORT_PRIOR_CYCLES = 50
# Prior standard deviation of the monthly mean share, and the prior's weight in months.
PRIOR_VOLATILITY = 0.05
PRIOR_VOLATILITY_MONTHS = 3
# Without history, assume a uniform share: mean 1/2 and variance 1/12, split evenly into
# between-student and within-student variance.
UNINFORMATIVE_PRIOR = StudentPrior(0, 0, 1 / 2, 1 / 24, 1 / 24, 1)


def compute_cycle_posteriors(
    tables: Tables, as_of: date = AS_OF, prior_volatility: float = PRIOR_VOLATILITY
) -> DataFrame:
    """Compute the posterior for each open cycle that has hours and a price.

    `share_mean` and `share_sd` describe the final unbooked share, which is capped at
    `remaining_share`. `common_sd` is the monthly volatility common to all students. Its estimate
    starts at `prior_volatility` and gives the data more weight as months accumulate.
    """
    usage = compute_daily_usage(tables.payments, tables.lessons, as_of)
    fitted_prior = fit_prior(usage)
    prior = UNINFORMATIVE_PRIOR if fitted_prior.prior_rate is None else fitted_prior
    cycle_priors = _with_student_prior(usage, tables.students, prior)

    gain = zero_if_null(
        float_divide("slope * variance", "slope * slope * variance + noise")
    )
    residual = zero_if_null("remaining_share - intercept - slope * mean")
    # Fraction of the prior variance left after conditioning on bookings to date.
    variance_factor = 1 - gain * zero_if_null("slope")
    mean = greatest(lit(0.0), least(col("mean") + gain * residual, "remaining_share"))
    # Upper bound on the variance of any distribution on [0, remaining_share] with this mean.
    max_variance = mean * (col("remaining_share") - mean)
    return (
        cycle_priors.withColumns(
            {
                "days_elapsed": days_elapsed(),
                "remaining_share": float_divide(
                    remaining_hours("hours_booked_to_as_of_date"), "hours_purchased"
                ),
            }
        )
        .join(broadcast(_fit_daily_likelihood(usage)), "days_elapsed", "left")
        .select(
            "payment_id",
            "student_id",
            expr("double(hours_purchased) * price_per_hour_usd AS prepaid_usd"),
            "remaining_share",
            mean.alias("share_mean"),
            sqrt(least(col("variance") * F.abs(variance_factor), max_variance)).alias(
                "share_sd"
            ),
            least(
                "remaining_share", _estimate_monthly_volatility(usage, prior_volatility)
            ).alias("common_sd"),
        )
    )


def compute_total_credible_interval(
    posteriors: DataFrame, credibility: float = 0.9
) -> DataFrame:
    """Return one row with the expected total breakage and its central credible interval.

    `posteriors` is the output of `compute_cycle_posteriors`. Errors across a student's cycles are
    treated as perfectly correlated, a conservative assumption that widens the interval.
    """
    student_totals = posteriors.groupBy("student_id").agg(
        count("*").alias("cycles"),
        F.sum("prepaid_usd").alias("prepaid"),
        expr("sum(greatest(0, prepaid_usd * remaining_share)) AS most"),
        expr("sum(least(0, prepaid_usd * remaining_share)) AS fewest"),
        expr("sum(prepaid_usd * share_mean) AS expected"),
        expr("sum(prepaid_usd * share_sd) AS own_sd"),
        expr("sum(prepaid_usd * common_sd) AS common_sd"),
    )
    expected = zero_if_null("sum(expected)")
    total_sd = zero_if_null("sqrt(sum(own_sd * own_sd) + pow(sum(common_sd), 2))")
    margin = total_sd * NormalDist().inv_cdf((1 + credibility) / 2)
    return student_totals.agg(
        zero_if_null("sum(cycles)").alias("open_cycles"),
        zero_if_null("sum(prepaid)").alias("prepaid_usd"),
        expected.alias("expected_usd"),
        total_sd.alias("sd_usd"),
        lit(credibility).alias("credibility"),
        greatest(expected - margin, F.sum("fewest")).alias("low_usd"),
        least(expected + margin, F.sum("most")).alias("high_usd"),
    )


def _with_student_prior(
    usage: DataFrame, students: DataFrame, prior: StudentPrior
) -> DataFrame:
    """Return open cycles with the prior `mean` and `variance` of their share, before bookings."""
    histories = materialize(
        students.select("student_id", *COHORT_COLUMNS).join(
            aggregate_student_histories(usage), "student_id", "full"
        )
    )
    shares = (
        zero_if_null("sum(history_shares)") + prior.prior_rate * COHORT_PRIOR_CYCLES
    )
    cycles = zero_if_null("sum(history_cycles)") + COHORT_PRIOR_CYCLES
    cohort_rates = materialize(
        histories.groupBy(COHORT_COLUMNS).agg((shares / cycles).alias("cohort_rate"))
    )

    between_var = prior.between_variance
    within_var = prior.within_variance
    prior_mean = coalesce("cohort_rate", lit(prior.prior_rate))
    total_weight = zero_if_null("history_cycles") * between_var + within_var
    mean = (
        prior_mean * within_var + zero_if_null("history_shares") * between_var
    ) / total_weight
    open_cycles = usage.where("NOT is_closed AND price_per_hour_usd IS NOT NULL")
    open_cycles = materialize(join_salted(open_cycles, histories, "student_id", "left"))
    return join_salted(open_cycles, cohort_rates, COHORT_COLUMNS, "left").withColumns(
        {"mean": mean, "variance": within_var + between_var * within_var / total_weight}
    )


def _fit_daily_likelihood(usage: DataFrame) -> DataFrame:
    """Regress remaining share on final share per cycle day. `noise` is the residual variance."""
    remaining = expr("hours_remaining / hours_purchased")
    final = expr("hours_unbooked / hours_purchased")
    return (
        replay_closed_cycles(usage)
        .groupBy("days_elapsed")
        .agg(
            regr_slope(remaining, final).alias("slope"),
            regr_intercept(remaining, final).alias("intercept"),
            (var_pop(remaining) * (1 - regr_r2(remaining, final))).alias("noise"),
        )
    )


def _estimate_monthly_volatility(usage: DataFrame, prior_sd: float) -> Column:
    """Estimate the standard deviation of monthly mean shares, shrunk towards `prior_sd`."""
    monthly_rates = (
        training_cycles(usage)
        .groupBy(truncate_to_month("cycle_end_ts"))
        .agg(count("*").alias("n"), expr("avg(double(pct_unbooked)) AS rate"))
    )
    variance = "sum(n * rate * rate) / sum(n) - pow(sum(n * rate) / sum(n), 2)"
    sum_squares = (
        expr(f"greatest(0, {variance}) * count(*)")
        + prior_sd**2 * PRIOR_VOLATILITY_MONTHS
    )
    return monthly_rates.select(
        sqrt(sum_squares / (count("*") + PRIOR_VOLATILITY_MONTHS))
    ).scalar()
