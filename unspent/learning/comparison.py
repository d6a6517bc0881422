"""Backtest alternative estimators against the production formula."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from unspent.functions.amounts import float_divide
from unspent.learning.pace import pace_aware_estimate, compute_daily_usage
from unspent.learning.student_prior import bayes_estimate
from unspent.operators.backtest import validate_snapshot_days
from unspent.operators.mart import compute_estimated_breakage, with_rate_and_segments
from unspent.operators.scorecards import score
from unspent.operators.usage import compute_closed_usage, is_on_or_before
from unspent.settings import AS_OF
from unspent.sources.raw import Tables


def filter_tables_as_of(tables: Tables, as_of: date) -> Tables:
    """Return the tables with payments and lessons dated after `as_of` filtered out."""
    return tables._replace(
        payments=tables.payments.where(is_on_or_before("payment_ts", as_of)),
        lessons=tables.lessons.where(is_on_or_before("booking_ts", as_of)),
    )


def compare_estimators(
    tables: Tables, as_of: date, dataset_end: date = AS_OF
) -> DataFrame:
    """Evaluate each estimator on the cycles open on `as_of`, excluding later rows from its input.

    Only cycles that have hours, a price and a known student and closed by `dataset_end` are scored.
    An `estimate_ratio` above 1 means that revenue would have been overstated.
    """
    validate_snapshot_days([as_of], dataset_end)
    snapshot = filter_tables_as_of(tables, as_of)
    usage = compute_daily_usage(snapshot.payments, snapshot.lessons, as_of)
    estimates_by_name = {
        "production": compute_estimated_breakage(
            with_rate_and_segments(usage, snapshot)
        ),
        "pace_aware": pace_aware_estimate(usage, snapshot.students),
        "student_prior": bayes_estimate(usage, snapshot.students),
    }
    estimates = (
        df.selectExpr(f"'{name}' AS estimator", "payment_id", "estimated_breakage_usd")
        for name, df in estimates_by_name.items()
    )
    actuals = compute_closed_usage(
        tables.payments, tables.lessons, dataset_end
    ).selectExpr("payment_id", "double(breakage_usd) AS actual_usd")
    errors = (
        reduce(DataFrame.unionByName, estimates)
        .withColumnRenamed("estimated_breakage_usd", "estimated_usd")
        .where("estimated_usd IS NOT NULL")
        .join(actuals, "payment_id")
        .withColumn("abs_err", expr("abs(estimated_usd - actual_usd)"))
    )
    return score(errors, "estimator").withColumn(
        "estimate_ratio", float_divide("total_estimated_usd", "total_actual_usd")
    )
