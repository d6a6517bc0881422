"""Error metrics for backtest predictions.

Error is the estimate minus the actual, so a positive error means overstated revenue. WAPE (weighted
absolute percentage error) is the sum of absolute errors divided by the sum of actuals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    rank,
)

from unspent.functions.amounts import (
    CENTS_TYPE,
    Expression,
    to_amount,
    as_column,
    float_divide,
    zero_if_null,
    divide_and_round,
)
from unspent.operators.rates import STRATEGIES

# Minimum WAPE denominator for the rolling scorecards, so that WAPE is never null.
WAPE_FLOOR_USD = 1e-9


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Unpivot `backtest_single_day` output to one row per cycle and strategy, with `error_usd`."""
    estimate_cols = [col(f"{name}_estimated_usd").alias(name) for name in STRATEGIES]
    unpivoted_df = predictions.unpivot(
        ["payment_id", "backtest_as_of_date", "actual_breakage_usd"],
        estimate_cols,
        "cohort_strategy",
        "estimated_usd",
    )
    return unpivoted_df.withColumn(
        "error_usd", to_amount("estimated_usd - actual_breakage_usd")
    )


def build_day_scorecard(predictions: DataFrame) -> DataFrame:
    """Score and rank the strategies from `backtest_single_day`. Only final metrics are rounded."""
    wape = divide_and_round("sum(abs(error_usd))", "sum(actual_breakage_usd)", 4)
    scores = (
        compute_prediction_errors(predictions)
        .groupBy("backtest_as_of_date", "cohort_strategy")
        .agg(
            count("*").alias("payment_count"),
            F.sum("estimated_usd").cast(CENTS_TYPE).alias("total_estimated_usd"),
            F.sum("actual_breakage_usd").cast(CENTS_TYPE).alias("total_actual_usd"),
            F.sum("error_usd").cast(CENTS_TYPE).alias("total_error_usd"),
            divide_and_round("sum(error_usd)", "count(error_usd)", 2).alias(
                "mean_error_usd"
            ),
            divide_and_round("sum(abs(error_usd))", "count(error_usd)", 2).alias(
                "mae_usd"
            ),
            wape.alias("wape"),
            count_if(col("error_usd") > 0).alias("overestimate_count"),
            count_if(col("error_usd") < 0).alias("underestimate_count"),
        )
    )
    rank_window = Window.partitionBy("backtest_as_of_date").orderBy(
        asc_nulls_last("wape")
    )
    ranked_df = scores.withColumn("strategy_rank", rank().over(rank_window))
    return ranked_df.orderBy("strategy_rank", "cohort_strategy")


def floored_wape(abs_error_sum: Expression, actual_sum: Expression) -> Column:
    """Compute WAPE from two sums, with the denominator floored at `WAPE_FLOOR_USD`."""
    return zero_if_null(abs_error_sum) / greatest(
        as_column(actual_sum), lit(WAPE_FLOOR_USD)
    )


def score(predictions: DataFrame, *keys: str) -> DataFrame:
    """Score rolling predictions grouped by `keys`. `wape` is null when the actuals sum to 0."""
    return predictions.groupBy(*keys).agg(
        *_total_aggregates(),
        float_divide("sum(abs_err)", "sum(actual_usd)").alias("wape"),
    )


def build_snapshot_scorecard(predictions: DataFrame) -> DataFrame:
    """Score each strategy at each snapshot of a rolling backtest."""
    return predictions.groupBy("as_of_date", "cohort_strategy").agg(
        *_total_aggregates(), _wape(), _mean_error()
    )


def build_pooled_scorecard(predictions: DataFrame) -> DataFrame:
    """Score each strategy across snapshots, sorted by WAPE. A payment counts once per snapshot."""
    scores = predictions.groupBy("cohort_strategy").agg(
        *_total_aggregates(), _mean_error(), _wape()
    )
    return scores.orderBy("wape", "cohort_strategy")


def build_combined_scorecard(predictions: DataFrame) -> DataFrame:
    """Build the 'snapshot' and 'pooled' scorecards in a single pass, labeled by `scope`."""
    keys = ["as_of_date", "cohort_strategy"]
    scores = predictions.groupingSets([keys, ["cohort_strategy"]], *keys).agg(
        *_total_aggregates(), _mean_error(), _wape()
    )
    return scores.selectExpr(
        "IF(as_of_date IS NULL, 'pooled', 'snapshot') AS scope", "*"
    )


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("payment_count"),
        zero_if_null("sum(estimated_usd)").alias("total_estimated_usd"),
        zero_if_null("sum(actual_usd)").alias("total_actual_usd"),
        avg("abs_err").alias("mae_usd"),
    ]


def _mean_error() -> Column:
    return avg("err").alias("mean_error_usd")


def _wape() -> Column:
    return floored_wape("sum(abs_err)", "sum(actual_usd)").alias("wape")
