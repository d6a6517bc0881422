"""Seasonal decomposition of monthly unbooked rates, using the ratio-to-moving-average method."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, when, year

from unspent.functions.amounts import float_divide
from unspent.functions.times import days, truncate_to_month
from unspent.operators.rates import training_cycles
from unspent.settings import CYCLE_DAYS


def compute_seasonal_rates(usage: DataFrame) -> DataFrame:
    """Compute the unbooked rate of closed cycles, grouped by the month of the plan's midpoint.

    `trend_rate` is a centered 13-month moving average with half-weighted endpoints, and is null if
    any month is missing. `seasonal_index` is the calendar month's mean rate-to-trend ratio across
    years, and `adjusted_rate` is the seasonally adjusted rate. Windows run over one row per month.
    """
    midpoint = col("cycle_start_ts") + days(CYCLE_DAYS // 2)
    monthly_rates = (
        training_cycles(usage)
        .groupBy(truncate_to_month(midpoint).alias("month_start"))
        .agg(
            count("*").alias("cycle_count"),
            float_divide("sum(pct_unbooked)", "count(*)").alias("month_rate"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    # Adding the 13-month and 11-month sums counts every month twice except the two endpoints.
    trend = (
        _centered_rate_sum(month_index, 6) + _centered_rate_sum(month_index, 5)
    ) / 24
    is_complete = count("*").over(_centered_window(month_index, 6)) == 13
    ratio_to_trend = when(
        col("trend_rate") > 0, float_divide("month_rate", "trend_rate")
    )
    calendar_month_window = Window.partitionBy(month("month_start"))
    return (
        monthly_rates.withColumn("trend_rate", when(is_complete, trend))
        .withColumn("seasonal_index", avg(ratio_to_trend).over(calendar_month_window))
        .withColumn("adjusted_rate", float_divide("month_rate", "seasonal_index"))
    )


def _centered_window(month_index: Column, half_width: int) -> WindowSpec:
    return Window.orderBy(month_index).rangeBetween(-half_width, half_width)


def _centered_rate_sum(month_index: Column, half_width: int) -> Column:
    return F.sum("month_rate").over(_centered_window(month_index, half_width))
