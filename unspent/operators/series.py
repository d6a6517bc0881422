"""Time series helpers for daily or monthly aggregates, which stay small at any input size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    when,
)


def fill_calendar(
    df: DataFrame,
    period_col: str,
    unit: str = "day",
    keys: Sequence[str] = (),
    through: date | None = None,
) -> DataFrame:
    """Add a row with null measures for each 'day' or 'month' missing from a time series.

    Each key's series runs from its first period to its last, or to `through` if later. Each row is
    exploded to fill the gap that follows it, so the upstream aggregate is computed only once.
    """
    step = expr(f"INTERVAL 1 {unit}")
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    fill_end = coalesce(
        next_period - step, greatest(period_col, lit(through).cast("date"))
    )
    filled_df = df.withColumn("_last", fill_end).withColumn(
        "_period", explode(sequence(period_col, "_last", step))
    )
    is_original_row = col("_period") == col(period_col)
    measure_cols = [name for name in df.columns if name not in (*keys, period_col)]
    return filled_df.select(
        *keys,
        col("_period").alias(period_col),
        *(when(is_original_row, col(name)).alias(name) for name in measure_cols),
    )
