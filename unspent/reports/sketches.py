"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from unspent.functions.amounts import zero_if_null
from unspent.functions.times import truncate_to_day, truncate_to_month
from unspent.operators.series import fill_calendar
from unspent.operators.usage import compute_closed_usage
from unspent.settings import AS_OF, CYCLE_DAYS

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Enough counters to keep a frequent item's count error below 0.03% of the total row count.
FREQUENT_ITEM_COUNTERS = 10_000
# Number of groups that per-task frequent-item sketches are merged into before the final merge.
MERGE_GROUPS = 256


def estimate_active_students(
    lessons: DataFrame, trailing_days: int = CYCLE_DAYS
) -> DataFrame:
    """Estimate the distinct students with a booking, per day and over a trailing window.

    Builds one HyperLogLog sketch per day and unions the daily sketches for the trailing count.
    """
    daily_sketches = (
        lessons.where("student_id IS NOT NULL AND booking_ts IS NOT NULL")
        .groupBy(truncate_to_day("booking_ts").alias("activity_date"))
        .agg(
            count("*").alias("lesson_count"),
            hll_sketch_agg("student_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    trailing_window = Window.orderBy("activity_date").rowsBetween(1 - trailing_days, 0)
    return fill_calendar(daily_sketches, "activity_date").select(
        "activity_date",
        zero_if_null("lesson_count").alias("lesson_count"),
        zero_if_null(hll_sketch_estimate("sketch")).alias("daily_students"),
        zero_if_null(
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
        ).alias(f"students_{trailing_days}_days"),
    )


def estimate_breakage_quantiles(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Estimate actual breakage percentiles per payment month; a null month is the overall rollup."""
    return (
        compute_closed_usage(payments, lessons, as_of)
        .where("breakage_usd IS NOT NULL")
        .withColumn("payment_month", truncate_to_month("cycle_start_ts"))
        .rollup("payment_month")
        .agg(
            count("*").alias("cycle_count"),
            percentile_approx(
                "breakage_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("cuts"),
            F.max("breakage_usd").alias("max_usd"),
        )
        .selectExpr(
            "payment_month",
            "cycle_count",
            "cuts[0] AS p50_usd",
            "cuts[1] AS p90_usd",
            "cuts[2] AS p99_usd",
            "max_usd",
        )
    )


def find_heavy_hitter_students(
    lessons: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find students with at least `min_share` of all lesson rows and estimate their row counts.

    The threshold is 75% of `min_share`, so that sketch error causes no false negatives at
    `min_share` and no false positives below half of it.
    """
    threshold = 0.75 * min_share
    num_counters = max(FREQUENT_ITEM_COUNTERS, int(20 / min_share))
    return (
        lessons.where("student_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(student_id, {num_counters}) AS sketch"),
        )
        # In a global aggregation, an empty task would emit an empty sketch that Spark cannot serialize.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))"
        )
        .where(col("count") >= col("total_rows") * threshold)
        .selectExpr("item AS student_id", "count AS estimated_rows", "total_rows")
    )
