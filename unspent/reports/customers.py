"""Reports on breakage by student and cohort, and its relationship to renewals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from unspent.functions.amounts import to_amount, float_divide, total
from unspent.functions.times import truncate_to_month
from unspent.operators.cycles import Cycles
from unspent.operators.joins import join_by_student
from unspent.operators.ordered import with_global_row_number
from unspent.operators.usage import (
    compute_closed_usage,
    is_renewed,
    measure_usage,
    is_started_by,
    usage_band,
)
from unspent.settings import AS_OF, RENEWAL_DAYS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize


def compute_student_totals(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Total each student's closed cycles, unbooked hours and breakage, excluding null breakage."""
    return (
        compute_closed_usage(payments, lessons, as_of)
        .where("student_id IS NOT NULL AND breakage_usd IS NOT NULL")
        .groupBy("student_id")
        .agg(
            count("*").alias("closed_cycles"),
            total("hours_unbooked").alias("hours_unbooked"),
            total("breakage_usd").alias("breakage_usd"),
        )
    )


def get_top_students(tables: Tables, top_n: int = 10, as_of: date = AS_OF) -> DataFrame:
    """Return the `top_n` students by breakage in each country.

    Spark applies the rank limit in every task before the shuffle, avoiding skew from large countries.
    """
    totals = compute_student_totals(tables.payments, tables.lessons, as_of).where(
        "breakage_usd > 0"
    )
    rank_window = Window.partitionBy("country_code").orderBy(
        desc("breakage_usd"), "student_id"
    )
    return (
        totals.join(tables.students, "student_id")
        .withColumn("country_rank", row_number().over(rank_window))
        .where(col("country_rank") <= top_n)
        .select("country_code", "country_rank", *totals.columns)
    )


def compute_breakage_concentration(
    payments: DataFrame, lessons: DataFrame, num_bands: int = 100, as_of: date = AS_OF
) -> DataFrame:
    """Compute cumulative breakage share over equal-sized student bands, highest breakage first."""
    totals = compute_student_totals(payments, lessons, as_of).select(
        "student_id", "breakage_usd"
    )
    totals = materialize(totals)
    with_sort_key = totals.withColumn("negated", -col("breakage_usd"))
    ranked = with_global_row_number(with_sort_key, ["negated", "student_id"], "rank")
    band = expr(
        f"int(1 + {int(num_bands)} * (rank - 1) div {max(totals.count(), 1)}) AS band"
    )
    band_totals = ranked.groupBy(band).agg(
        count("*").alias("student_count"),
        total("breakage_usd").alias("breakage_usd"),
        F.min("breakage_usd").alias("smallest_total_usd"),
    )
    cumulative_share = float_divide(
        "sum(breakage_usd) OVER (ORDER BY band)", "sum(breakage_usd) OVER ()"
    )
    return band_totals.withColumn("cumulative_share", cumulative_share)


def summarize_signup_cohorts(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Summarize retention and breakage by sign-up month and cycle number."""
    signups = tables.students.where("join_ts IS NOT NULL").select(
        "student_id", truncate_to_month("join_ts").alias("join_month")
    )
    cycles = Cycles.of(tables.payments).where(is_started_by(as_of))
    usage = measure_usage(cycles, tables.lessons, as_of).select(
        "payment_id",
        "student_id",
        "cycle_start_ts",
        "is_closed",
        "pct_unbooked",
        "breakage_usd",
    )
    numbered_cycles = cycles.with_history(usage, {"cycle_number": lit(1)})
    cohorts = (
        join_by_student(numbered_cycles, signups, tables.payments)
        .groupBy("join_month", col("cycle_number").cast("int").alias("cycle_number"))
        .agg(
            count("*").alias("paying_students"),
            count_if("is_closed").alias("closed_cycles"),
            expr(
                "avg(double(pct_unbooked)) FILTER (WHERE is_closed) AS avg_pct_unbooked"
            ),
            to_amount("sum(breakage_usd) FILTER (WHERE is_closed)").alias(
                "breakage_usd"
            ),
        )
    )
    # Small enough to broadcast: one row per calendar month.
    cohort_sizes = broadcast(
        signups.groupBy("join_month").agg(count("*").alias("cohort_students"))
    )
    return cohorts.join(cohort_sizes, "join_month").select(
        "join_month",
        "cycle_number",
        "cohort_students",
        "paying_students",
        float_divide("paying_students", "cohort_students").alias("retention"),
        "closed_cycles",
        "avg_pct_unbooked",
        "breakage_usd",
    )


def renewal_by_utilization(
    payments: DataFrame,
    lessons: DataFrame,
    as_of: date = AS_OF,
    renewal_days: int = RENEWAL_DAYS,
) -> DataFrame:
    """Compute renewal rates by month and usage band for cycles whose renewal window has elapsed."""
    cycles = Cycles.of(payments).where(
        expr("hours_purchased > 0 AND student_id IS NOT NULL")
        & is_started_by(as_of - timedelta(days=renewal_days))
    )
    renewed_count = count_if(is_renewed(renewal_days))
    return (
        measure_usage(cycles, lessons, as_of)
        .withColumns(
            {
                "payment_month": truncate_to_month("cycle_start_ts"),
                "usage_band": usage_band(),
            }
        )
        .groupBy("payment_month", "usage_band")
        .agg(
            count("*").alias("cycle_count"),
            renewed_count.alias("renewed_count"),
            float_divide(renewed_count, "count(*)").alias("renewal_rate"),
            total("breakage_usd").alias("breakage_usd"),
        )
    )


def find_unused_streaks(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF, min_cycles: int = 2
) -> DataFrame:
    """Find each student's streaks of consecutive closed cycles that were paid for but unused.

    Uses gaps and islands: the running count of all other cycles is constant within a streak and is its ID.
    """
    cycles = Cycles.of(payments.where("student_id IS NOT NULL"))
    usage = measure_usage(cycles, lessons, as_of).selectExpr(
        "payment_id",
        "student_id",
        "cycle_start_ts",
        "cycle_end_ts",
        "hours_purchased",
        "breakage_usd",
        "(is_closed AND hours_purchased > 0 AND hours_booked_in_cycle <= 0) IS TRUE AS is_unused",
    )
    first_cycle = F.min(struct("cycle_start_ts", "payment_id"))
    return (
        cycles.with_history(usage, {"streak_no": expr("int(NOT is_unused)")})
        .where("is_unused")
        .groupBy("student_id", "streak_no")
        .agg(
            first_cycle["payment_id"].alias("first_payment_id"),
            first_cycle["cycle_start_ts"].alias("streak_start_ts"),
            F.max("cycle_end_ts").alias("streak_end_ts"),
            count("*").alias("cycle_count"),
            F.sum("hours_purchased").alias("hours_purchased"),
            total("breakage_usd").alias("breakage_usd"),
        )
        .where(col("cycle_count") >= min_cycles)
        .drop("streak_no")
    )
