"""Rolling backtest diagnostics: error breakdowns, cohort tuning and confidence intervals."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    lit,
    percentile,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from unspent.functions.amounts import float_divide
from unspent.functions.draws import choice, poisson_count, uniform
from unspent.functions.times import days, intervals_between
from unspent.operators.backtest import capped_estimated_hours, build_rolling_usage
from unspent.operators.joins import (
    SALT_COLUMN,
    find_hot_keys,
    join_null_safe,
    join_salted,
    salt_join_inputs,
)
from unspent.operators.scorecards import floored_wape, score
from unspent.settings import AS_OF, BACKTEST_SNAPSHOTS, SEGMENT_COLUMNS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

# Number of student hash buckets to resample, independent of the number of students.
BOOTSTRAP_GROUPS = 8_192
BOOTSTRAP_REPLICATES = 600


def score_by_cycle_stage(predictions: DataFrame) -> DataFrame:
    """Score each strategy by cycle stage at the time of the snapshot."""
    week = intervals_between(days(7), "cycle_start_ts", "cutoff_ts") + 1
    stage = (
        when(expr("cycle_start_ts > cutoff_ts"), "not_started")
        .when(week <= 4, concat(lit("week_"), week))
        .otherwise("extended")
    )
    with_stage = _filter_priced_predictions(predictions).withColumn("stage", stage)
    return score(with_stage, "cohort_strategy", "stage").withColumn(
        "estimate_ratio", float_divide("total_estimated_usd", "total_actual_usd")
    )


def measure_guard_effect(predictions: DataFrame) -> DataFrame:
    """Compare capped (guarded) and uncapped estimates and their WAPE by snapshot and strategy."""
    uncapped_estimate = expr("price_per_hour_usd * (hours_purchased * unbooked_rate)")
    uncapped_error = F.sum(F.abs(uncapped_estimate - col("actual_usd")))
    return (
        _filter_priced_predictions(predictions)
        .groupBy("as_of_date", "cohort_strategy")
        .agg(
            count("*").alias("payment_count"),
            F.sum("actual_usd").alias("total_actual_usd"),
            F.sum("estimated_usd").alias("guarded_usd"),
            F.sum(uncapped_estimate).alias("unguarded_usd"),
            float_divide("sum(abs_err)", "sum(actual_usd)").alias("guarded_wape"),
            float_divide(uncapped_error, "sum(actual_usd)").alias("unguarded_wape"),
        )
    )


def grid_search_cohorts(
    tables: Tables,
    min_cohort_sizes: Sequence[int] = (1, 30),
    snapshot_days: Sequence[date] = BACKTEST_SNAPSHOTS,
    dataset_end: date = AS_OF,
) -> DataFrame:
    """Backtest every subset of segment columns as the cohort key, with each minimum cohort size.

    A cohort with too few training cycles falls back to the global rate. Cycles with identical
    segments and hours have the same error per dollar of price under every candidate, so they are
    pre-aggregated before being exploded into one row per candidate.
    """
    usage = build_rolling_usage(tables, snapshot_days, dataset_end)
    segment_keys = ["as_of_date", *SEGMENT_COLUMNS]
    open_totals = materialize(
        usage.where("NOT is_closed AND price_per_hour_usd IS NOT NULL")
        .groupBy(*segment_keys, "hours_purchased", "hours_remaining", "hours_unbooked")
        .agg(
            count("*").alias("payments"),
            F.sum("price_per_hour_usd").alias("price"),
            F.sum(F.abs("price_per_hour_usd")).alias("abs_price"),
        )
    )
    subset_sizes = range(len(SEGMENT_COLUMNS) + 1)
    subsets = [
        subset
        for size in subset_sizes
        for subset in combinations(sorted(SEGMENT_COLUMNS), size)
    ]
    subset_names = lit(["+".join(subset) or "global" for subset in subsets])
    estimated_hours = capped_estimated_hours(
        expr("IF(cohort.cycles >= min_cycles, cohort.rate, cohorts[0].rate)")
    )
    actual_usd = expr("sum(hours_unbooked * price)")
    abs_error = F.sum(F.abs(estimated_hours - col("hours_unbooked")) * col("abs_price"))
    salted_inputs = salt_join_inputs(
        open_totals,
        _compute_subset_cohort_rates(usage, subsets),
        segment_keys,
        find_hot_keys(open_totals, segment_keys),
    )
    return (
        join_null_safe(*salted_inputs)
        .drop(SALT_COLUMN)
        .withColumn("cohort", explode("cohorts"))
        .withColumn("min_cycles", explode(lit(sorted(set(min_cohort_sizes)))))
        .groupBy("cohort.subset_no", "min_cycles")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.sum(estimated_hours * col("price")).alias("total_estimated_usd"),
            actual_usd.alias("total_actual_usd"),
            float_divide(abs_error, actual_usd).alias("wape"),
        )
        .select(subset_names[col("subset_no")].alias("cohort_keys"), "*")
        .drop("subset_no")
    )


def _compute_subset_cohort_rates(
    usage: DataFrame, subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the cohort size and rate under each subset, per snapshot and segment combination.

    The first subset must be empty (the global cohort). Snapshots without training cycles are dropped.
    """
    segment_keys = ["as_of_date", *SEGMENT_COLUMNS]
    segment_totals = usage.groupBy(segment_keys).agg(
        count_if("is_closed").alias("cycles"),
        expr(
            "sum(hours_unbooked / hours_purchased) FILTER (WHERE is_closed) AS shares"
        ),
    )
    subset_values = array(*(array(*subset).cast("array<string>") for subset in subsets))
    cohort_members = materialize(segment_totals).select(
        "*", posexplode(subset_values).alias("subset_no", "values")
    )
    cohort_keys = ["as_of_date", "subset_no", "values"]
    cohort_rates = (
        cohort_members.where("cycles > 0")
        .groupBy(cohort_keys)
        .agg(F.sum("cycles").alias("cycles"), expr("sum(shares) / sum(cycles) AS rate"))
        .where(forall("values", lambda value: value.isNotNull()))
    )
    subset_stats = sort_array(collect_list(struct("subset_no", "cycles", "rate")))
    return (
        join_salted(
            cohort_members.drop("cycles", "shares"),
            materialize(cohort_rates),
            cohort_keys,
            "left",
        )
        .groupBy(segment_keys)
        .agg(subset_stats.alias("cohorts"))
        .where("cohorts[0].cycles > 0")
    )


def bootstrap_wape_intervals(
    predictions: DataFrame,
    baseline: str = "global_only",
    confidence: float = 0.95,
    num_replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap confidence intervals for each strategy's pooled WAPE and its gap to `baseline`.

    Errors are correlated within a student, so this is a cluster bootstrap, with the same resample
    used for all strategies. Students are hashed into a fixed number of buckets, whose sums preserve
    the student-level sampling variance. Each replicate assigns every bucket a Poisson weight, so
    resampling cost is independent of data size. Replicate 0 has unit weights and is the point estimate.
    """
    bucket_totals = (
        _filter_priced_predictions(predictions)
        .groupBy("student_id", "cohort_strategy")
        .agg(F.sum("abs_err").alias("abs_err"), F.sum("actual_usd").alias("actual_usd"))
        .groupBy(
            choice(BOOTSTRAP_GROUPS, seed, "student_id").alias("group_no"),
            "cohort_strategy",
        )
        .agg(
            count("*").alias("students"),
            F.sum("abs_err").alias("abs_err"),
            F.sum("actual_usd").alias("actual_usd"),
        )
    )
    is_point_estimate = col("replicate") == 0
    replicate_scores = (
        bucket_totals.repartition(
            predictions.sparkSession.sparkContext.defaultParallelism, "group_no"
        )
        .withColumn("replicate", explode(sequence(lit(0), lit(num_replicates))))
        .withColumn("draw", uniform(seed, "group_no", "replicate"))
        .withColumn(
            "weight", when(is_point_estimate, 1).otherwise(poisson_count(col("draw")))
        )
        .groupBy("replicate", "cohort_strategy")
        .agg(
            expr("sum(weight * students) AS students"),
            floored_wape("sum(weight * abs_err)", "sum(weight * actual_usd)").alias(
                "wape"
            ),
        )
        .where("students > 0")
    )
    baseline_wape = F.max(when(col("cohort_strategy") == baseline, col("wape")))
    wape_gaps = replicate_scores.withColumn(
        "gap", col("wape") - baseline_wape.over(Window.partitionBy("replicate"))
    )

    def point_estimate(col_name: str) -> Column:
        return F.max(when(is_point_estimate, col(col_name)))

    def confidence_bound(col_name: str, sign: int) -> Column:
        # Round off floating-point noise, which depends on summation order.
        quantile = percentile(
            when(~is_point_estimate, col(col_name)), (1 + sign * confidence) / 2
        )
        return F.round(quantile, 9)

    return wape_gaps.groupBy("cohort_strategy").agg(
        point_estimate("students").alias("student_count"),
        point_estimate("wape").alias("wape"),
        confidence_bound("wape", -1).alias("wape_low"),
        confidence_bound("wape", 1).alias("wape_high"),
        point_estimate("gap").alias("wape_gap"),
        confidence_bound("gap", -1).alias("gap_low"),
        confidence_bound("gap", 1).alias("gap_high"),
    )


def _filter_priced_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where("price_per_hour_usd IS NOT NULL")
