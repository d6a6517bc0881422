"""Historical unbooked rates: the share of purchased hours left unbooked, overall and per cohort.

A rate is the unweighted mean of per-cycle shares rather than a ratio of sums, so that a few
pooled accounts with thousands of hours do not dominate it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    grouping,
    inline,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from unspent.functions.amounts import float_divide, mean_rate
from unspent.operators.joins import join_salted
from unspent.sources.scratch import materialize

# Broadcast threshold per cohort level, and the estimated row size excluding segment values.
MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_RATE = 96

# Cohort levels and their segment columns, from most to least granular.
COHORT_LEVELS = {
    "specific": ("country_code", "persona", "acquisition_channel"),
    "country": ("country_code",),
    "global": (),
}
COHORT_KEYS = COHORT_LEVELS["specific"]

# Fallback order of cohort levels for each strategy. The first level with a rate is used.
STRATEGIES = {
    "hierarchy": ("specific", "country", "global"),
    "generic_only": ("country", "global"),
    "global_only": ("global",),
}


def training_cycles(usage: DataFrame) -> DataFrame:
    """Filter to the cycles used to compute rates: closed cycles with positive purchased hours."""
    return usage.where("is_closed AND hours_purchased > 0")


def unbooked_rate() -> Column:
    """Return an aggregate for the mean of non-null `pct_unbooked`, to nine decimal places."""
    return mean_rate(F.sum("pct_unbooked"), count_if(col("hours_purchased") > 0))


def global_rate(usage: DataFrame) -> DataFrame:
    """Return exactly one row with the global rate and, for comparison, the hours-weighted rate."""
    return training_cycles(usage).agg(
        count("*").alias("training_cycles"),
        unbooked_rate().alias("avg_pct_unbooked"),
        (1 - unbooked_rate()).alias("expected_booking_pct"),
        float_divide("sum(hours_unbooked)", "sum(hours_purchased)").alias(
            "hours_weighted_rate"
        ),
    )


def with_global_rate(
    usage: DataFrame, by: Sequence[str] = ("as_of_date",)
) -> DataFrame:
    """Add the `unbooked_rate` for each row's snapshot, or null if no cycle has closed by then.

    `by` lists parameter columns, so the broadcast table has one row per parameter value. `usage`
    is read twice and should be materialized.
    """
    return usage.join(broadcast(compute_global_rates(usage, by)), list(by), "left")


def compute_global_rates(
    usage: DataFrame, by: Sequence[str] = ("as_of_date",)
) -> DataFrame:
    """Compute the `unbooked_rate` for each snapshot that has training cycles."""
    return (
        training_cycles(usage).groupBy(*by).agg(unbooked_rate().alias("unbooked_rate"))
    )


def compute_cohort_totals(
    usage: DataFrame, share: Column, snapshot_days: Sequence[date]
) -> DataFrame:
    """Compute `cycle_count` and `share_sum` over training cycles per snapshot and cohort.

    A cohort needs only one cycle, and cohorts with a null segment are dropped. Every snapshot has
    a global row, even without cycles. Cycles are aggregated once at the finest grain and rolled up.
    """
    base_totals = (
        training_cycles(usage)
        .groupBy("as_of_date", *COHORT_KEYS)
        .agg(count("*").alias("cycle_count"), F.sum(share).alias("share_sum"))
    )
    snapshot_spine = usage.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(snapshot_days))).alias("as_of_date"),
        lit(0).alias("cycle_count"),
    )
    grouping_sets = [["as_of_date", *keys] for keys in COHORT_LEVELS.values()]
    level = (
        when(grouping("persona") == 0, "specific")
        .when(grouping("country_code") == 0, "country")
        .otherwise("global")
    )
    null_checks = (f"(grouping({key}) = 0 AND {key} IS NULL)" for key in COHORT_KEYS)
    return (
        base_totals.unionByName(snapshot_spine, allowMissingColumns=True)
        .groupingSets(grouping_sets, "as_of_date", *COHORT_KEYS)
        .agg(
            level.alias("cohort_level"),
            expr(" OR ".join(null_checks)).alias("has_null_segment"),
            F.sum("cycle_count").alias("cycle_count"),
            F.sum("share_sum").alias("share_sum"),
        )
        .where("NOT has_null_segment")
        .drop("has_null_segment")
    )


def compute_exact_cohort_rates(
    usage: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Compute cohort totals and `rate`, with shares and means to nine decimals as in the mart."""
    totals = compute_cohort_totals(usage, col("pct_unbooked"), snapshot_days)
    return totals.withColumn("rate", mean_rate("share_sum", "cycle_count"))


def compute_unrounded_cohort_rates(
    usage: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Compute cohort totals and a floating-point `rate` with no intermediate rounding."""
    totals = compute_cohort_totals(
        usage, float_divide("hours_unbooked", "hours_purchased"), snapshot_days
    )
    return totals.withColumn("rate", float_divide("share_sum", "cycle_count"))


def with_cohort_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `specific_rate`, `country_rate` and `global_rate`, null where the cohort has no rate.

    Free-text segments make cohort cardinality unbounded, so each level is sized separately.
    Small levels are broadcast. Large levels use a shuffle join with skewed cohorts salted.
    """
    rates = materialize(rates)
    row_bytes = octet_length(concat_ws("", *COHORT_KEYS)) + BYTES_PER_RATE
    bytes_by_level = dict(rates.groupBy("cohort_level").agg(F.sum(row_bytes)).collect())
    joined_df = df
    for level, segments in COHORT_LEVELS.items():
        join_keys = ["as_of_date", *segments]
        level_rates = rates.where(col("cohort_level") == level).select(
            *join_keys, col("rate").alias(f"{level}_rate")
        )
        if bytes_by_level.get(level, 0) <= MAX_BROADCAST_BYTES:
            joined_df = joined_df.join(broadcast(level_rates), join_keys, "left")
        else:
            joined_df = join_salted(
                joined_df, level_rates, join_keys, "left", df, xxhash64("payment_id")
            )
    return joined_df


def validate_strategies(strategies: Sequence[str]) -> None:
    """Raise ValueError if `strategies` is empty or contains an unknown name."""
    unknown = [name for name in strategies if name not in STRATEGIES]
    if unknown or not strategies:
        raise ValueError(
            f"unknown strategies {unknown}: choose from {list(STRATEGIES)}"
        )


def strategy_rate(strategy: str) -> Column:
    """Coalesce the rate columns from `with_cohort_rates` in the strategy's fallback order."""
    return coalesce(*(f"{level}_rate" for level in STRATEGIES[strategy]))


def explode_strategies(
    rated_df: DataFrame, strategies: Sequence[str] = tuple(STRATEGIES)
) -> DataFrame:
    """Explode each row into one row per strategy, adding `cohort_strategy` and `unbooked_rate`."""
    validate_strategies(strategies)
    strategy_structs = (
        struct(
            lit(name).alias("cohort_strategy"),
            strategy_rate(name).alias("unbooked_rate"),
        )
        for name in dict.fromkeys(strategies)
    )
    return rated_df.select("*", inline(array(*strategy_structs)))
