"""Estimate a subscriber's breakage over the next year with a Markov chain of usage bands."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    zip_with,
)

from unspent.operators.joins import join_known_students
from unspent.operators.usage import (
    compute_cycle_usage,
    is_renewed,
    is_started_by,
    usage_band,
)
from unspent.settings import AS_OF, CYCLE_DAYS, RENEWAL_DAYS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

USAGE_BANDS = ("none", "low", "high", "full")
CYCLES_PER_YEAR = 365 // CYCLE_DAYS


def lifetime_breakage(
    tables: Tables, horizon_cycles: int = CYCLES_PER_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Compute expected breakage over the current and future cycles, by persona and usage band.

    Transition and churn probabilities come from each persona's history, using only cycles whose
    renewal window has elapsed. Each persona's chain has four states, so it is collected into one
    row and evaluated iteratively with array functions.
    """
    usage = compute_cycle_usage(tables.payments, tables.lessons, as_of).where(
        "hours_purchased > 0"
    )
    banded_cycles = materialize(
        usage.select(
            "payment_id",
            "student_id",
            "cycle_start_ts",
            col("breakage_usd").cast("double"),
            usage_band().alias("usage_band"),
            is_renewed().alias("is_renewed"),
            # Use a final cycle's own ID as its join key; nulls would skew into one partition.
            coalesce("next_payment_id", "payment_id").alias("next_payment_id"),
        )
    )
    next_bands = banded_cycles.selectExpr(
        "payment_id AS next_payment_id", "usage_band AS next_band"
    )
    mature_cycles = banded_cycles.where(
        col("breakage_usd").isNotNull()
        & is_started_by(as_of - timedelta(days=RENEWAL_DAYS + CYCLE_DAYS))
    )
    transition_probs = [
        expr(f"avg(int((is_renewed AND next_band = '{band}') IS TRUE))")
        for band in USAGE_BANDS
    ]
    states = (
        join_known_students(mature_cycles, tables)
        .join(next_bands, "next_payment_id", "left")
        .groupBy("persona", "usage_band")
        .agg(
            count("*").alias("cycle_count"),
            avg("breakage_usd").alias("mean_breakage_usd"),
            expr("avg(int(is_renewed AND next_band IS NOT NULL)) AS continue_rate"),
            map_from_arrays(lit(list(USAGE_BANDS)), array(*transition_probs)).alias(
                "moves"
            ),
        )
    )
    chains = states.groupBy("persona").agg(
        collect_list(struct(*states.columns[1:])).alias("states")
    )
    state_values = aggregate(
        array_repeat(lit(0), horizon_cycles),
        array_repeat(lit(0.0), size("states")),
        lambda next_values, _: transform(
            "states", lambda state: _bellman_update(state, next_values)
        ),
    )
    return (
        chains.withColumn("values", state_values)
        .select("persona", inline(arrays_zip("states", "values")))
        .select("persona", "states.*", col("values").alias("expected_breakage_usd"))
        .drop("moves")
    )


def _bellman_update(state: Column, next_values: Column) -> Column:
    """Return a state's mean breakage plus `next_values` weighted by transition probability."""
    terms = zip_with(
        "states",
        next_values,
        lambda next_state, value: state["moves"][next_state["usage_band"]] * value,
    )
    return aggregate(terms, state["mean_breakage_usd"], lambda acc, term: acc + term)
