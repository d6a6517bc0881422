"""Reconcile refunds with payments and compute breakage net of refunds.

Refunded amounts are not revenue. A refund offsets its payment's breakage first, and any excess is
reported as `other_refund_usd`. Refunds never change cycle boundaries.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when, xxhash64

from unspent.functions.amounts import (
    to_amount,
    clamp_non_negative,
    zero_if_null,
    least_or_null,
    total,
)
from unspent.operators.cycles import Cycles
from unspent.operators.joins import join_salted
from unspent.operators.usage import (
    is_closed_by,
    is_on_or_before,
    measure_usage,
    hours_to_usd,
)
from unspent.reports.source_audits import find_repeated_payments
from unspent.session import run_concurrently
from unspent.settings import AS_OF
from unspent.sources.scratch import materialize, self_contained_step
from unspent.sources.warehouse import Warehouse


@self_contained_step()
def publish_net_breakage(
    payments: DataFrame,
    lessons: DataFrame,
    refunds: DataFrame,
    warehouse: Warehouse,
    as_of: date = AS_OF,
) -> DataFrame:
    """Overwrite and return `mart/breakage_net_of_refunds`, with one row per closed cycle.

    Only refunds dated on or before `as_of` are applied. Invalid refunds are written to
    `quarantine/refunds`.
    """
    validated = materialize(validate_refunds(refunds, payments))
    eligible_refunds = validated.where(
        isnull("reason") & is_on_or_before("refund_ts", as_of)
    )
    cycles = Cycles.of(payments).stored()
    usage, refund_totals, _ = run_concurrently(
        warehouse.spark,
        lambda: measure_usage(cycles.where(is_closed_by(as_of)), lessons, as_of),
        lambda: sum_refunds_per_payment(eligible_refunds, cycles),
        lambda: warehouse.table("quarantine", "refunds").replace(
            validated.dropna(subset="reason")
        ),
    )
    refunded_usd = to_amount(zero_if_null("refunded_usd"))
    refunded_breakage_usd = least_or_null(
        refunded_usd, clamp_non_negative("breakage_usd")
    )
    table = warehouse.table(
        "mart",
        "breakage_net_of_refunds",
        description="Actual breakage less refunded money.",
    )
    table.replace(
        usage.join(refund_totals, "payment_id", "left").select(
            "payment_id",
            "student_id",
            "breakage_usd",
            refunded_usd.alias("refunded_usd"),
            to_amount(refunded_breakage_usd).alias("refunded_breakage_usd"),
            to_amount(col("breakage_usd") - refunded_breakage_usd).alias(
                "net_breakage_usd"
            ),
            to_amount(refunded_usd - refunded_breakage_usd).alias("other_refund_usd"),
        )
    )
    return table.read()


def validate_refunds(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate refunds and add a rejection `reason` (null if valid)."""
    deduplicated = refunds.select(
        "refund_id", "payment_id", "refund_ts", "amount_usd"
    ).distinct()
    known_payments = payments.select(
        "payment_id", isnotnull("payment_ts").alias("has_cycle")
    )
    joined = join_salted(
        deduplicated,
        known_payments,
        "payment_id",
        "left",
        refunds,
        xxhash64("refund_id"),
    )
    return joined.selectExpr(
        *deduplicated.columns,
        """CASE WHEN payment_id IS NULL THEN 'missing payment'
                WHEN refund_ts IS NULL THEN 'missing time'
                WHEN amount_usd IS NULL THEN 'missing amount'
                WHEN has_cycle IS NULL THEN 'unknown payment'
                WHEN NOT has_cycle THEN 'payment without a cycle' END AS reason""",
    )


def sum_refunds_per_payment(eligible_refunds: DataFrame, cycles: Cycles) -> DataFrame:
    """Return `refunded_usd` per payment: refunds net of reversals, floored at 0.

    A duplicate charge can be refunded against any payment in its group, so the group's refunds are
    pooled. The pool is allocated to the surplus payments in order, each capped at its charged
    amount. The remainder goes to the last payment, which has the actual cycle.
    """
    refund_totals = materialize(
        eligible_refunds.groupBy("payment_id").agg(total("amount_usd").alias("own_usd"))
    )
    duplicate_charges = materialize(
        _group_double_charges(cycles).join(refund_totals, "payment_id", "left")
    )
    group_keys = ["student_id", "group_no"]
    refund_pools = duplicate_charges.groupBy(group_keys).agg(
        total("own_usd").alias("pool_usd"), F.min("position").alias("first_position")
    )
    charged_usd = to_amount(clamp_non_negative(hours_to_usd("hours_purchased")))
    prior_charges_usd = to_amount(
        charged_usd * expr("CAST(position - first_position AS decimal(9,0))")
    )
    remaining_usd = clamp_non_negative(col("pool_usd") - prior_charges_usd)
    allocated_usd = when(
        col("is_surplus"), least_or_null(remaining_usd, charged_usd)
    ).otherwise(remaining_usd)
    pooled_refunds = join_salted(
        duplicate_charges, refund_pools, group_keys, spread=col("position")
    )
    unpooled_refunds = refund_totals.join(duplicate_charges, "payment_id", "anti")
    return (
        pooled_refunds.select("payment_id", allocated_usd)
        .union(unpooled_refunds.select("payment_id", clamp_non_negative("own_usd")))
        .toDF("payment_id", "refunded_usd")
    )


def _group_double_charges(cycles: Cycles) -> DataFrame:
    """Return the payments in each run of duplicate charges, with `group_no` and `position`."""
    surplus_flags = find_repeated_payments(cycles).selectExpr(
        "stack(2, payment_id, true, next_payment_id, false) AS (payment_id, is_surplus)"
    )
    surplus_flags = surplus_flags.groupBy("payment_id").agg(
        F.max("is_surplus").alias("is_surplus")
    )
    is_last_in_group = expr("int(NOT is_surplus)")
    running_count_inputs = {"position": lit(1), "groups_ended": is_last_in_group}
    duplicate_charges = cycles.with_history(
        cycles.frame.join(surplus_flags, "payment_id"), running_count_inputs
    )
    return duplicate_charges.withColumn(
        "group_no", col("groups_ended") - is_last_in_group
    )
