"""Finance reports: changes in reported breakage and the prepaid balance, and their drivers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    posexplode,
    sequence,
    unix_date,
    when,
)

from unspent.functions.amounts import (
    to_amount,
    cast_to_doubles,
    clamp_non_negative,
    mean_rate,
    zero_if_null,
    total,
)
from unspent.functions.times import (
    truncate_to_day,
    days,
    truncate_to_month,
    period_start,
)
from unspent.operators.cycles import Cycles
from unspent.operators.estimates import is_above_pace, with_cycle_progress
from unspent.operators.joins import with_segments
from unspent.operators.mart import build_rated_usage_snapshots, with_revenue
from unspent.operators.rates import with_global_rate
from unspent.operators.series import fill_calendar
from unspent.operators.usage import (
    is_closed_by,
    is_on_or_before,
    hours_where,
    measure_usage,
    hours_to_usd,
    is_started_by,
    with_breakage,
)
from unspent.settings import AS_OF
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize


def build_prepaid_rollforward(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build the monthly prepaid balance roll-forward: opening, purchased, booked, breakage, closing.

    A cycle's value is added in the month it starts and settled in the month it closes. Only
    cycles with positive purchased hours and a non-null price are included.
    """
    cycles = Cycles.of(payments).where(
        F.expr("hours_purchased > 0 AND price_per_hour_usd IS NOT NULL")
        & is_started_by(as_of)
    )
    monthly_flows = (
        measure_usage(cycles, lessons, as_of)
        .groupBy(
            truncate_to_month("cycle_start_ts").alias("bought_in"),
            when(col("is_closed"), truncate_to_month("cycle_end_ts")).alias(
                "settled_in"
            ),
        )
        .agg(
            total(hours_to_usd("hours_purchased")).alias("value"),
            total("breakage_usd").alias("broken"),
        )
        .selectExpr(
            "*",
            "stack(2, bought_in, true, settled_in, false) AS (month_start, is_inflow)",
        )
        .where("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(
            total("IF(is_inflow, value, NULL)").alias("purchased_usd"),
            total("IF(is_inflow, NULL, value - broken)").alias("booked_usd"),
            total("IF(is_inflow, NULL, broken)").alias("breakage_usd"),
        )
    )
    all_months = fill_calendar(
        monthly_flows, "month_start", "month", through=as_of
    ).fillna(0)
    net_change = F.expr("purchased_usd - booked_usd - breakage_usd")
    closing_balance = to_amount(F.sum(net_change).over(Window.orderBy("month_start")))
    return all_months.select(
        "month_start",
        to_amount(closing_balance - net_change).alias("opening_usd"),
        "purchased_usd",
        "booked_usd",
        "breakage_usd",
        closing_balance.alias("closing_usd"),
    )


def closing_schedule(estimates: DataFrame) -> DataFrame:
    """Aggregate the open cycles from `compute_estimated_breakage` by the week they will close.

    `at_most_usd` is the value of their remaining hours: the breakage if no more lessons are booked.
    """
    weekly_totals = estimates.groupBy(
        period_start("cycle_end_date", "week").alias("closing_week")
    ).agg(
        count("*").alias("cycle_count"),
        total(hours_to_usd("hours_remaining")).alias("at_most_usd"),
        zero_if_null("sum(estimated_breakage_usd)").alias("predicted_usd"),
    )
    running_total = F.sum("predicted_usd").over(Window.orderBy("closing_week"))
    return weekly_totals.withColumn("cumulative_predicted_usd", running_total)


def estimate_evolution(tables: Tables, end_date: date = AS_OF) -> DataFrame:
    """Compute the daily unbooked rate and actual and predicted breakage for started cycles.

    Building a mart per day would multiply the work by the length of the history. Instead, totals
    that change only when a cycle starts or ends are running sums over those two events, and only
    the estimates are computed for each day a cycle is open. `open_outcome_usd` is the eventual
    breakage of the cycles open on that day.
    """
    cumulative_bookings = materialize(_compute_cumulative_bookings(tables))
    daily_totals = materialize(_compute_daily_totals(cumulative_bookings, end_date))

    open_intervals = cumulative_bookings.where("is_known_student").withColumns(
        {
            "as_of_date": col("step_date"),
            "from_day": unix_date("step_date"),
            "to_day": least(
                unix_date(least("next_step_date", truncate_to_day("cycle_end_ts"))) - 1,
                unix_date(lit(end_date)),
            ),
        }
    )
    open_intervals = with_cycle_progress(
        open_intervals.where("from_day <= to_day")
    ).select(
        "utilization_pct",
        hours_to_usd("hours_remaining").cast("double").alias("remaining_usd"),
        hours_to_usd(clamp_non_negative("hours_purchased"))
        .cast("double")
        .alias("plan_usd"),
        sequence("from_day", "to_day").alias("days"),
    )
    # Small enough to broadcast: one row per calendar day.
    daily_rates = broadcast(
        daily_totals.select(unix_date("as_of_date").alias("day"), "rate", "global_rate")
    )
    above_pace = is_above_pace(col("rate"))
    estimate = when(above_pace, col("remaining_usd")).otherwise(
        F.expr("plan_usd * global_rate")
    )
    estimates = (
        open_intervals.withColumn("day", explode("days"))
        .join(daily_rates, "day")
        .groupBy(date_from_unix_date("day").alias("as_of_date"))
        .agg(
            count_if(above_pace).alias("guarded_cycles"),
            F.sum(estimate).alias("predicted_usd"),
        )
    )
    return daily_totals.join(estimates, "as_of_date", "left").select(
        "as_of_date",
        "global_rate",
        "closed_cycles",
        to_amount("actual_usd").alias("actual_usd"),
        "open_cycles",
        zero_if_null("guarded_cycles").alias("guarded_cycles"),
        zero_if_null("predicted_usd").alias("predicted_usd"),
        to_amount("open_outcome_usd").alias("open_outcome_usd"),
    )


def _compute_cumulative_bookings(tables: Tables) -> DataFrame:
    """Compute each cycle's cumulative booked hours on its start date and on every booking date."""
    cycles = Cycles.of(tables.payments).transform(lambda df: with_segments(df, tables))
    cycle_columns = [
        "payment_id",
        "cycle_start_ts",
        "cycle_end_ts",
        "hours_purchased",
        "price_per_hour_usd",
        "is_known_student",
    ]
    cycles = cycles.transform(
        lambda df: df.select("student_id", *cycle_columns)
    ).stored()
    bookings = cycles.match(tables.lessons).select(
        *cycle_columns, truncate_to_day("booking_ts").alias("step_date"), "hours_booked"
    )
    cycle_starts = cycles.frame.select(
        *cycle_columns, truncate_to_day("cycle_start_ts").alias("step_date")
    )
    cycle_window = Window.partitionBy("payment_id").orderBy("step_date")
    return (
        bookings.unionByName(cycle_starts, allowMissingColumns=True)
        .groupBy(*cycle_columns, "step_date")
        .agg(
            to_amount(
                zero_if_null(F.sum(F.sum("hours_booked")).over(cycle_window))
            ).alias("hours_booked_to_as_of_date"),
            lead("step_date").over(cycle_window).alias("next_step_date"),
        )
    )


def _compute_daily_totals(cumulative_bookings: DataFrame, end_date: date) -> DataFrame:
    """Compute daily running totals of closed and open cycles, and the resulting unbooked rate."""
    final_usage = cumulative_bookings.where("next_step_date IS NULL").withColumnRenamed(
        "hours_booked_to_as_of_date", "hours_booked_in_cycle"
    )
    events = with_breakage(final_usage).selectExpr(
        "*",
        "stack(2, date(cycle_start_ts), 1, date(cycle_end_ts), -1) AS (as_of_date, opens)",
    )
    delta_exprs = {
        "closed_cycles": "count_if(opens < 0)",
        "actual_usd": "sum(breakage_usd) FILTER (WHERE opens < 0)",
        "training_cycles": "count(pct_unbooked) FILTER (WHERE opens < 0)",
        "share_sum": "sum(pct_unbooked) FILTER (WHERE opens < 0)",
        "open_cycles": "sum(opens) FILTER (WHERE is_known_student)",
        "open_outcome_usd": "sum(tinyint(opens) * breakage_usd) FILTER (WHERE is_known_student)",
    }
    daily_deltas = (
        events.where(col("as_of_date") <= end_date)
        .groupBy("as_of_date")
        .agg(*(F.expr(expr).alias(name) for name, expr in delta_exprs.items()))
    )
    cumulative_window = Window.orderBy("as_of_date")
    return (
        fill_calendar(daily_deltas, "as_of_date", through=end_date)
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(cumulative_window))
                for name in delta_exprs
            }
        )
        .withColumn("rate", mean_rate("share_sum", "training_cycles"))
        .withColumn("global_rate", col("rate").cast("double"))
    )


def estimate_true_up(tables: Tables, close_dates: Sequence[date]) -> DataFrame:
    """Attribute each close's change in reported breakage to new payments, true-ups and re-estimates.

    A snapshot is the mart as of a close date, excluding later payments. A payment's state in the
    previous and next snapshots can be derived from its cycle dates, so each snapshot is aggregated
    by those states independently, which avoids joining snapshots to each other.
    """
    sorted_dates = sorted(set(close_dates))
    date_window = Window.orderBy("as_of_date")
    calendar = (
        tables.payments.sparkSession.range(0, 1, 1, 1)
        .select(explode(lit(sorted_dates)).alias("as_of_date"))
        .withColumn("previous_close", lag("as_of_date").over(date_window))
        .withColumn("next_close", lead("as_of_date").over(date_window))
    )
    snapshot_totals = (
        with_revenue(build_rated_usage_snapshots(tables, sorted_dates))
        .where("payment_date <= as_of_date")
        .join(broadcast(calendar), "as_of_date")
        .selectExpr(
            "as_of_date",
            "type",
            "revenue",
            """CASE WHEN date(cycle_end_ts) <= previous_close THEN 'actual'
                    WHEN payment_date <= previous_close AND is_known_student THEN 'predicted'
                    ELSE 'absent' END AS was""",
            "IF(date(cycle_end_ts) <= next_close, 'actual', 'predicted') AS will_be",
        )
        .groupBy("as_of_date", "was", "type", "will_be")
        .agg(
            count("*").alias("payments"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )

    def sum_revenue(condition: str) -> Column:
        return zero_if_null(f"sum(revenue) FILTER (WHERE {condition})")

    def get_previous(value: Column) -> Column:
        return lag(value, 1, 0.0).over(date_window)

    def compute_adjustment(revenue_type: str) -> Column:
        current_revenue = sum_revenue(f"was = 'predicted' AND type = '{revenue_type}'")
        return current_revenue - get_previous(
            sum_revenue(f"type = 'predicted' AND will_be = '{revenue_type}'")
        )

    settled_count = zero_if_null(
        "sum(payments) FILTER (WHERE was = 'predicted' AND type = 'actual')"
    )
    return (
        calendar.join(snapshot_totals, "as_of_date", "left")
        .groupBy("as_of_date")
        .agg(
            get_previous(sum_revenue("true")).alias("opening_usd"),
            sum_revenue("was = 'absent'").alias("new_usd"),
            settled_count.alias("settled_count"),
            compute_adjustment("actual").alias("true_up_usd"),
            compute_adjustment("predicted").alias("reestimate_usd"),
            sum_revenue("true").alias("closing_usd"),
        )
    )


def cycle_length_sensitivity(
    tables: Tables, cycle_lengths: Sequence[int], as_of: date = AS_OF
) -> DataFrame:
    """Compute the mart's totals and unbooked rate for each cycle length, given in days.

    Lessons are joined once, to the longest variant of each cycle, and then conditionally
    aggregated up to each variant's end.
    """
    cycle_lengths = sorted(set(cycle_lengths))
    cycle_start = col("cycle_start_ts")
    cycles = Cycles.of(tables.payments, max(cycle_lengths)).with_columns(
        **{
            f"end_{n}": coalesce("next_payment_ts", cycle_start + days(n))
            for n in cycle_lengths
        }
    )
    in_cycle_conditions = [F.expr(f"booking_ts < end_{n}") for n in cycle_lengths]
    totals = cycles.with_totals(
        tables.lessons,
        booked=array(*map(hours_where, in_cycle_conditions)),
        seen=array(
            *(
                hours_where(condition & is_on_or_before("booking_ts", as_of))
                for condition in in_cycle_conditions
            )
        ),
    )
    cycle_columns = [
        "cycle_start_ts",
        "hours_purchased",
        "price_per_hour_usd",
        "is_known_student",
    ]
    cycle_totals = materialize(
        with_segments(totals, tables).select(
            *cycle_columns, "next_payment_ts", "booked", "seen"
        )
    )
    variants = cycle_totals.select(
        "*", posexplode(lit(cycle_lengths)).alias("variant", "cycle_days")
    )
    usage = variants.withColumns(
        {
            "cycle_end_ts": coalesce(
                "next_payment_ts", cycle_start + make_dt_interval("cycle_days")
            ),
            "hours_booked_in_cycle": to_amount(zero_if_null("booked[variant]")),
            "hours_booked_to_as_of_date": to_amount(zero_if_null("seen[variant]")),
            "as_of_date": lit(as_of),
        }
    ).withColumn("is_closed", is_closed_by(as_of))
    return (
        with_revenue(with_global_rate(with_breakage(usage), by=["cycle_days"]))
        .withColumns(cast_to_doubles("revenue", "unbooked_rate"))
        .groupBy("cycle_days", "type", col("unbooked_rate").alias("global_rate"))
        .agg(count("*").alias("payment_count"), F.sum("revenue").alias("revenue"))
    )
