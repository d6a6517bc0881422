"""Incremental refresh of all six tables, producing the same result as a full build.

Each table commits its progress together with its data, so an interrupted refresh can be rerun,
even for a different date. The raw tables must be append-only, and each load must become visible
atomically.
"""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from unspent.functions.amounts import UNIT_TYPE
from unspent.operators.joins import with_segments
from unspent.operators.mart import (
    compute_actual_breakage,
    compute_estimated_breakage,
    build_mart_from_usage,
)
from unspent.operators.usage import is_closed_by
from unspent.plans.build import build
from unspent.plans.models import (
    INT_BREAKAGE_ACTUAL,
    DERIVED_MODELS,
    INT_BREAKAGE_ESTIMATED,
    MART,
    MODELS,
    STAGING_MODELS,
    STG_STUDENTS,
    with_column_descriptions,
)
from unspent.plans.staging import stage_incrementally
from unspent.plans.stored_usage import StoredUsage
from unspent.session import run_concurrently, map_concurrently
from unspent.settings import CYCLE_DAYS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize, self_contained_step
from unspent.sources.warehouse import Warehouse


class MonthSummary(NamedTuple):
    """Payment-month statistics kept in the mart's metadata to avoid rescanning closed months."""

    last_cycle_end: str
    training_cycles: int
    share_sum: str


@self_contained_step()
def refresh(
    raw: Tables, warehouse: Warehouse, as_of: date, cycle_days: int = CYCLE_DAYS
) -> None:
    """Ingest new raw rows and refresh the warehouse to the `as_of` date.

    Downstream layers are fully rebuilt if they do not exist yet, or if staged rows were replaced or
    the cycle length changed. Otherwise only payment months with affected cycles are rewritten.
    """
    map_concurrently(
        warehouse.spark,
        lambda model_and_raw: stage_incrementally(warehouse, *model_and_raw),
        zip(STAGING_MODELS, raw),
    )
    usage = StoredUsage(warehouse)
    applied_revision = min(
        model.table(warehouse).progress().get("revision") or 0
        for model in DERIVED_MODELS
    )
    if (
        usage.can_be_revised(cycle_days)
        and applied_revision >= usage.table.progress()["rebuilt_in"]
    ):
        usage.revise(raw, as_of)
        if applied_revision < usage.stamp["revision"]:
            _refresh_derived_models(warehouse, usage, applied_revision)
    else:
        build(None, warehouse, as_of, cycle_days, DERIVED_MODELS)
    # A previous run may have failed between publishing a table and updating its views.
    for model in MODELS.values():
        model.table(warehouse).point_views()


def _refresh_derived_models(
    warehouse: Warehouse, usage: StoredUsage, applied_revision: int
) -> None:
    """Recompute cycles revised after `applied_revision`, plus open ones, which depend on the rate."""
    actual_table = INT_BREAKAGE_ACTUAL.table(warehouse)
    mart_table = MART.table(warehouse)
    as_of_dates = (
        model.table(warehouse).latest().constants["as_of_date"]
        for model in DERIVED_MODELS
    )
    earliest_as_of = min(str(usage.as_of), *as_of_dates)
    stored_summaries = {
        month: MonthSummary(*stats)
        for month, stats in (mart_table.progress()["months"] or {}).items()
    }
    open_months = {
        date.fromisoformat(m)
        for m in stored_summaries
        if stored_summaries[m].last_cycle_end > earliest_as_of
    }
    cycles = usage.read(
        open_months | usage.months_revised_after(applied_revision)
        if stored_summaries
        else None
    )
    month_summaries = stored_summaries | _summarize_months(cycles)

    stale_cycles = cycles.where(
        (col("revision") > applied_revision)
        | ~is_closed_by(date.fromisoformat(earliest_as_of))
    )
    students = STG_STUDENTS.table(warehouse).read()
    stale_cycles = materialize(
        with_segments(stale_cycles, Tables(students, stale_cycles, None))
    )
    rated_usage = stale_cycles.withColumn(
        "unbooked_rate", lit(_compute_global_rate(month_summaries)).cast(UNIT_TYPE)
    )
    keys = stale_cycles.select("payment_id")
    partitions = usage.table.partitions_of(stale_cycles)
    run_concurrently(
        warehouse.spark,
        lambda: actual_table.upsert(
            with_column_descriptions(compute_actual_breakage(rated_usage)),
            keys,
            usage.stamp,
            partitions,
        ),
        lambda: INT_BREAKAGE_ESTIMATED.store(
            warehouse, compute_estimated_breakage(rated_usage), **usage.stamp
        ),
    )
    mart_table.upsert(
        with_column_descriptions(build_mart_from_usage(rated_usage)),
        keys,
        {**usage.stamp, "months": month_summaries},
        partitions,
    )


def _summarize_months(cycles: DataFrame) -> dict[str, MonthSummary]:
    monthly_stats = cycles.groupBy(expr("string(payment_month)")).agg(
        expr("string(date(max(cycle_end_ts)))"),
        expr("count(pct_unbooked) FILTER (WHERE is_closed)"),
        expr("string(coalesce(sum(pct_unbooked) FILTER (WHERE is_closed), 0))"),
    )
    return {month: MonthSummary(*stats) for month, *stats in monthly_stats.collect()}


def _compute_global_rate(month_summaries: dict[str, MonthSummary]) -> Decimal | None:
    cycle_count = sum(summary.training_cycles for summary in month_summaries.values())
    pct_unbooked_sum = sum(
        Decimal(summary.share_sum) for summary in month_summaries.values()
    )
    return (
        (pct_unbooked_sum / cycle_count).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        if cycle_count
        else None
    )
