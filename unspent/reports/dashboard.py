"""Dashboard pages, time series, segment breakdowns and the revenue cube.

Each report aggregates the mart once at the finest grain it needs, then rolls up those aggregates.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import combinations
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from unspent.functions.amounts import float_divide, zero_if_null
from unspent.functions.times import period_start
from unspent.sources.scratch import materialize

GRAINS = ("day", "month", "quarter", "year")
DIMENSIONS = ("country_code", "acquisition_channel", "persona", "subject_learned")


class MartFilter(NamedTuple):
    """Dashboard filters: allowed values per dimension (None matches null) and a payment date range."""

    segments: Mapping[str, Collection[str | None]] | None = None
    paid_from: date | None = None
    paid_through: date | None = None

    def keeps(self) -> Column:
        """Build the filter predicate. Dates also bound `payment_month` to allow partition pruning."""
        predicate = lit(True)
        payment_date = col("payment_date")
        payment_month = col("payment_month")
        for dimension, values in (self.segments or {}).items():
            _validate_names([dimension], DIMENSIONS)
            column = col(dimension)
            predicate &= column.isin(list(values)) | (
                column.isNull() & (None in values)
            )
        if self.paid_from:
            predicate &= (payment_date >= self.paid_from) & (
                payment_month >= self.paid_from.replace(day=1)
            )
        if self.paid_through:
            predicate &= (payment_date <= self.paid_through) & (
                payment_month <= self.paid_through
            )
        return predicate


def build_dashboard_pages(
    mart: DataFrame, requests: Mapping[str, MartFilter]
) -> DataFrame:
    """Build the total, monthly and per-dimension tiles for each named request in a single pass."""
    request_labels = (
        when(mart_filter.keeps(), name) for name, mart_filter in requests.items()
    )
    revenue_metrics = {
        f"{revenue_type}_usd": zero_if_null(
            f"sum(revenue) FILTER (WHERE type = '{revenue_type}')"
        )
        for revenue_type in ("actual", "predicted")
    }
    metrics = {"payment_count": count("*"), **revenue_metrics}
    segment_totals = (
        mart.where(
            reduce(or_, (mart_filter.keeps() for mart_filter in requests.values()))
        )
        .withColumn("request", explode(array(*request_labels)))
        .where("request IS NOT NULL")
        .groupBy("request", "as_of_date", "payment_month", *DIMENSIONS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    tile_labels = {
        "total": expr("string(NULL)"),
        "month": expr("left(string(payment_month), 7)"),
    }
    tiles = segment_totals.withColumns(tile_labels).unpivot(
        ["request", "as_of_date", *metrics],
        [*tile_labels, *DIMENSIONS],
        "tile",
        "label",
    )
    return tiles.groupBy("request", "tile", "label", "as_of_date").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def revenue_by_period(mart: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate actual and predicted revenue by payment period for each of `grains`."""
    _validate_names(grains, ("week", *GRAINS))
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start("payment_date", grain).alias("period_start"),
        )
        for grain in grains
    )
    daily_totals = _sum_payments(mart, "payment_date").select(
        "*", inline(array(*periods))
    )
    return _roll_up(daily_totals.groupBy("grain", "period_start", "type"))


def revenue_by_segment(
    mart: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate revenue by dimension value, with its share of the total for that revenue type."""
    _validate_names(dimensions, DIMENSIONS)
    segment_totals = materialize(_sum_payments(mart, *dimensions))
    unpivoted = segment_totals.unpivot(
        ["type", "payment_count", "revenue"], list(dimensions), "dimension", "segment"
    )
    # Small enough to broadcast: one row for each of the two revenue types.
    type_totals = broadcast(
        segment_totals.groupBy("type").agg(F.sum("revenue").alias("type_revenue"))
    )
    return (
        _roll_up(unpivoted.groupBy("dimension", "segment", "type"))
        .join(type_totals, "type")
        .select(
            "dimension",
            "segment",
            "type",
            "payment_count",
            "revenue",
            float_divide("revenue", "type_revenue").alias("revenue_share"),
        )
    )


def build_revenue_cube(mart: DataFrame) -> DataFrame:
    """Build a cube of monthly revenue for every combination of filter dimensions.

    Rolled-up dimensions are null. The `rolled_up` bitmask distinguishes them from nulls in the
    data: 8 for country, 4 for channel, 2 for persona and 1 for subject.
    """
    base_keys = ["payment_month", "type"]
    grouping_sets = [
        [*base_keys, *subset]
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    segment_totals = _sum_payments(mart, "payment_month", *DIMENSIONS)
    cube = segment_totals.groupingSets(grouping_sets, *base_keys, *DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("revenue").alias("revenue"),
    )
    return cube.select(*base_keys, "rolled_up", *DIMENSIONS, "payment_count", "revenue")


def _sum_payments(mart: DataFrame, *keys: str) -> DataFrame:
    return mart.groupBy("type", *keys).agg(
        count("*").alias("payment_count"), F.sum("revenue").alias("revenue")
    )


def _roll_up(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("payment_count", "revenue"))
    )


def _validate_names(names: Sequence[str], allowed: Sequence[str]) -> None:
    if not names or not set(names) <= set(allowed):
        raise ValueError(f"expected some of {list(allowed)}, got {list(names)}")
