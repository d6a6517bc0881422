"""Window calculations that stay parallel under key skew.

A window sends all rows for a key to one task. That is fine for normal keys, which use a
standard window here. Rows for keys flagged as oversized are range-partitioned into slices instead.
Each slice is windowed separately, and one summary row per slice propagates results between slices.

The `order` columns must be non-null and uniquely identify a row within its key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, spark_partition_id, struct

from unspent.functions.amounts import zero_if_null
from unspent.operators.joins import join_null_safe
from unspent.sources.scratch import materialize_lookup, materialize

# Maximum number of rows per key to process in a single task.
MAX_WINDOW_ROWS = 20_000

SLICE_COLUMN = "_slice"


def find_oversized_keys(
    df: DataFrame, keys: Sequence[str], size: Column
) -> DataFrame | None:
    """Return the keys whose aggregate `size` exceeds `MAX_WINDOW_ROWS`, or None if none do."""
    key_sizes = df.groupBy(*keys).agg(size.alias("_size"))
    return materialize_lookup(
        key_sizes.where(col("_size") > MAX_WINDOW_ROWS).select(*keys)
    )


def with_next_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    oversized_keys: DataFrame | None,
) -> DataFrame:
    """Add `next_<column>` for each `order` column: its value in the key's next row, or null."""

    def with_lead_columns(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return input_df.withColumns(
            {f"next_{name}": lead(name).over(window) for name in order}
        )

    if oversized_keys is None:
        return with_lead_columns(df, keys)
    normal_df, sliced_df = _split_by_key_size(df, keys, order, oversized_keys)
    next_slice_start = lead(F.min(struct(*order))).over(_cross_slice_window(keys))
    boundaries = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        next_slice_start.alias("_next_head")
    )
    joined_df = join_null_safe(
        with_lead_columns(sliced_df, [*keys, SLICE_COLUMN]),
        boundaries,
        [*keys, SLICE_COLUMN],
    ).withColumns(
        {
            f"next_{name}": coalesce(f"next_{name}", f"_next_head.{name}")
            for name in order
        }
    )
    return with_lead_columns(normal_df, keys).unionByName(
        joined_df.drop(SLICE_COLUMN, "_next_head")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    oversized_keys: DataFrame | None,
) -> DataFrame:
    """Add a per-key running sum of each of `totals` through the current row. Nulls count as 0."""
    if oversized_keys is None:
        return _with_running_sums(df, keys, order, totals)
    normal_df, sliced_df = _split_by_key_size(df, keys, order, oversized_keys)
    return _with_running_sums(normal_df, keys, order, totals).unionByName(
        _with_running_sums_across_slices(sliced_df, keys, order, totals)
    )


def with_sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running totals like `with_running_totals`, treating every key as oversized."""
    return _with_running_sums_across_slices(
        _assign_range_slices(df, [*keys, *order]), keys, order, totals
    )


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number in ascending `order` without shuffling to a single partition."""
    return with_sliced_running_totals(df, [], order, {name: lit(1)})


def _split_by_key_size(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], oversized_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with normal keys and range-partitioned rows with oversized keys."""
    normal_df = join_null_safe(df, oversized_keys, oversized_keys.columns, "anti")
    oversized_df = join_null_safe(df, oversized_keys, oversized_keys.columns, "semi")
    return normal_df, _assign_range_slices(oversized_df, [*keys, *order])


def _assign_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign slice IDs by range partition, materializing to keep the sampled boundaries stable."""
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(SLICE_COLUMN)


def _with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: F.sum(zero_if_null(value)).over(window)
            for name, value in totals.items()
        }
    )


def _with_running_sums_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running totals within each slice, offset by the sum of the key's preceding slices.

    The offset is inserted as an extra leading row per slice. Adding it afterwards would push
    decimal precision past 38 digits, and Spark would reduce the scale by one to compensate.
    """
    increment_cols = {name: f"_step_{name}" for name in totals}
    df = sliced_df.withColumns(
        {increment_cols[name]: value for name, value in totals.items()}
    )
    preceding_slices = _cross_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = df.groupBy(*keys, SLICE_COLUMN).agg(
        *(
            F.sum(F.sum(column)).over(preceding_slices).alias(column)
            for column in increment_cols.values()
        )
    )
    # Offset rows have null order columns, so they sort first and can be filtered out afterwards.
    seeded_df = df.unionByName(offsets, allowMissingColumns=True)
    totals_df = _with_running_sums(
        seeded_df,
        [*keys, SLICE_COLUMN],
        order,
        {name: col(column) for name, column in increment_cols.items()},
    )
    return totals_df.where(col(order[0]).isNotNull()).drop(
        SLICE_COLUMN, *increment_cols.values()
    )
