"""Order statistics without a global sort: top-N rows and exact percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
)

from unspent.sources.scratch import materialize

# Right shifts used to bucket values in each radix selection pass of `exact_percentile`.
NARROWING_SHIFTS = (32, 16, 0)


def get_top_n_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top `n` rows by `order`, with `row_no` first. Each task keeps only its top `n`."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("row_no"), "*")


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Compute the exact nearest-rank percentile of the integer column `value_col` per group.

    Spark's exact percentile collects a group's distinct values in one task. This uses radix
    selection: count values by their leading bits, keep the bucket containing the target rank, and
    repeat within it. The first histogram has one row per 2^32 of the value range, and the others
    at most 65,536 rows. Keys and values must be non-null.
    """
    keys = list(keys)
    group_window = Window.partitionBy(*keys)
    candidates = df.select(*keys, value_col, lit(None).cast("bigint").alias("rank"))
    initial_rank = expr(f"(group_rows * {int(percent)} + 99) div 100")
    for shift in NARROWING_SHIFTS:
        bucketed_df = candidates.withColumn("bucket", shiftright(value_col, shift))
        target_buckets = (
            bucketed_df.groupBy(*keys, "rank", "bucket")
            .agg(count("*").alias("bucket_rows"))
            .withColumn("group_rows", F.sum("bucket_rows").over(group_window))
            .withColumn(
                "reached", F.sum("bucket_rows").over(group_window.orderBy("bucket"))
            )
            .withColumn(
                "rank", coalesce("rank", initial_rank) - expr("reached - bucket_rows")
            )
            .where("rank BETWEEN 1 AND bucket_rows")
            .select(*keys, "bucket", "rank")
        )
        if shift:
            matched_df = bucketed_df.drop("rank").join(
                materialize(target_buckets), [*keys, "bucket"]
            )
            candidates = materialize(matched_df.drop("bucket"))
    return target_buckets.select(*keys, col("bucket").alias(value_col))
