"""Cluster students into booking styles based on when they book within a cycle."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    row_number,
)

from unspent.functions.amounts import float_divide, zero_if_null
from unspent.operators.cycles import Cycles
from unspent.operators.usage import is_closed_by, hours_where
from unspent.settings import AS_OF
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import Warehouse

SHARE_COLUMNS = ("share_q1", "share_q2", "share_q3", "share_q4")

# Shares sum to 1, so at this resolution the histogram has fewer than 40,000 bins.
HISTOGRAM_STEPS = 40
RESTARTS = 12
MAX_ITERATIONS = 200


def compute_quarter_shares(
    payments: DataFrame, lessons: DataFrame, as_of: date = AS_OF, min_lessons: int = 5
) -> DataFrame:
    """Compute each student's share of hours booked in each quarter of their closed cycles.

    Students with fewer than `min_lessons` lessons are excluded.
    """
    cycles = (
        Cycles.of(payments)
        .where(is_closed_by(as_of))
        .with_columns(length=expr("cycle_end_ts - cycle_start_ts"))
    )
    shares = (
        float_divide(
            zero_if_null(hours_where(f"quarter = {quarter}")), "sum(hours_booked)"
        ).alias(name)
        for quarter, name in enumerate(SHARE_COLUMNS)
    )
    return (
        cycles.match(lessons.where("hours_booked > 0"))
        .withColumn("quarter", expr("((booking_ts - cycle_start_ts) * 4) div length"))
        .groupBy("student_id")
        .agg(count("*").alias("lessons"), *shares)
        .where(col("lessons") >= min_lessons)
        .drop("lessons")
    )


def cluster_booking_styles(
    shares: DataFrame, warehouse: Warehouse, num_clusters: int = 3
) -> DataFrame:
    """Add each student's `style_cluster`, numbered from the earliest bookers to the latest.

    Spark aggregates students into a fixed-size histogram, k-means runs on the weighted bins, and
    Spark assigns each student to the nearest centroid. This takes three passes in total instead
    of one per iteration and restart. Cluster means are written to `models/style_centres`.
    """
    shares = materialize(shares)
    bins = [
        floor(col(name) * HISTOGRAM_STEPS).alias(f"{name}_step")
        for name in SHARE_COLUMNS
    ]
    histogram = shares.groupBy(bins).agg(*_count_and_mean_aggs()).toArrow().to_pandas()
    histogram = histogram.sort_values(list(histogram.columns))
    centroids = _k_means(
        histogram[list(SHARE_COLUMNS)].to_numpy(),
        histogram.students.to_numpy(),
        num_clusters,
    )

    assignments = shares.withColumn("nearest", _nearest_centroid(centroids))
    label_window = Window.orderBy("share_q4", "nearest")
    table = warehouse.table(
        "models", "style_centres", description="The booking styles' centres."
    )
    table.replace(
        assignments.groupBy("nearest")
        .agg(*_count_and_mean_aggs())
        .withColumn("style_cluster", row_number().over(label_window) - 1)
    )
    cluster_labels = broadcast(table.read().select("nearest", "style_cluster"))
    return assignments.join(cluster_labels, "nearest").drop("nearest")


def _count_and_mean_aggs() -> list[Column]:
    return [
        count("*").alias("students"),
        *(avg(name).alias(name) for name in SHARE_COLUMNS),
    ]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            F.pow(col(name) - float(value), 2)
            for name, value in zip(SHARE_COLUMNS, centroid)
        )

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances))


def _k_means(points: np.ndarray, weights: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run weighted k-means with seeded restarts and return the lowest-inertia centroids."""
    if len(points) <= num_clusters:
        return points if len(points) else np.zeros((1, len(SHARE_COLUMNS)))
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(RESTARTS):
        centroids = rng.choice(
            points, num_clusters, replace=False, p=weights / weights.sum()
        )
        for _ in range(MAX_ITERATIONS):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            membership = np.eye(num_clusters)[distances.argmin(axis=1)].T * weights
            sizes = membership.sum(axis=1, keepdims=True)
            new_centroids = np.where(
                sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        runs.append((weights @ distances.min(axis=1), centroids))
    return min(runs, key=lambda run: run[0])[1]
