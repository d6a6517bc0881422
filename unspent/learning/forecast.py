"""Random forest models that forecast the outcome of open cycles.

The models are trained on closed cycles, sampled on the days set by `ObservationSchedule`. Features
cover the day of the cycle, bookings to date and the student's previous cycles. Segment features
were tested and add almost no predictive value beyond these.

Features are binned and identical observations are aggregated into one weighted example, so the
training set, which is scanned many times, stays bounded as the input grows.
"""

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from unspent.functions.amounts import zero_if_null, decimal_divide
from unspent.functions.draws import choice
from unspent.functions.times import days
from unspent.operators.cycles import SUCCESSOR_COLUMNS, Cycles
from unspent.operators.joins import join_by_student
from unspent.operators.rates import with_global_rate
from unspent.operators.usage import (
    is_on_or_before,
    remaining_hours,
    hours_where,
    measure_usage,
    is_started_by,
)
from unspent.settings import CYCLE_DAYS
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import Warehouse

SEED = 0
# Sized for the few million distinct examples possible after binning.
TRAINING_PARTITIONS = 16


class ObservationSchedule(NamedTuple):
    """Sampling schedule that limits each closed cycle to `times` labelled rows, `every_days` apart.

    The first observation is sampled from the first `every_days` days, so every day before
    `times * every_days` is equally likely. Cycles ending before their first observation yield no rows.
    """

    times: int = 3
    every_days: int = 14


class Feature(NamedTuple):
    """A SQL feature expression, clamped to [0, `top`] and rounded to multiples of `step`."""

    expression: str
    step: float
    top: float

    def binned(self) -> Column:
        """Return the clamped and binned feature value."""
        clamped = f"least(greatest(double({self.expression}), 0), {self.top})"
        return expr(f"rint({clamped} / {self.step}) * {self.step}")


# Historical ratios are smoothed towards 0.5 for students with little history.
FEATURES = {
    "progress": Feature(f"days_elapsed / {CYCLE_DAYS}", 0.1, 1.2),
    "plan_size": Feature("log2(hours_purchased)", 1, 6),
    "remaining_share": Feature("hours_remaining / hours_purchased", 0.1, 1),
    "experience": Feature("earlier_cycles", 1, 3),
    "earlier_share": Feature("(earlier_shares + 0.5) / (earlier_cycles + 1)", 0.1, 1),
    "earlier_last_day_rate": Feature(
        "(earlier_last_days + 0.5) / (earlier_cycles + 1)", 0.25, 1
    ),
    "earlier_lateness": Feature(
        f"(earlier_hour_days / {CYCLE_DAYS} + 0.5) / (earlier_hours + 1)", 0.1, 1
    ),
}
# How far a student lags their usual pace. Trees would need many splits to learn this interaction.
PACE_LAG_EXPR = "remaining_share - greatest(0, 1 - progress) * (1 - earlier_share)"


def build_cycle_history(
    payments: DataFrame,
    lessons: DataFrame,
    as_of: date,
    schedule: ObservationSchedule = ObservationSchedule(),
) -> DataFrame:
    """Compute usage and point-in-time feature inputs for all cycles started by `as_of`.

    To avoid leakage, training and features read only the `known_` and `earlier_` columns and hours
    booked to date, which ignore rows dated after `as_of`. In particular, a cycle's known end is its
    planned end unless the next payment has been made. Other usage columns hold the final outcome.
    """
    planned_end = col("cycle_start_ts") + days(CYCLE_DAYS)
    known_end = when(
        is_on_or_before("next_payment_ts", as_of), col("cycle_end_ts")
    ).otherwise(planned_end)
    cycles = (
        Cycles.of(payments)
        .where(is_started_by(as_of) & (col("hours_purchased") > 0))
        .with_columns(
            known_end_ts=known_end,
            known_last_day_ts=known_end - days(1),
            last_day_ts=col("cycle_end_ts") - days(1),
            first_observed=choice(schedule.every_days, SEED, "payment_id"),
            observed_every=lit(schedule.every_days),
        )
    )
    is_known = is_on_or_before("booking_ts", as_of) & expr("booking_ts < known_end_ts")
    is_known_positive = is_known & (col("hours_booked") > 0)
    observed_hours = (
        hours_where(
            is_known & expr(f"days_since_start <= first_observed + {offset_days}")
        )
        for offset_days in range(
            0, schedule.times * schedule.every_days, schedule.every_days
        )
    )
    usage = measure_usage(
        cycles,
        lessons,
        as_of,
        known_hours=hours_where(is_known),
        known_observed_hours=array(*observed_hours),
        known_last_day_hours=hours_where(
            is_known & expr("booking_ts >= known_last_day_ts")
        ),
        known_taken_hours=hours_where(is_known_positive),
        known_hour_days=F.sum(
            when(
                is_known_positive,
                expr(f"hours_booked * tinyint(least(days_since_start, {CYCLE_DAYS}))"),
            )
        ),
        last_day_hours=hours_where("booking_ts >= last_day_ts"),
    ).withColumns(
        {
            "known_observed_hours": coalesce(
                "known_observed_hours", array_repeat(lit(None), schedule.times)
            ),
            "known_unbooked": remaining_hours(zero_if_null("known_hours")),
            "known_booked_last_day": zero_if_null("known_last_day_hours") > 0,
            "known_closed": is_on_or_before("known_end_ts", as_of),
            "booked_last_day": zero_if_null("last_day_hours") > 0,
        }
    )
    temp_columns = (
        "known_last_day_ts",
        "last_day_ts",
        "known_last_day_hours",
        "last_day_hours",
    )
    cycle_metrics = {
        "earlier_cycles": lit(1),
        "earlier_shares": decimal_divide("known_unbooked", "hours_purchased"),
        "earlier_last_days": col("known_booked_last_day").cast("int"),
        "earlier_hours": zero_if_null("known_taken_hours"),
        "earlier_hour_days": zero_if_null("known_hour_days"),
    }
    history = cycles.with_history(
        usage.drop(*SUCCESSOR_COLUMNS, *temp_columns), cycle_metrics
    )
    prior_totals = {
        name: (col(name) - value).cast("double")
        for name, value in cycle_metrics.items()
    }
    return materialize(history.withColumns(prior_totals))


def build_training_rows(cycles: DataFrame) -> DataFrame:
    """Expand each cycle known to be closed into one training row per sampled day it was open.

    Cycles with a null `student_id` are excluded, as they have no lessons and are never scored.
    """
    closed_cycles = cycles.where("known_closed AND student_id IS NOT NULL")
    days_elapsed = expr("first_observed + observation * observed_every")
    hours_remaining = remaining_hours(zero_if_null("observed_hours")).cast("double")
    observations = posexplode("known_observed_hours").alias(
        "observation", "observed_hours"
    )
    return (
        closed_cycles.select("*", observations)
        .withColumns({"days_elapsed": days_elapsed, "hours_remaining": hours_remaining})
        .where("days_elapsed < datediff(date(known_end_ts), date(cycle_start_ts))")
    )


def build_inference_rows(cycles: DataFrame, students: DataFrame) -> DataFrame:
    """Return known students' open cycles, with the production estimate in hours as a baseline.

    The result is empty until at least one cycle has closed.
    """
    open_cycles = with_global_rate(cycles).where(
        "NOT is_closed AND unbooked_rate IS NOT NULL"
    )
    return (
        join_by_student(open_cycles, students, cycles, "semi")
        .withColumns(
            {
                "days_elapsed": expr("datediff(as_of_date, date(cycle_start_ts))"),
                "hours_remaining": remaining_hours("hours_booked_to_as_of_date").cast(
                    "double"
                ),
            }
        )
        .withColumn(
            "baseline_unbooked_hours",
            expr("least(hours_remaining, hours_purchased * double(unbooked_rate))"),
        )
    )


class PersistedRandomForest:
    """A random forest classifier on `FEATURES`, persisted in a warehouse's `models` layer.

    Its table stores the feature importances and references the saved model, so a new model is
    published atomically and later runs can score without retraining.
    """

    def __init__(self, warehouse: Warehouse, name: str, num_classes: int):
        self.table = warehouse.table("models", name, description="Feature importances.")
        self._classes = num_classes
        self._model: RandomForestClassificationModel | None = None

    def fit(self, df: DataFrame, label: Column) -> None:
        """Train and save the model. If `df` is empty, the model always predicts class 0."""
        spark = df.sparkSession
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self._classes}}
        example_counts = materialize(
            _with_features(df)
            .groupBy(*FEATURES, label.cast("double").alias("label"))
            .count()
        )
        # The forest samples per partition, so fix partitioning and row order for reproducibility.
        training_df = (
            example_counts.repartition(TRAINING_PARTITIONS, *FEATURES)
            .sortWithinPartitions(*FEATURES, "label")
            .select(
                _assemble_features(),
                col("label").alias("label", metadata=label_metadata),
                "count",
            )
        )
        self._model, model_dir, importances = None, None, [0.0] * (len(FEATURES) + 1)
        if not example_counts.isEmpty():
            self._model = RandomForestClassifier(
                numTrees=8,
                maxDepth=7,
                minInstancesPerNode=20,
                featureSubsetStrategy="0.5",
                impurity="entropy",
                weightCol="count",
                bootstrap=False,
                seed=SEED,
            ).fit(training_df)
            model_dir = f"forest-{uuid.uuid4().hex}"
            self._model.save(f"{self.table.path}/{model_dir}")
            importances = self._model.featureImportances.toArray().tolist()
        importance_map = map_from_arrays(lit([*FEATURES, "lag"]), lit(importances))
        summary = spark.range(0, 1, 1, 1).select(
            explode(importance_map).alias("feature", "importance")
        )
        self.table.replace(summary, {"model": model_dir})

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a `probabilities` array column with one predicted probability per class."""
        if not self.table.exists():
            raise FileNotFoundError(f"model {self.table.path} has not been trained")
        model_dir = self.table.progress()["model"]
        if model_dir is None:
            return df.withColumn(
                "probabilities", lit([1.0] + [0.0] * (self._classes - 1))
            )
        model = self._model or RandomForestClassificationModel.load(
            f"{self.table.path}/{model_dir}"
        )
        scored = model.transform(_with_features(df).select("*", _assemble_features()))
        return scored.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )


class BreakageForecaster:
    """Models the distribution of the share of a cycle's remaining hours that will stay unbooked.

    The share is binned into classes in steps of 0.1, so one model can predict any quantile: the
    median as a point estimate, or a lower quantile as a conservative estimate.
    """

    STEPS = 10

    def __init__(self, warehouse: Warehouse):
        self.forest = PersistedRandomForest(
            warehouse, "breakage_forecast", self.STEPS + 1
        )

    def train(self, cycles: DataFrame) -> None:
        """Train on the output of `build_cycle_history` and save the model."""
        label = expr(
            f"round(least(1, known_unbooked / hours_remaining) * {self.STEPS})"
        )
        self.forest.fit(build_training_rows(cycles).where("hours_remaining > 0"), label)

    def predict(self, open_cycles: DataFrame, quantile: float = 0.5) -> DataFrame:
        """Add `forecast_hours` and `forecast_usd` at `quantile` to `build_inference_rows` output."""
        if not 0 < quantile < 1:
            raise ValueError(f"the quantile must lie between 0 and 1, not {quantile}")
        cdf_exprs = [
            " + ".join(f"probabilities[{i}]" for i in range(upper_bin + 1))
            for upper_bin in range(self.STEPS)
        ]
        quantile_bin = " + ".join(
            f"int({cdf_expr} < {float(quantile)})" for cdf_expr in cdf_exprs
        )
        return (
            self.forest.with_probabilities(open_cycles)
            .withColumn(
                "forecast_hours",
                expr(f"hours_remaining * (({quantile_bin}) / {self.STEPS})"),
            )
            .withColumn("forecast_usd", expr("forecast_hours * price_per_hour_usd"))
            .drop("probabilities")
        )


class LastDayRisk:
    """Predicts the probability of a booking in the last 24 hours of a cycle."""

    def __init__(self, warehouse: Warehouse):
        self.forest = PersistedRandomForest(warehouse, "last_day_risk", 2)

    def train(self, cycles: DataFrame) -> None:
        """Train on the output of `build_cycle_history` and save the model."""
        self.forest.fit(build_training_rows(cycles), col("known_booked_last_day"))

    def predict(self, open_cycles: DataFrame) -> DataFrame:
        """Add `last_day_probability` to the output of `build_inference_rows`."""
        scored = self.forest.with_probabilities(open_cycles)
        return scored.selectExpr(
            *open_cycles.columns, "probabilities[1] AS last_day_probability"
        )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: feature.binned() for name, feature in FEATURES.items()}
    )


def _assemble_features() -> Column:
    return array_to_vector(array(*FEATURES, expr(PACE_LAG_EXPR))).alias("features")
