"""Ridge regression for the additive effects of the four segments on the unbooked rate.

Exact cohorts are sparse and confound their segments: a channel shows a high unbooked rate if it
happens to attract hobbyists. This model fits one effect per segment value (level), all jointly.
Spark aggregates the cycles into the normal equations, whose matrix holds level co-occurrence
counts. Free-text segments have unbounded cardinality, so the system is also solved on the cluster.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from unspent.functions.amounts import float_divide
from unspent.operators.joins import (
    find_hot_keys,
    join_salted,
    join_known_students,
    salt_join_inputs,
)
from unspent.operators.rates import training_cycles
from unspent.operators.usage import compute_closed_usage
from unspent.settings import AS_OF, SEGMENT_COLUMNS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize

RELATIVE_TOLERANCE = 1e-10
MAX_ITERATIONS = 500


def fit_effects(tables: Tables, penalty: float = 50, as_of: date = AS_OF) -> DataFrame:
    """Return each segment value's `raw_rate` and an `adjusted_rate` controlling for other segments.

    The effects minimize the squared residuals around the overall mean, with L2 regularization of
    strength `penalty`. Null is treated as a separate level.
    """
    if penalty <= 0:
        raise ValueError(
            f"the effects are only unique with a positive penalty, not {penalty}"
        )
    usage = training_cycles(
        compute_closed_usage(tables.payments, tables.lessons, as_of)
    )
    cells = materialize(
        join_known_students(usage, tables)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(count("*").alias("cycles"), F.sum("pct_unbooked").alias("shares"))
    )
    global_rate = (
        cells.agg(float_divide("sum(shares)", "sum(cycles)")).first()[0] or 0.0
    )
    levels = materialize(
        cells.select("cycles", "shares", explode(_cell_factor_levels()).alias("level"))
        .groupBy("level")
        .agg(
            F.sum("cycles").alias("cycles"),
            float_divide("sum(shares)", "sum(cycles)").alias("rate"),
        )
        .withColumn("level_id", monotonically_increasing_id())
    )
    equations = levels.select(
        "level_id",
        (col("cycles") + float(penalty)).alias("diagonal"),
        (col("cycles") * (col("rate") - global_rate)).alias("target"),
    )
    return levels.join(
        _solve_conjugate_gradient(equations, _count_cooccurrences(cells, levels)),
        "level_id",
    ).select(
        "level.dimension",
        "level.segment",
        col("cycles").alias("cycle_count"),
        col("rate").alias("raw_rate"),
        (col("effect") + global_rate).alias("adjusted_rate"),
    )


def _cell_factor_levels() -> Column:
    levels = (
        f"struct('{name}' AS dimension, {name} AS segment)" for name in SEGMENT_COLUMNS
    )
    return array(*map(expr, levels))


def _count_cooccurrences(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Count `cycles` per (`level_id`, `other_id`) pair, giving the off-diagonal matrix entries."""
    level_ids = levels.select("level", "level_id")
    pair_counts = materialize(
        cells.withColumn("level", explode(_cell_factor_levels()))
        .withColumn("other", explode(_cell_factor_levels()))
        .where("level.dimension != other.dimension")
        .groupBy("level", "other")
        .agg(F.sum("cycles").alias("cycles"))
    )
    joined = join_salted(pair_counts, level_ids, "level", spread=xxhash64("other"))
    other_ids = level_ids.toDF("other", "other_id")
    joined = join_salted(
        joined, other_ids, "other", like=pair_counts, spread=xxhash64("level")
    )
    return joined.select("level_id", "other_id", "cycles")


def _solve_conjugate_gradient(
    equations: DataFrame, cooccurrences: DataFrame
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, with one row of state per level.

    Each iteration materializes the state once and gets both step sizes from one small aggregate.
    """
    cooccurrences = materialize(cooccurrences)
    hot_keys = find_hot_keys(cooccurrences, ["other_id"])
    state = equations.selectExpr(
        "level_id",
        "diagonal",
        "0D AS effect",
        "target AS residual",
        "target / diagonal AS direction",
    )
    error_threshold = None
    for _ in range(MAX_ITERATIONS):
        directions = state.selectExpr("level_id AS other_id", "direction")
        left, right, join_keys = salt_join_inputs(
            cooccurrences, directions, ["other_id"], hot_keys, xxhash64("level_id")
        )
        cross_terms = left.join(right, join_keys).selectExpr(
            "level_id", "cycles * direction AS pull"
        )
        diagonal_terms = state.withColumn("pull", expr("diagonal * direction"))
        state = materialize(
            diagonal_terms.unionByName(cross_terms, allowMissingColumns=True)
            .groupBy("level_id")
            .agg(*(F.sum(name).alias(name) for name in diagonal_terms.columns[1:]))
        )
        error, curvature, linear_coef, quadratic_coef = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum(direction * pull)",
            "sum(residual * pull / diagonal)",
            "sum(pull * pull / diagonal)",
        ).first()
        if not error:
            return state.select("level_id", "effect")
        error_threshold = error_threshold or error * RELATIVE_TOLERANCE**2
        step = error / curvature
        next_error = error - 2 * step * linear_coef + step**2 * quadratic_coef
        residual = col("residual") - col("pull") * step
        direction = residual / col("diagonal") + col("direction") * (next_error / error)
        effect = col("effect") + col("direction") * step
        state = state.withColumns(
            {"effect": effect, "residual": residual, "direction": direction}
        )
        state = state.drop("pull")
        if next_error <= error_threshold:
            return state.select("level_id", "effect")
    raise RuntimeError(
        f"the segment effects did not converge in {MAX_ITERATIONS} iterations"
    )
