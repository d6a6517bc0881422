"""Full build of the staging, intermediate and mart layers from raw tables."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from unspent.operators.mart import (
    compute_actual_breakage,
    compute_estimated_breakage,
    union_mart,
    with_rate_and_segments,
)
from unspent.plans.models import (
    INT_BREAKAGE_ACTUAL,
    INT_BREAKAGE_ESTIMATED,
    MART,
    MODELS,
    STAGING_MODELS,
    STG_LESSONS,
    STG_STUDENTS,
    Model,
)
from unspent.plans.staging import stage, read_staged_tables
from unspent.plans.stored_usage import StoredUsage
from unspent.session import map_concurrently
from unspent.settings import CYCLE_DAYS
from unspent.sources.raw import Tables
from unspent.sources.scratch import self_contained_step
from unspent.sources.warehouse import TableVersion, Warehouse

ALL_MODELS = tuple(MODELS.values())
KEY_COLUMNS = {STG_STUDENTS: "student_id", STG_LESSONS: "lesson_id"}
MONEY_COLUMNS = {
    INT_BREAKAGE_ACTUAL: "breakage_usd",
    INT_BREAKAGE_ESTIMATED: "estimated_breakage_usd",
    MART: "revenue",
}


@self_contained_step()
def build(
    raw: Tables | None,
    warehouse: Warehouse,
    as_of: date,
    cycle_days: int = CYCLE_DAYS,
    models: Collection[Model] = ALL_MODELS,
) -> None:
    """Build `models` layer by layer, each from the stored tables of the upstream layer.

    Only staging reads `raw`. Both intermediate tables share a single pass over lessons.
    """
    spark = warehouse.spark
    if any(model in models for model in STAGING_MODELS):
        if raw is None:
            raise ValueError("staging tables cannot be built without the raw tables")
        selected = [pair for pair in zip(STAGING_MODELS, raw) if pair[0] in models]
        map_concurrently(spark, lambda pair: stage(warehouse, *pair), selected)
    if selected := [
        model
        for model in (INT_BREAKAGE_ACTUAL, INT_BREAKAGE_ESTIMATED)
        if model in models
    ]:
        staged_tables = read_staged_tables(warehouse)
        usage = StoredUsage(warehouse)
        usage.rebuild(staged_tables, as_of, cycle_days)
        rated_usage = with_rate_and_segments(usage.read(), staged_tables)
        metadata = usage.stamp
        model_dfs = {
            INT_BREAKAGE_ACTUAL: compute_actual_breakage(rated_usage),
            INT_BREAKAGE_ESTIMATED: compute_estimated_breakage(rated_usage),
        }
        map_concurrently(
            spark,
            lambda model: model.store(warehouse, model_dfs[model], **metadata),
            selected,
        )
    if MART in models:
        MART.table(warehouse).publish(write_draft_mart(warehouse))


def write_draft_mart(warehouse: Warehouse) -> TableVersion:
    """Write a mart version from the stored intermediate tables without publishing it."""
    actual = INT_BREAKAGE_ACTUAL.table(warehouse)
    estimated = INT_BREAKAGE_ESTIMATED.table(warehouse)
    metadata = actual.progress() if actual.progress() == estimated.progress() else {}
    return MART.draft(
        warehouse, union_mart(actual.read(), estimated.read()), **metadata
    )


def total_usd(model: Model) -> Column:
    """Return an aggregate for a model's total breakage, or null for staging tables."""
    total = F.sum(MONEY_COLUMNS[model]) if model in MONEY_COLUMNS else lit(None)
    return total.cast("double").alias("total_usd")


def summarize_models(
    warehouse: Warehouse, models: Collection[Model] = ALL_MODELS
) -> DataFrame:
    """Return each stored model's row, distinct key and documented column counts and USD total."""

    def summarize_model(model: Model) -> DataFrame:
        df = model.table(warehouse).read()
        comment_count = sum(bool(field.metadata.get("comment")) for field in df.schema)
        return df.agg(
            lit(model.layer).alias("layer"),
            lit(model.name).alias("model"),
            count("*").alias("row_count"),
            count_distinct(KEY_COLUMNS.get(model, "payment_id")).alias("key_count"),
            lit(comment_count).alias("described_columns"),
            total_usd(model),
        )

    return reduce(DataFrame.unionByName, map(summarize_model, models))


def register(warehouse: Warehouse, model: Model, namespace_prefix: str = "") -> str:
    """Register a table as the catalog view `<prefix><layer>.<model>` and return the view name.

    SQL users and dashboards can then query the table and see its descriptions by name. A table
    only needs registering once: any job that later publishes it also updates the view.
    """
    view_name = f"{namespace_prefix}{model.layer}.{model.name}"
    model.table(warehouse).register(view_name)
    return view_name
