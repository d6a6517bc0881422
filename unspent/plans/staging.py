"""The stored staging layer: staged whole, reloaded by window, or topped up with new loads.

Staged rows carry no load time. Each table records instead, as its `intake`, which raw rows it
holds: all up to one load, and in every reloaded window all up to a later one. Its `generation`
changes whenever rows are replaced rather than added, which tells the later layers to start afresh.
"""

import logging
import uuid
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from unspent.functions.amounts import total
from unspent.functions.times import end_of_day, every, timestamp_ntz_lit, start_of_day
from unspent.operators.staging import stage_lessons, stage_payments, stage_students
from unspent.plans.models import (
    STAGING_MODELS,
    STG_LESSONS,
    STG_PAYMENTS,
    STG_STUDENTS,
    Model,
    with_column_descriptions,
)
from unspent.session import map_concurrently
from unspent.sources.raw import Tables, conform_to_schema, missing_columns
from unspent.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGING_FUNCTIONS = {
    STG_STUDENTS: stage_students,
    STG_PAYMENTS: stage_payments,
    STG_LESSONS: stage_lessons,
}

# Per raw table: its staging table, the time of its events, and its hours.
SOURCES = {
    "raw_students": (STG_STUDENTS, "join_ts", "0"),
    "raw_payments": (STG_PAYMENTS, "payment_ts", "hours"),
    "raw_lessons": (STG_LESSONS, "booking_ts", "hours_booked"),
}


def read_staged_tables(warehouse: Warehouse) -> Tables:
    """The stored staging layer."""
    return Tables(*(model.table(warehouse).read() for model in STAGING_MODELS))


def stage(warehouse: Warehouse, model: Model, raw: DataFrame) -> None:
    """Replace a staging table by all rows of its raw table."""
    intake = None
    if "loaded_ts" in raw.columns:
        intake = {
            "generation": uuid.uuid4().hex,
            "through": _get_max_loaded_ts(raw),
            "reloads": [],
        }
        raw = raw.where(_is_loaded_by(intake["through"]))
    model.store(warehouse, STAGING_FUNCTIONS[model](raw), intake=intake)


def reload_lessons(
    warehouse: Warehouse, raw: DataFrame, start_date: date, end_date: date
) -> None:
    """Replace the staged lessons from `start_date` through `end_date`, and no other day."""
    if end_date < start_date:
        raise ValueError(
            f"the window ends on {end_date}, before its start on {start_date}"
        )
    table = STG_LESSONS.table(warehouse)
    if not table.exists():
        raise FileNotFoundError(
            f"table {table.path} must be built before days are reloaded"
        )
    window = [start_date.isoformat(), end_date.isoformat()]
    raw = raw.where(_is_booked_between(*window))
    intake = table.progress().get("intake")
    if intake:
        through = _get_max_loaded_ts(raw)
        raw = raw.where(_is_loaded_by(through))
        reloads = [*intake["reloads"], [*window, through]]
        intake = {**intake, "generation": uuid.uuid4().hex, "reloads": reloads}
    days = every(1, start_date, end_date)
    table.replace_partitions(
        with_column_descriptions(stage_lessons(raw)), days, {"intake": intake}
    )


def stage_incrementally(warehouse: Warehouse, model: Model, raw: DataFrame) -> None:
    """Add the raw rows that a staging table lacks, or stage it whole if that is not known."""
    table = model.table(warehouse)
    intake = table.progress().get("intake")
    if not intake:
        stage(warehouse, model, raw)
        return
    through = _get_max_loaded_ts(raw.where(~_is_loaded_by(intake["through"])))
    if through is None:
        return
    after = {**intake, "through": through, "reloads": []}
    rows = raw.where(is_covered_by_intake(after) & ~is_covered_by_intake(intake))
    table.append(
        with_column_descriptions(STAGING_FUNCTIONS[model](rows)), {"intake": after}
    )


def stage_deliveries(
    warehouse: Warehouse, deliveries: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Replace staging tables by deliveries, given per raw table and name, and account for each.

    Every delivery is read by its own column names and types. One that lacks a column is refused
    whole and reported with its `missing_column`. A table without an accepted delivery stays as it
    is.
    """

    def stage_table(source: str) -> DataFrame:
        model, time, hours = SOURCES[source]
        accepted, accounts = [], []
        for name, rows in deliveries[source].items():
            missing = ",".join(missing_columns(rows, source)) or None
            if missing:
                logger.error(
                    "delivery %s of %s is refused: it lacks %s", name, source, missing
                )
                rows = rows.selectExpr(
                    "CAST(NULL AS timestamp_ntz) AS time", "0 AS hours"
                )
            else:
                accepted.append(
                    STAGING_FUNCTIONS[model](conform_to_schema(rows, source))
                )
                rows = accepted[-1].selectExpr(f"{time} AS time", f"{hours} AS hours")
            accounts.append(
                rows.agg(
                    lit(source).alias("source_table"),
                    lit(name).alias("delivery"),
                    lit(missing).cast("string").alias("missing_column"),
                    count("*").alias("delivered_rows"),
                    count_if(lit(not missing)).alias("staged_rows"),
                    total("hours").alias("staged_hours"),
                    F.max("time").alias("last_event_ts"),
                )
            )
        if accepted:
            model.store(warehouse, reduce(DataFrame.unionByName, accepted))
        return reduce(DataFrame.unionByName, accounts)

    return reduce(
        DataFrame.unionByName,
        map_concurrently(warehouse.spark, stage_table, deliveries),
    )


def is_covered_by_intake(intake: Mapping) -> Column:
    """Whether a raw row is among those that a staging table's `intake` stands for."""
    held = _is_loaded_by(intake["through"])
    for first_day, last_day, through in intake["reloads"]:
        held |= (
            isnotnull("booking_ts")
            & _is_booked_between(first_day, last_day)
            & _is_loaded_by(through)
        )
    return held


def _is_loaded_by(through: str | None) -> Column:
    """Whether a row had come by a load, if there was any. One without a load time always had."""
    undated = isnull("loaded_ts")
    return (
        undated | (col("loaded_ts") <= timestamp_ntz_lit(through))
        if through
        else undated
    )


def _get_max_loaded_ts(raw: DataFrame) -> str | None:
    return raw.selectExpr("string(max(loaded_ts))").first()[0]


def _is_booked_between(first_day: str, last_day: str) -> Column:
    first = date.fromisoformat(first_day)
    last = date.fromisoformat(last_day)
    return col("booking_ts").between(
        timestamp_ntz_lit(start_of_day(first)), timestamp_ntz_lit(end_of_day(last))
    )
