"""Helpers for small handwritten raw tables. Timestamps and decimals are passed as strings."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from unspent.sources.raw import SCHEMAS, Tables

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,2)": pa.decimal128(9, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(6,2)": pa.decimal128(6, 2),
}
DEFAULT_LOAD_DATE = "2025-01-01"


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build a raw Arrow table. An omitted load time (last column) defaults to before all events."""
    fields = [field.split(" ") for field in SCHEMAS[table_name].split(", ")]
    padded_rows = [(*row, DEFAULT_LOAD_DATE)[: len(fields)] for row in rows]
    string_rows = [
        [None if value is None else str(value) for value in row] for row in padded_rows
    ]
    return pa.table(
        {
            column: pa.array([row[index] for row in string_rows], pa.string()).cast(
                ARROW_TYPES[dtype]
            )
            for index, (column, dtype) in enumerate(fields)
        }
    )


def frame(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` using the named raw table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_tables(
    spark: SparkSession,
    students: Sequence[tuple] = (),
    payments: Sequence[tuple] = (),
    lessons: Sequence[tuple] = (),
) -> Tables:
    """Build the raw students, payments and lessons tables."""
    return Tables(
        frame(spark, "raw_students", students),
        frame(spark, "raw_payments", payments),
        frame(spark, "raw_lessons", lessons),
    )


def make_student(
    student_id: int, country="DE", channel="Organic", persona="hobbyist"
) -> tuple:
    """Build a student row with typical default values."""
    return student_id, "2025-01-01", country, channel, persona, "english"


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to its column value, or to a tuple if several columns are given."""
    rows = df.select(key, *columns).toArrow().to_pylist()
    values = [tuple(row[name] for name in columns) for row in rows]
    by_key = {
        row[key]: value if len(value) > 1 else value[0]
        for row, value in zip(rows, values)
    }
    assert len(by_key) == len(rows), f"{key} repeats"
    return by_key
