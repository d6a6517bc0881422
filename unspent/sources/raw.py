"""Declared schemas, readers and incremental load windows for the raw tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from unspent.functions.casts import cast_to_declared_type
from unspent.functions.times import timestamp_ntz_lit
from unspent.session import map_concurrently
from unspent.sources.parquet import read_with_required_columns

CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    "raw_students": (
        "student_id bigint, join_ts timestamp_ntz, country_code string,"
        " acquisition_channel string, persona string, first_subject string,"
        " loaded_ts timestamp_ntz"
    ),
    **dict.fromkeys(
        ("raw_payments", "archive_payments"),
        "payment_id bigint, student_id bigint, payment_ts timestamp_ntz, hours int,"
        " price_per_hour_usd decimal(9,2), loaded_ts timestamp_ntz",
    ),
    **dict.fromkeys(
        ("raw_lessons", "archive_lessons"),
        "lesson_id bigint, student_id bigint, booking_ts timestamp_ntz,"
        " hours_booked decimal(6,2), loaded_ts timestamp_ntz",
    ),
    "refunds": (
        "refund_id bigint, payment_id bigint, refund_ts timestamp_ntz,"
        " amount_usd decimal(12,2), loaded_ts timestamp_ntz"
    ),
    "payment_updates": (
        "update_id bigint, payment_id bigint, student_id bigint, payment_ts timestamp_ntz,"
        " hours int, price_per_hour_usd decimal(9,2), voided boolean, loaded_ts timestamp_ntz"
    ),
    **dict.fromkeys(
        ("students_csv", "payments_csv", "lessons_csv"),
        "line_id bigint, file_name string, line_no int, line_text string",
    ),
}


def read_raw(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a raw table by name and enforce its declared schema with `conform_to_schema`.

    `source` is either a directory containing `<table_name>.parquet`, where every file must have the
    required columns, or `catalog:<namespace>` for a table of any format in the session catalog.
    """
    if str(source).startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}"),
            table_name,
        )
    return conform_to_schema(
        read_with_required_columns(
            spark, f"{source}/{table_name}.parquet", _get_required_columns(table_name)
        ),
        table_name,
    )


def missing_columns(df: DataFrame, table_name: str) -> list[str]:
    """List declared columns missing from `df`, ignoring `loaded_ts`, which only some jobs need."""
    actual_columns = set(map(str.lower, df.columns))
    return [
        column
        for column in _get_required_columns(table_name)
        if column not in actual_columns
    ]


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select a raw table's declared columns by name, casting any whose types differ.

    A missing required column raises an error. Reading it as null could drop bookings and turn
    entire plans into revenue.
    """
    if missing := missing_columns(df, table_name):
        raise ValueError(f"{table_name} has no column {', '.join(missing)}")
    if df.dtypes == list(_get_declared_types(table_name).items()):
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    target_types = {
        column: data_type
        for column, data_type in _get_declared_types(table_name).items()
        if column in source_fields
    }
    return df.select(
        *(
            cast_to_declared_type(source_fields[c], data_type).alias(c)
            for c, data_type in target_types.items()
        )
    )


def _get_declared_types(table_name: str) -> dict[str, str]:
    return dict(field.split(" ") for field in SCHEMAS[table_name].split(", "))


def _get_required_columns(table_name: str) -> list[str]:
    return [
        column for column in _get_declared_types(table_name) if column != "loaded_ts"
    ]


def _read_all(
    spark: SparkSession, source: str, prefix: str, names: Sequence[str]
) -> list[DataFrame]:
    return map_concurrently(
        spark, lambda name: read_raw(spark, source, f"{prefix}_{name}"), names
    )


class Tables(NamedTuple):
    """The students, payments and lessons DataFrames, either raw or staged."""

    students: DataFrame
    payments: DataFrame
    lessons: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Tables":
        """Read the three raw tables from `source`."""
        return cls(*_read_all(spark, source, "raw", cls._fields))


def read_payments_and_lessons(
    spark: SparkSession, source: str, prefix: str = "raw"
) -> list[DataFrame]:
    """Read the two 'raw' or 'archive' event tables, for jobs that need no student attributes."""
    return _read_all(spark, source, prefix, ("payments", "lessons"))


class Load(NamedTuple):
    """A `loaded_ts` window from `since` (inclusive) to `before` (exclusive). None is unbounded."""

    since: datetime | None = None
    before: datetime | None = None

    @property
    def name(self) -> str:
        """The identifier a table records once it has ingested this load."""
        return "..".join(bound.isoformat() if bound else "" for bound in self)

    @classmethod
    def from_name(cls, name: str) -> "Load":
        """Parse a load name such as '2026-03-01..2026-04-01' or '..2026-03-01T06:00'."""
        return cls(
            *(
                datetime.fromisoformat(part) if part else None
                for part in name.split("..")
            )
        )

    def overlaps(self, other: "Load") -> bool:
        """Return whether the two load windows overlap."""
        since = max(load.since or datetime.min for load in (self, other))
        return since < min(load.before or datetime.max for load in (self, other))

    def of(self, df: DataFrame) -> DataFrame:
        """Filter a raw table to this load window."""
        if self.since:
            df = df.where(col("loaded_ts") >= timestamp_ntz_lit(self.since))
        if self.before:
            df = df.where(col("loaded_ts") < timestamp_ntz_lit(self.before))
        return df


def split_into_loads(boundaries: Sequence[datetime]) -> list[Load]:
    """Return contiguous load windows that cover all rows, in chronological order."""
    return [
        Load(since, before)
        for since, before in pairwise([None, *sorted(boundaries), None])
    ]
