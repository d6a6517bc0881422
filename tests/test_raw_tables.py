"""Test that raw tables are conformed to the expected schema without silently introducing nulls."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal, get_expected_result
from tests.rows import collect_by_key, frame
from unspent.plans.models import STG_LESSONS
from unspent.plans.staging import stage_deliveries
from unspent.queries import core
from unspent.sources.raw import conform_to_schema, read_raw


def test_missing_column_raises_with_column_name(spark, odd_tables, tmp_path):
    renamed_df = odd_tables.lessons.withColumnRenamed("hours_booked", "duration")
    renamed_df.write.parquet(str(tmp_path / "raw_lessons.parquet"))
    with pytest.raises(ValueError, match="raw_lessons has no column hours_booked"):
        read_raw(spark, str(tmp_path), "raw_lessons")


def write_lesson_files(directory, *dfs):
    """Write each DataFrame as one `raw_lessons` file. Spark infers the schema from the first."""
    (directory / "raw_lessons.parquet").mkdir()
    for index, df in enumerate(dfs):
        pq.write_table(
            df.toArrow(), directory / "raw_lessons.parquet" / f"load {index}.parquet"
        )


@pytest.mark.parametrize(
    "column", ["lesson_id", "student_id", "booking_ts", "hours_booked"]
)
def test_missing_column_in_later_file_raises(spark, tmp_path, column):
    lessons = frame(spark, "raw_lessons", [(1, 1, "2026-01-01", 1)])
    write_lesson_files(tmp_path, lessons, lessons.drop(column), lessons)
    with pytest.raises(Exception, match=f"has no column {column}"):
        read_raw(spark, str(tmp_path), "raw_lessons").collect()


def test_files_with_all_columns_allow_nulls_and_max_values(spark, tmp_path):
    nulls_df = frame(spark, "raw_lessons", [(1, None, None, None)])
    max_values_df = nulls_df.selectExpr(
        f"{2**63 - 1} AS lesson_id",
        f"{2**63 - 1} AS student_id",
        "TIMESTAMP_NTZ '9999-12-31 00:00:00' AS booking_ts",
        "9999.99 AS hours_booked",
        "loaded_ts",
    )
    write_lesson_files(tmp_path, nulls_df, max_values_df)
    actual_df = read_raw(spark, str(tmp_path), "raw_lessons")
    assert (
        actual_df.orderBy("lesson_id").collect()
        == nulls_df.union(max_values_df).collect()
    )
    assert not any(field.metadata for field in actual_df.schema)


def test_mart_tolerates_column_type_order_and_case_drift(
    spark, odd_source, odd_tables, tmp_path
):
    casts = {
        "students": {"student_id": "string", "join_ts": "string"},
        "payments": {"hours": "bigint", "price_per_hour_usd": "decimal(38,9)"},
        "lessons": {"hours_booked": "double", "booking_ts": "string"},
    }
    for name, df in odd_tables._asdict().items():
        df = df.withColumns({c: df[c].cast(dtype) for c, dtype in casts[name].items()})
        df = df.select(*map(str.upper, reversed(df.columns))).drop("loaded_ts")
        df.write.parquet(str(tmp_path / f"raw_{name}.parquet"))
    mart = core.breakage_revenue_mart(spark, str(tmp_path))
    assert_tables_equal(mart, get_expected_result("breakage_revenue_mart", odd_source))


@pytest.mark.parametrize(
    "value",
    [
        "7.5D AS hours",
        "'many' AS hours",
        "1e12 AS price_per_hour_usd",
        "'?' AS payment_ts",
    ],
)
def test_invalid_cast_raises_even_without_ansi_mode(spark, configure, value):
    configure({"spark.sql.ansi.enabled": "false"})
    payments = frame(spark, "raw_payments", [(1, 1, "2026-01-01", 4, 10)])
    with pytest.raises(Exception, match=f"{value.split()[-1]} does not fit"):
        conform_to_schema(
            payments.drop(value.split()[-1]).selectExpr("*", value), "raw_payments"
        ).collect()


def test_zoned_timestamp_is_read_as_utc_regardless_of_session_time_zone(spark):
    lessons = frame(spark, "raw_lessons", [(1, 1, None, 1)]).drop("booking_ts")
    zoned_df = lessons.selectExpr("*", "TIMESTAMP '2025-11-02 09:30:00Z' AS booking_ts")
    assert conform_to_schema(zoned_df, "raw_lessons").first().booking_ts == datetime(
        2025, 11, 2, 9, 30
    )


def test_staging_rejects_only_deliveries_with_missing_columns(spark, warehouse):
    first, second, third = (
        frame(spark, "raw_lessons", [(n, 1, None, n)]) for n in (1, 2, 3)
    )
    deliveries = {
        "usual": first,
        "text": second.withColumn("hours_booked", second.hours_booked.cast("string")),
        "short": third.drop("student_id"),
    }
    audit_df = stage_deliveries(warehouse, {"raw_lessons": deliveries})
    assert collect_by_key(
        audit_df, "delivery", "missing_column", "delivered_rows", "staged_hours"
    ) == {
        "usual": (None, 1, 1),
        "text": (None, 1, 2),
        "short": ("student_id", 1, 0),
    }
    assert collect_by_key(
        STG_LESSONS.table(warehouse).read(), "lesson_id", "hours_booked"
    ) == {1: 1, 2: 2}
