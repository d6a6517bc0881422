"""Staging: cast columns and derive event dates. Rows are not filtered, cleaned or merged."""

from pyspark.sql import DataFrame

from unspent.functions.amounts import UNIT_TYPE
from unspent.settings import SEGMENT_COLUMNS

# Business columns and data types for each table, in the column order of the CSV deliveries.
STUDENT_COLUMNS = {
    "student_id": "bigint",
    "join_ts": "timestamp_ntz",
    **dict.fromkeys(SEGMENT_COLUMNS, "string"),
}
PAYMENT_COLUMNS = {
    "payment_id": "bigint",
    "student_id": "bigint",
    "payment_ts": "timestamp_ntz",
    "hours": "bigint",
    "price_per_hour_usd": UNIT_TYPE,
}
LESSON_COLUMNS = {
    "lesson_id": "bigint",
    "student_id": "bigint",
    "booking_ts": "timestamp_ntz",
    "hours_booked": UNIT_TYPE,
}


def stage_students(raw: DataFrame, *keep: str) -> DataFrame:
    """Cast the student columns, prepending `join_date` and appending the `keep` columns."""
    return _stage_table(raw, "join", STUDENT_COLUMNS, keep)


def stage_payments(raw: DataFrame, *keep: str) -> DataFrame:
    """Cast the payment columns, prepending `payment_date` and appending the `keep` columns."""
    return _stage_table(raw, "payment", PAYMENT_COLUMNS, keep)


def stage_lessons(raw: DataFrame, *keep: str) -> DataFrame:
    """Cast the lesson columns, prepending `booking_date` and appending the `keep` columns."""
    return _stage_table(raw, "booking", LESSON_COLUMNS, keep)


def _stage_table(
    raw: DataFrame, event: str, schema: dict[str, str], keep: tuple[str, ...]
) -> DataFrame:
    return raw.selectExpr(
        f"CAST(CAST({event}_ts AS timestamp_ntz) AS date) AS {event}_date",
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ),
        *keep,
    )
