"""Definitions of the six documented warehouse tables, with their layers and descriptions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from unspent.sources.warehouse import (
    LARGE_TABLE_OPTIONS,
    LARGE_MONTHLY_TABLE_OPTIONS,
    Table,
    TableVersion,
    Warehouse,
)

# A column name has the same meaning in every table, so descriptions are shared.
COLUMN_DESCRIPTIONS = {
    "student_id": "The student's key.",
    "join_date": "Day of sign-up.",
    "join_ts": "Time of sign-up, UTC.",
    "country_code": "The student's country, as delivered.",
    "acquisition_channel": "How the student came to sign up, as delivered.",
    "persona": "The student's motive for learning, as delivered.",
    "first_subject": "The first language that the student studied, as delivered.",
    "subject_learned": "The first language that the student studied, as delivered.",
    "payment_id": "The payment's key, which also identifies its cycle.",
    "payment_date": "Day of the payment.",
    "payment_ts": "Time of the payment, UTC.",
    "payment_month": "First day of the payment's month.",
    "payment_quarter": "First day of the payment's quarter.",
    "payment_year": "First day of the payment's year.",
    "hours": "Lesson hours bought.",
    "price_per_hour_usd": "Price of one hour in US dollars.",
    "lesson_id": "The booking's key. It repeats if the booking was delivered again.",
    "booking_date": "Day of the booking.",
    "booking_ts": "Time of the booking, UTC. With the student it decides the cycle.",
    "hours_booked": "Length of the booked lesson in hours.",
    "as_of_date": "The snapshot day. Cycles that end on or before it are closed.",
    "cycle_start_date": "Day on which the cycle starts.",
    "cycle_end_date": "Day of the student's next payment, or else the day the plan runs out.",
    "hours_purchased": "Lesson hours bought for the cycle.",
    "hours_booked_in_cycle": "Hours booked from the cycle's start up to its end.",
    "hours_unbooked": "Hours bought and never booked; at least 0.",
    "breakage_usd": "Unbooked hours times the price, in US dollars, unrounded.",
    "days_into_cycle": "Days from the cycle's start to the snapshot; 0 if it has not started.",
    "days_remaining": "Days from the snapshot to the cycle's end.",
    "hours_booked_to_as_of_date": "Hours booked in the cycle through the snapshot day.",
    "hours_remaining": "Hours bought and not yet booked; at least 0.",
    "utilization_pct": "Hours booked so far over hours bought, as a fraction; may exceed 1.",
    "expected_booking_pct": "The fraction of a plan that closed cycles booked on average.",
    "is_above_booking_pace": "Whether utilization already exceeds the expected fraction.",
    "estimation_method": "'remaining_hours' if above the booking pace, otherwise 'global_rate'.",
    "estimated_unbooked_hours": "Hours expected to stay unbooked.",
    "estimated_breakage_usd": "Estimated unbooked hours times the price, in US dollars.",
    "type": "'actual' for a closed cycle and 'predicted' for an open one.",
    "revenue": "Actual or estimated breakage in US dollars. Booked hours are no part of it.",
}


# Lineage metadata that jobs record for a model. A full overwrite resets all of these keys.
LINEAGE_KEYS = ("intake", "revision", "constants", "months")


@dataclass(frozen=True)
class Model:
    """A documented warehouse table."""

    layer: str
    name: str
    description: str
    partition_by: str | None = None

    def table(self, warehouse: Warehouse) -> Table:
        """Return the model's table in the given warehouse."""
        options = (
            LARGE_MONTHLY_TABLE_OPTIONS
            if self.partition_by == "payment_month"
            else LARGE_TABLE_OPTIONS
        )
        return warehouse.table(
            self.layer,
            self.name,
            self.partition_by,
            description=self.description,
            **options
        )

    def draft(
        self, warehouse: Warehouse, df: DataFrame, **lineage: object
    ) -> TableVersion:
        """Write a full, unpublished version with column descriptions and `LINEAGE_KEYS` metadata."""
        return self.table(warehouse).draft(
            with_column_descriptions(df), dict.fromkeys(LINEAGE_KEYS) | lineage
        )

    def store(self, warehouse: Warehouse, df: DataFrame, **lineage: object) -> None:
        """Overwrite the table by writing a draft version and publishing it."""
        self.table(warehouse).publish(self.draft(warehouse, df, **lineage))


STG_STUDENTS = Model("stg", "stg_students", "Typed students, one row per raw row.")
STG_PAYMENTS = Model("stg", "stg_payments", "Typed payments, one row per raw row.")
STG_LESSONS = Model(
    "stg", "stg_lessons", "Typed lesson bookings, one row per raw row.", "booking_date"
)
INT_BREAKAGE_ACTUAL = Model(
    "intermediate",
    "int_breakage_actual",
    "Final breakage, one row per closed cycle.",
    "payment_month",
)
INT_BREAKAGE_ESTIMATED = Model(
    "intermediate",
    "int_breakage_estimated",
    "Estimated breakage, one row per open cycle of a known student.",
)
MART = Model(
    "mart",
    "mart_breakage_revenue",
    "Actual or predicted breakage revenue, one row per payment.",
    "payment_month",
)

STAGING_MODELS = (STG_STUDENTS, STG_PAYMENTS, STG_LESSONS)
DERIVED_MODELS = (INT_BREAKAGE_ACTUAL, INT_BREAKAGE_ESTIMATED, MART)
MODELS = {model.name: model for model in (*STAGING_MODELS, *DERIVED_MODELS)}


def with_column_descriptions(df: DataFrame) -> DataFrame:
    """Attach column descriptions as metadata, persisted in the Parquet files and table version."""
    column_metadata = {
        name: {"comment": COLUMN_DESCRIPTIONS[name]} for name in df.columns
    }
    return df.select(
        *(
            col(name).alias(name, metadata=column_metadata[name])
            for name in column_metadata
        )
    )
