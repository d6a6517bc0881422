"""Payment corrections and voids. For each payment, the update with the highest ID is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from unspent.operators.staging import stage_payments


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each payment, regardless of duplicates or arrival order."""
    update_cols = (
        "update_id",
        "student_id",
        "payment_ts",
        "hours",
        "price_per_hour_usd",
        "voided",
    )
    latest_updates = updates.groupBy("payment_id").agg(
        F.max(struct(*update_cols)).alias("newest")
    )
    return latest_updates.select("payment_id", "newest.*")


def stage_original_payments(payments: DataFrame) -> DataFrame:
    """Stage payments as originally delivered, with a null `last_update_id`."""
    return _to_payment_schema(payments, "NULL")


def stage_corrected_payments(latest_updates: DataFrame) -> DataFrame:
    """Stage the latest updates as full replacement payment rows, excluding voided payments."""
    return _to_payment_schema(latest_updates.where("voided IS NOT TRUE"), "update_id")


def apply_updates(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the payments with the latest updates upserted and voided payments removed."""
    unchanged_payments = payments.join(
        updates.select("payment_id").distinct(), "payment_id", "anti"
    )
    return stage_original_payments(unchanged_payments).unionByName(
        stage_corrected_payments(get_latest_updates(updates))
    )


def _to_payment_schema(df: DataFrame, update_id_expr: str) -> DataFrame:
    return stage_payments(df, f"bigint({update_id_expr}) AS last_update_id").select(
        "payment_id",
        "student_id",
        "payment_date",
        "payment_ts",
        "hours",
        "price_per_hour_usd",
        "last_update_id",
    )
