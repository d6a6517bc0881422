"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their `row_count`."""
    return _count_by(df.where(col(column).isNotNull()), column).where("row_count > 1")


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.where(col(column).isNull())


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the non-null values that are not in `accepted_values`, with their `row_count`."""
    value = col(column)
    return _count_by(
        df.where(value.isNotNull() & ~value.isin(*accepted_values)), column
    )


def find_unmatched_rows(df: DataFrame, column: str, reference: DataFrame) -> DataFrame:
    """Return the rows whose value does not occur in the same column of `reference`.

    Spark greatly underestimates the size of one column of a wide table, and would collect millions
    of values on the driver to broadcast them. A sort-merge join keeps them distributed.
    """
    return df.join(reference.select(column).hint("merge"), column, "anti")


def _count_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("row_count"))
