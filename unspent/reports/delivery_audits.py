"""Pre-load data quality audits for a CSV delivery. `parsed` is the output of `parse_archive`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from unspent.functions.amounts import zero_if_null
from unspent.operators.joins import join_salted
from unspent.sources.csv_feeds import Feed, header_check_columns, strip_bom
from unspent.sources.scratch import materialize


def audit_feed_headers(
    lines: DataFrame, feed: Feed, first_by: str = "line_text"
) -> DataFrame:
    """Check each file's header against the feed's columns and count data lines that repeat it.

    `lines` must have `file_name`, `line_text` and `is_header`. If a file name has multiple headers,
    the one with the smallest `first_by` value is used.
    """
    is_data = expr("NOT is_header AND line_text != ''")
    line_counts = lines.groupBy("file_name").agg(count_if(is_data).alias("data_lines"))
    first_header = min_by("line_text", first_by).alias("header")
    headers = materialize(
        lines.where("is_header").groupBy("file_name").agg(first_header)
    )
    join_keys = ["file_name", "text"]
    data_lines = (
        lines.where(is_data)
        .select("file_name", strip_bom("line_text"))
        .toDF(*join_keys)
    )
    header_lines = headers.select("file_name", strip_bom("header")).toDF(*join_keys)
    repeated_headers = (
        join_salted(data_lines, header_lines, join_keys, "semi")
        .groupBy("file_name")
        .count()
    )
    header_checks = header_check_columns(col("header"), feed)
    return (
        line_counts.join(headers, "file_name", "left")
        .join(repeated_headers, "file_name", "left")
        .select(
            lit(feed.name).alias("feed"),
            "file_name",
            *(column.alias(name) for name, column in header_checks.items()),
            "data_lines",
            zero_if_null("count").alias("repeated_headers"),
        )
    )


def type_profile(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Count null, invalid, valid and distinct values per column across well-formed lines."""
    should_profile = expr("is_well_formed AND NOT is_skipped")

    def profile_column(col_name: str) -> Column:
        value = when(should_profile, col(col_name))
        line_count = count_if(should_profile)
        valid_count = count(value)
        invalid_count = count_if(should_profile & col(f"{col_name}_is_invalid"))
        return struct(
            lit(feed.name).alias("feed"),
            lit(col_name).alias("column_name"),
            line_count.alias("line_count"),
            (line_count - valid_count - invalid_count).alias("null_count"),
            invalid_count.alias("invalid_count"),
            valid_count.alias("valid_count"),
            count_distinct(value).alias("distinct_values"),
        )

    profiles = parsed.agg(array(*map(profile_column, feed.columns)).alias("columns"))
    return profiles.select(inline("columns"))


def delivery_audit(parsed: DataFrame, feed: Feed) -> DataFrame:
    """One row that accounts for every line, and counts missing, repeated and conflicting ids."""
    outcome = expr(
        """CASE WHEN is_skipped THEN 'skipped' WHEN reason IS NULL THEN 'accepted'
                ELSE 'rejected' END"""
    )
    lines = materialize(
        parsed.select("file_name", outcome.alias("outcome"), *feed.columns)
    )
    duplicate_counts = (
        lines.where(f"outcome = 'accepted' AND {feed.id_column} IS NOT NULL")
        .groupBy(*feed.columns)
        .count()
        .groupBy(feed.id_column)
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
        .selectExpr(
            "count_if(rows > 1) AS repeated_ids",
            "count_if(versions > 1) AS conflicting_ids",
        )
    )
    outcome_counts = lines.selectExpr(
        "count(DISTINCT file_name) AS file_count",
        "count_if(outcome = 'skipped') AS skipped_lines",
        "count_if(outcome = 'rejected') AS rejected_lines",
        "count_if(outcome = 'accepted') AS accepted_rows",
        f"count_if(outcome = 'accepted' AND {feed.id_column} IS NULL) AS null_id_rows",
    )
    all_counts = outcome_counts.unionByName(duplicate_counts, allowMissingColumns=True)
    return all_counts.agg(
        lit(feed.name).alias("feed"),
        *(zero_if_null(F.sum(name)).alias(name) for name in all_counts.columns),
    )
