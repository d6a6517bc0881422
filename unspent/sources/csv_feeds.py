"""CSV feed ingestion: every line is skipped, accepted as a typed row, or rejected with a reason.

Files are read as text and then validated against the feed's schema, so a rejected line keeps
its raw text. Records never span multiple lines, which lets Spark split large files across tasks.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from unspent.functions.csv_fields import clean_field, split_fields, parse_typed_value
from unspent.operators.staging import LESSON_COLUMNS, PAYMENT_COLUMNS, STUDENT_COLUMNS
from unspent.sources.scratch import materialize_lookup, materialize

logger = logging.getLogger(__name__)

# Maximum number of files with invalid headers to list in a load's log; the rest are only counted.
MAX_LOGGED_FILES = 20

# Archived files are restored in parts of this many lines, so that no task writes a huge file.
LINES_PER_PART = 200_000


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: column names and types in file order, with the ID column first."""

    name: str
    columns: Mapping[str, str]
    time_column: str

    @property
    def id_column(self) -> str:
        """The name of the column that identifies a row."""
        return next(iter(self.columns))


STUDENTS = Feed("students", STUDENT_COLUMNS, "join_ts")
PAYMENTS = Feed("payments", PAYMENT_COLUMNS, "payment_ts")
LESSONS = Feed("lessons", LESSON_COLUMNS, "booking_ts")
FEEDS = (STUDENTS, PAYMENTS, LESSONS)


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse `line_text` into the feed's typed columns and add a rejection `reason`, if any.

    `is_well_formed` is true when the quoting and field count are valid. In those lines each field
    is validated separately: `<column>_is_invalid` distinguishes unparseable values from empty ones.
    """
    tokenized = lines.withColumn("_fields", split_fields(col("line_text"))).withColumn(
        "is_well_formed", array_size("_fields").eqNullSafe(len(feed.columns))
    )
    cleaned_fields = {
        f"_{name}": clean_field(get("_fields", index), data_type)
        for index, (name, data_type) in enumerate(feed.columns.items())
    }
    typed_values = {
        name: parse_typed_value(col(f"_{name}"), data_type)
        for name, data_type in feed.columns.items()
    }
    invalid_flags = {
        f"{name}_is_invalid": expr(f"_{name} IS NOT NULL AND {name} IS NULL")
        for name in typed_values
    }
    reason = when(col("_fields").isNull(), "stray or unclosed quote").when(
        ~col("is_well_formed"), "wrong number of fields"
    )
    for name in feed.columns:
        reason = reason.when(col(f"{name}_is_invalid"), f"invalid {name}")
    parsed = (
        tokenized.withColumns(cleaned_fields)
        .withColumns(typed_values)
        .withColumns(invalid_flags)
    )
    return parsed.withColumn("reason", reason).drop("_fields", *cleaned_fields)


def strip_bom(line: Column | str) -> Column:
    """Remove a leading byte-order mark from a line."""
    return regexp_replace(line, "^\ufeff", "")


def header_check_columns(header: Column, feed: Feed) -> dict[str, Column]:
    """Build `status` and `missing_columns` for a header. `header` is null if the file has none."""
    line = strip_bom(coalesce(header, lit("")))
    actual = transform(
        split(line, ","),
        lambda name: regexp_replace(trim(name), r'(?s)\A"(.*)"\z', "$1"),
    )
    expected = lit(list(feed.columns))
    missing = nullif(array_join(array_except(expected, actual), ","), lit(""))
    status = (
        when(line == "", "no_header")
        .when(missing.isNotNull(), "missing_columns")
        .when(size(actual) > len(feed.columns), "extra_columns")
        .when(actual != expected, "reordered")
        .otherwise("ok")
    )
    return {"status": status, "missing_columns": missing}


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under `path`, as a batch or a stream, with source file metadata."""
    raw_lines = reader.schema("value string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return raw_lines.selectExpr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "_metadata.file_path",
        "_metadata.file_block_start = 0 AS in_first_block",
    )


def parse_data_lines(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse scanned lines once, skipping each file's first line and all empty lines.

    Returns `file_name`, the typed columns, `reason` and, for rejected lines, `line_text`. Headers
    are detected by position, so a mid-file header is rejected like any other malformed line.
    Fields are also always mapped by position; a header that does not match the schema is logged.
    """
    indexed_lines = raw_lines.withColumn("position", monotonically_increasing_id())
    parsed = materialize(
        parse_lines(indexed_lines, feed).selectExpr(
            "file_path",
            "in_first_block",
            "position",
            *feed.columns,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )
    )
    status = header_check_columns(col("header"), feed)["status"]
    headers = materialize_lookup(
        _extract_headers(parsed).withColumn("status", status).drop("header")
    )
    if headers is not None:
        _log_invalid_headers(headers.where("status != 'ok'"), feed)
        parsed = parsed.join(headers.select("position"), "position", "anti")
    return parsed.where("line_text IS DISTINCT FROM ''").select(
        _source_file_name(col("file_path")), *feed.columns, "reason", "line_text"
    )


def flag_header_lines(raw_lines: DataFrame) -> DataFrame:
    """Flag each file's first line, returning `file_name`, `line_text` and `is_header`."""
    lines = materialize(raw_lines.withColumn("position", monotonically_increasing_id()))
    headers = _extract_headers(lines).select("position", lit(True).alias("is_first"))
    return lines.join(headers, "position", "left").select(
        _source_file_name(col("file_path")),
        "line_text",
        isnotnull("is_first").alias("is_header"),
    )


def accepted_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return valid rows from `parse_data_lines`, keeping duplicate rows and duplicate or null IDs."""
    return lines.where("reason IS NULL").select(*feed.columns)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines from `parse_data_lines`, with their file name and rejection reason."""
    return lines.where("reason IS NOT NULL").select("file_name", "line_text", "reason")


def parse_archive(archive: DataFrame, feed: Feed) -> DataFrame:
    """Parse archived lines (`file_name`, `line_no`, `line_text`) and add an `is_skipped` flag."""
    flagged = archive.withColumn("is_skipped", expr("line_no = 1 OR line_text = ''"))
    return parse_lines(flagged, feed)


def restore_files(archive: DataFrame, output_dir: str) -> None:
    """Append archived lines to `output_dir` as files under `file_name=<name>/part=<n>/...`.

    Each part is a standalone CSV file with the original header and line order.
    """
    data_lines = archive.where("line_no != 1").selectExpr(
        "file_name", f"line_no div {LINES_PER_PART} AS part", "line_no", "line_text"
    )
    first_lines = archive.where("line_no = 1").groupBy("file_name")
    headers = (
        data_lines.select("file_name", "part")
        .distinct()
        .join(
            first_lines.agg(F.min("line_text").alias("line_text")), "file_name", "left"
        )
        .fillna("", "line_text")
    )
    (
        data_lines.unionByName(headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "part")
        .text(output_dir, lineSep="\r\n")
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each `file_path` as `header`, along with its `position`."""
    lines_by_file = lines.where("in_first_block").groupBy("file_path")
    return lines_by_file.agg(
        F.min("position").alias("position"),
        min_by("line_text", "position").alias("header"),
    )


def _log_invalid_headers(invalid_headers: DataFrame, feed: Feed) -> None:
    if sample := invalid_headers.select("file_path", "status").take(MAX_LOGGED_FILES):
        logger.warning(
            "%d %s files do not start with the header %s, and are read in that order anyway: %s",
            invalid_headers.count(),
            feed.name,
            ",".join(feed.columns),
            "; ".join(f"{path} ({status})" for path, status in sample),
        )


def _source_file_name(file_path: Column) -> Column:
    """Return the file's base name, or the original file name for a restored part."""

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    partition_value = regexp_extract(
        file_path, "/file_name=([^/]+)/part=[^/]+/[^/]+$", 1
    )
    # The path is URI-encoded and Spark also escapes partition values, so decode those twice.
    encoded_name = when(partition_value != "", unescape(partition_value)).otherwise(
        substring_index(file_path, "/", -1)
    )
    return unescape(encoded_name).alias("file_name")
