"""Strict CSV field parsing with Spark expressions.

Spark's CSV reader repairs stray quotes, and its casts accept '1e3', '+5' or a date without a time.
Silently repairing a line can misstate revenue, so values that do not exactly match the format of
their declared type are treated as invalid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

from unspent.functions.amounts import UNIT_TYPE

# Matches a quoted field with inner quotes doubled, or an unquoted field with no quotes or commas.
# Possessive quantifiers let lines of any length match without backtracking.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted format for each data type, after trimming surrounding spaces.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    UNIT_TYPE: r"-?[0-9]{1,9}(\.[0-9]{1,9})?",
    "timestamp_ntz": (
        r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    ),
}


def split_fields(line: Column) -> Column:
    """The fields of a line, still quoted; null if it has a stray or unclosed quote."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), raw_fields
    )


def clean_field(field: Column, data_type: str) -> Column:
    """Unquote a field, trim spaces for non-string types, and convert empty values to null."""
    unquoted = field.substr(lit(2), length(field) - 2)
    text = when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
    return nullif(text if data_type == "string" else trim(text), lit(""))


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Parse text as `data_type`, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
