"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8, returning empty bytes for null."""
    return empty_if_null(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a regular expression, returning 0 for null."""
    return regexp_count(empty_if_null(text), lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if an array lambda references it."""
    return transform(array(value), lambda x: func(x))[0]
