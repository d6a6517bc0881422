"""Strict casts that raise an error instead of producing null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType, FractionalType, StructField, TimestampType

from unspent.functions.amounts import UNIT_TYPE


def cast_to_declared_type(field: StructField, declared_type: str) -> Column:
    """Cast a source column to a type compatible with `declared_type`.

    Integers and decimals of any width that staging supports keep their values. Other types are
    cast, raising an error for values that do not fit. Amounts are rounded to nine decimal places,
    and timezone-aware timestamps are converted to UTC.
    """
    value = col(field.name)
    source_type = field.dataType
    target_type = (
        UNIT_TYPE
        if declared_type.startswith("decimal")
        else {"int": "bigint"}.get(declared_type, declared_type)
    )
    if source_type.simpleString() in (declared_type, target_type):
        return value
    if target_type == UNIT_TYPE and isinstance(source_type, DecimalType):
        if max(source_type.scale, source_type.precision - source_type.scale) <= 9:
            return value
    if target_type == "timestamp_ntz" and isinstance(source_type, TimestampType):
        epoch = lit("1970-01-01").cast(target_type)
        return timestamp_add("microsecond", unix_micros(value), epoch)
    converted = value.try_cast(target_type)
    is_valid = converted.isNotNull()
    if target_type == "bigint" and isinstance(source_type, FractionalType):
        is_valid &= converted == value
    error_message = concat(
        lit(f"{field.name} does not fit {target_type}: "), value.cast("string")
    )
    return when(value.isNull() | is_valid, converted).otherwise(
        raise_error(error_message)
    )
