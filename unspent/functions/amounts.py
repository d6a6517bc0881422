"""Decimal arithmetic for hours, money and rates.

Estimates branch on a strict comparison of two rates, so the last digit matters and amounts use
decimal types. Precisions are chosen so that Spark keeps a scale of nine in products and
quotients; wider operands would reduce it to six. String operands are parsed as SQL expressions.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    try_divide,
    when,
)

# Prices, rates and hours per lesson.
UNIT_TYPE = "decimal(18,9)"
# Sums and products of UNIT_TYPE values.
AMOUNT_TYPE = "decimal(28,9)"
CENTS_TYPE = "decimal(28,2)"

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Parse a SQL expression string, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def to_amount(value: Expression) -> Column:
    """Cast to `AMOUNT_TYPE`, rounding half away from zero to nine decimal places."""
    return as_column(value).cast(AMOUNT_TYPE)


def zero_if_null(value: Expression) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def total(value: Expression) -> Column:
    """Aggregate non-null values into a decimal sum, returning 0 if there are none."""
    return to_amount(zero_if_null(F.sum(as_column(value))))


def clamp_non_negative(value: Expression) -> Column:
    """Clamp negative values to zero. Unlike `greatest`, this propagates nulls."""
    value = as_column(value)
    return when(value < 0, 0).otherwise(value)


def least_or_null(left: Expression, right: Expression) -> Column:
    """Return the smaller value. Unlike `least`, the result is null if either input is null."""
    left, right = as_column(left), as_column(right)
    return when(left <= right, left).when(left > right, right)


def decimal_divide(numerator: Expression, denominator: Expression) -> Column:
    """Divide an amount by an integer, rounding to nine decimal places; null on division by zero."""
    return to_amount(try_divide(as_column(numerator), as_column(denominator)))


def divide_and_round(
    numerator: Expression, denominator: Expression, scale: int
) -> Column:
    """Divide two amounts, rounding half away from zero to `scale` places; null on division by zero.

    The quotient is first truncated to one extra decimal place to avoid double rounding.
    """
    scaled = to_amount(numerator) * lit(Decimal(10 ** (scale + 1)))
    truncated = call_function("div", scaled, nullif(to_amount(denominator), lit(0)))
    return (truncated * lit(Decimal(1).scaleb(-scale - 1))).cast(f"decimal(28,{scale})")


def float_divide(numerator: Expression, denominator: Expression) -> Column:
    """Divide as doubles without rounding; null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mean_rate(share_sum: Expression, count: Expression) -> Column:
    """Compute the mean share, rounded once to nine decimal places (`avg` rounds twice)."""
    return decimal_divide(share_sum, count).cast(UNIT_TYPE)


def cast_to_doubles(*column_names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that casts the given columns to double."""
    return {name: col(name).cast("double") for name in column_names}
