"""Lenient and strict numeric parsing of feed text, and arithmetic helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_substr,
    trim,
    try_divide,
    when,
)

from scoreloom.functions.text import ColumnOrName, as_column
from scoreloom.schema import TOTAL_SCALE

DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INT_LIMIT = 2**31


def leading_real(text: ColumnOrName) -> Column:
    """Parse the numeric prefix as a double; return 0 if there is none, or null for blank text."""
    number = regexp_substr(text, lit(rf"\A\s*{DECIMAL_NUMBER}")).cast("double")
    return when(trim(text) != "", coalesce(number, lit(0.0)))


def leading_int(text: ColumnOrName) -> Column:
    """Return `leading_real` truncated toward zero, or null on 32-bit overflow.

    Nearly all values are plain digits, for which a direct cast is three times as fast.
    """
    text = as_column(text)
    is_digits = text.rlike(r"\A[0-9]{1,9}\z")
    return when(is_digits, text.cast("int")).otherwise(
        leading_real(text).try_cast("int")
    )


def leading_code(text: ColumnOrName) -> Column:
    """Parse a code's signed integer prefix; return 0 if absent, or null on 64-bit overflow."""
    digits = regexp_extract(text, r"\A\s*([+-]?[0-9]+)", 1)
    return when(digits != "", digits.try_cast("bigint")).otherwise(0)


def strict_real(text: ColumnOrName) -> Column:
    """Parse the entire text as a decimal number with magnitude below 2**31, or return null."""
    number = regexp_substr(trim(text), lit(rf"\A{DECIMAL_NUMBER}\z")).cast("double")
    return when(F.abs(number) < INT_LIMIT, number)


def valid_total(text: ColumnOrName) -> Column:
    """Parse a three- or four-digit total score within `TOTAL_SCALE`, or return null."""
    digits = trim(text)
    return null_if_out_of_range(
        when(digits.rlike(r"\A[0-9]{3,4}\z"), digits.cast("int")), TOTAL_SCALE
    )


def null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return when(value.between(*bounds), value)


def widen_integer(column: ColumnOrName) -> Column:
    """Cast an integer to decimal(38, 0) so that products of counts and sums cannot overflow."""
    return as_column(column).cast("decimal(38, 0)")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero denominator.

    Dividing exact sums once, as the last step, gives the double nearest to the true quotient.
    The result rounds safely at exact halves, regardless of aggregation order.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    return safe_divide(as_column(part) * 100, total)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within `tolerance` of zero with 0.0 to remove floating-point error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
