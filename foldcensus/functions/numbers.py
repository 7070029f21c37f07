"""Column expressions for parsing, cleaning and summing numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_seconds,
    when,
)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Adding and then subtracting this constant rounds a value to a multiple of 2**-20.
_SPLIT_FACTOR = float(2**32)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def decimal_number(text: Column) -> Column:
    """Parse ``text`` as a double; return null unless the entire string is a finite decimal."""
    return when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def whole_number(text: Column) -> Column:
    """Parse ``text`` as an integer; return null unless it consists of one to nine digits."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def split_for_summation(value: Column) -> tuple[Column, Column]:
    """Split a double into high-order and low-order parts that sum to it exactly.

    For confidence scores, each part can be summed over millions of rows without rounding error, so
    the total is independent of row order and reproducible across runs.
    """
    high = (value + _SPLIT_FACTOR) - _SPLIT_FACTOR
    return high, value - high


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer value down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
