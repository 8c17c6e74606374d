"""Numeric parsing and arithmetic for dirty data. Invalid values become null instead of raising."""

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    get,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

from terraloom.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite. Uses range checks to allow Parquet predicate pushdown."""
    max_float = sys.float_info.max
    return reduce(
        operator.and_,
        (as_column(value).between(-max_float, max_float) for value in values),
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def to_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null for invalid text or on overflow."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def to_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double. Placeholders such as '..' or 'NaN' become null."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return `new / old - 1`, or null if either value is null or `old` is 0."""
    return try_divide(new, old) - 1


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even. The result is a double and is never negative zero."""
    return rint(value) + 0.0


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full bigint range."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def readable_size(n_bytes: ColumnOrName) -> Column:
    """Format a byte count as a human-readable string such as '1.5 MB', using base-1024 units."""
    n_bytes = as_column(n_bytes)
    exponent = sum(
        (n_bytes >= 1024**power).cast("int") for power in range(1, len(BYTE_UNITS))
    )
    return format_string(
        "%.1f %s",
        n_bytes / F.pow(lit(1024), exponent),
        get(lit(list(BYTE_UNITS)), exponent),
    )
