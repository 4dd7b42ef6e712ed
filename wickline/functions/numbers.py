"""Predicates and ratios for measures that may be zero, negative, NaN or infinite."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, ln, try_divide, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_finite(*columns: Column | str) -> Column:
    """Check that all values are finite. Spark orders NaN above infinity, so NaN fails too."""
    return all_of(F.abs(column) < math.inf for column in columns)


def all_positive(*columns: str) -> Column:
    """Check that all values are positive. NaN passes, so use this only on finite values."""
    return all_of(col(column) > 0 for column in columns)


def bit_length(number: Column) -> Column:
    """Return the number of binary digits in a non-negative integer (1 for zero)."""
    return length(F.bin(number))


def relative_change(start_col: str, end_col: str) -> Column:
    """Return the relative change between two prices, or null unless both are positive."""
    return when(all_positive(start_col, end_col), col(end_col) / col(start_col) - 1)


def log_ratio(numerator: str, denominator: str) -> Column:
    """Return the natural logarithm of a ratio, or null where it is undefined."""
    return ln(try_divide(numerator, denominator))
