"""Numeric expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# From this magnitude up, consecutive doubles are at least 2 apart, and floor() soon exceeds the range of a long.
_DOUBLE_EXACT_INT_LIMIT = 2.0**53
_FLOAT_DIGITS = 9
# The rounding interval of a power of two extends twice as far above it as below. This factor gives its midpoint.
_MIDPOINT_ABOVE_POWER_OF_TWO = 1 + 2.0**-26


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_to_even(value: Column) -> Column:
    """Round a finite number of any magnitude down to a multiple of two, as a double."""
    as_double = value.cast("double")
    return F.when(
        F.abs(as_double) < _DOUBLE_EXACT_INT_LIMIT, F.floor(as_double / 2) * 2.0
    ).otherwise(as_double)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the mean of ``value``, counting each row as ``weight`` observations."""
    return F.sum(value.cast("double") * weight) / F.sum(weight)


def square(value: Column) -> Column:
    """Return the square of the value."""
    return value * value


def format_shortest_scientific(value: Column) -> Column:
    """Format a finite 32-bit float like ``1.0E7``, with the fewest digits that round-trip. Java 17 may print more."""
    patterns = F.lit(
        ["0E0", *(f"0.{'0' * places}E0" for places in range(1, _FLOAT_DIGITS))]
    )
    targets = [
        value.cast("double"),
        value.cast("double") * _MIDPOINT_ABOVE_POWER_OF_TWO,
    ]
    candidates = F.transform(
        patterns,
        lambda fmt: F.array(
            *(F.call_function("format_number", x, fmt) for x in targets)
        ),
    )
    shortest = F.get(
        F.filter(F.flatten(candidates), lambda text: text.cast("float") == value), 0
    )
    return F.regexp_replace(shortest, r"^(-?\d)E", "$1.0E")
