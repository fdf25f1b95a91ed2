"""Exact integer arithmetic, so that aggregates do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def scale_half_up(value: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``value * numerator / denominator``, rounded half up to an integer.

    The value is divided first, so that a mistyped lap count cannot overflow the product.
    """
    numerator = numerator.cast("long")
    denominator = denominator.cast("long")
    scaled_remainder = F.pmod(value, denominator) * numerator
    round_up = (2 * F.pmod(scaled_remainder, denominator) >= denominator).cast("long")
    return (
        floor_div(value, denominator) * numerator
        + floor_div(scaled_remainder, denominator)
        + round_up
    )
