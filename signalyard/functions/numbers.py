"""Numeric expressions with well-defined edge cases."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_to_hundredths(value: Column) -> Column:
    """Round a double's exact binary value to two decimals, half to even, like C's ``%.2f``.

    Spark rounds the shortest decimal representation instead, which turns 0.575 (stored as
    0.57499...) into 0.58. Here the value is split into two short mantissas whose products with 200
    are exact, so the comparison with the midpoint is exact too.
    """
    scaled_floor = F.floor(value * 100)
    high_part = value.cast("float").cast("double")
    midpoint_offset = (high_part * 200 - (scaled_floor * 2 + 1)) + (
        value - high_part
    ) * 200
    increment = F.when(midpoint_offset == 0, F.pmod(scaled_floor, F.lit(2))).otherwise(
        (midpoint_offset > 0).cast("int")
    )
    return (scaled_floor + increment) / 100


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and keys.

    Unlike ``rand``, it is stable across task retries and repartitioning.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
