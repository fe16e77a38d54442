"""Numeric column expressions that represent invalid numbers as null."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poisson(1) CDF, truncated where a 32-bit hash can no longer distinguish it from 1.
_POISSON_CDF = tuple(accumulate(1 / (math.e * math.factorial(n)) for n in range(12)))
POISSON_BOUNDS = tuple(
    round((probability - 0.5) * 2**32) for probability in _POISSON_CDF
)


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(is_finite(number), number)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return F.nanvl(value, F.lit(None))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round by scaling, rounding half to even and scaling back. Never returns -0.0."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers exactly, without casting to double."""
    return F.call_function("div", value, F.lit(divisor))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the non-null values into a weighted mean, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def offset_from(value: Column, origin: Column) -> Column:
    """Return ``value - origin`` as a double, subtracting first to keep large integers precise."""
    exact_diff = F.try_subtract(value, origin).cast("double")
    return F.coalesce(exact_diff, value.cast("double") - origin)


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimals so that mathematically equal ratios compare as equal."""
    return F.round(value, 9)


def poisson_draw(*seeds: Column | str) -> Column:
    """Draw a deterministic Poisson(1) sample by hashing the seed columns."""
    seed_hash = F.hash(*seeds)
    cases = (F.when(seed_hash < bound, n) for n, bound in enumerate(POISSON_BOUNDS))
    return F.coalesce(*cases, F.lit(len(POISSON_BOUNDS)))
