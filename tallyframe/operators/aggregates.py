"""Aggregate expressions with the NaN, null and default rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.numbers import WHOLE_FROM, nan_to_null


def min_ignoring_nan(c: Column) -> Column:
    """Smallest value with NaN skipped; null when every value is NaN or null."""
    return F.min(nan_to_null(c))


def max_ignoring_nan(c: Column) -> Column:
    return F.max(nan_to_null(c))


def max_floored(c: Column, floor: float = 0.0) -> Column:
    """The larger of ``floor`` and the greatest non-NaN value (``floor`` if none)."""
    return F.greatest(F.max(nan_to_null(c)), F.lit(floor))


def sum_or_zero(c: Column) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0))


def sum_finite_or_zero(c: Column) -> Column:
    """Sum of the non-null, non-NaN values as a double, 0 when there are none."""
    return F.coalesce(F.sum(nan_to_null(c).cast("double")), F.lit(0.0))


def min_capped(c: Column, cap: int = 10) -> Column:
    """Smallest non-null value, never above ``cap``; ``cap`` when there is none."""
    return F.least(F.coalesce(F.min(c), F.lit(cap)), F.lit(cap))


def exact_sum(c: Column) -> tuple[Column, Column]:
    """Sum carried in decimal so that the result does not depend on row order.

    Returns (sum, has_nan): the decimal sum of the non-NaN values (null when
    there are none, and null as well when any value is NaN), rounded half-even
    to six decimals, and whether any value was NaN. Large amounts are summed
    apart from the others, so that both keep all their digits; a sum of more
    than 32 digits before the point raises an error.
    """
    has_nan = F.max(F.isnan(c.cast("double")).cast("int")) == 1
    number = nan_to_null(c.cast("double"))
    small = F.sum(F.when(F.abs(number) < WHOLE_FROM, number.try_cast("decimal(38,18)")))
    large = F.sum(F.when(F.abs(number) >= WHOLE_FROM, F.coalesce(number.try_cast("decimal(32,0)"), F.raise_error(
        F.concat(F.lit("amount too large: "), number.cast("string"))))))
    zero = F.lit(0).cast("decimal(38,6)")
    dec = F.when(small.isNotNull() | large.isNotNull(), (
        F.coalesce(large.cast("decimal(38,6)"), zero) + F.coalesce(F.bround(small, 6).cast("decimal(38,6)"), zero)
    ).cast("decimal(38,6)"))
    return F.when(has_nan, F.lit(None)).otherwise(dec), has_nan
