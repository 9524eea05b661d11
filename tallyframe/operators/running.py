"""Running totals of each key, without ordering a key in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, key: str, order: str, value: Column, period: int, name: str,
                 total: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with ``name``: the ``total`` of ``value`` over the key's rows with a smaller ``order``, null if there are none.

    ``order`` is a whole number and ``key`` is never null. Rows are ordered
    within each ``period`` of ``order`` only; the totals of whole periods, one
    row each, are summed up apart and joined back, and ``join`` puts the two
    together. So a key that holds most rows is spread over many tasks.
    """
    within = Window.partitionBy(key, "_period").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_value", value).withColumn("_period", F.floor(F.col(order) / period))
    periods = (rows.groupBy(key, "_period").agg(total(F.col("_value")).alias("_total"))
               .select(key, "_period", total(F.col("_total")).over(earlier).alias("_periods")))
    return (rows.withColumn("_inside", total(F.col("_value")).over(within)).join(periods, [key, "_period"])
            .withColumn(name, join(F.col("_periods"), F.col("_inside")))
            .drop("_value", "_period", "_inside", "_periods"))


def greatest_before(rows: DataFrame, key: str, order: str, value: Column, period: int, name: str) -> DataFrame:
    """The greatest ``value`` among the key's rows with a smaller ``order``."""
    return total_before(rows, key, order, value, period, name, F.max, F.greatest)


def sum_before(rows: DataFrame, key: str, order: str, value: Column, period: int, name: str) -> DataFrame:
    """The sum of ``value`` over the key's rows with a smaller ``order``, 0 if there are none."""
    return total_before(rows, key, order, value, period, name, F.sum,
                        lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
