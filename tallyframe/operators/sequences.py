"""Gaps between consecutive events of each key, without ordering a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_gaps(events: DataFrame, key: str, time: str, period: int) -> DataFrame:
    """Per key: events ``n``, ``span`` (last - first) and ``max_gap`` in the unit of ``time``.

    Events are ordered within each ``period`` of time only, so one with many
    events is spread over many tasks. The gaps between periods come from each
    period's first and last event. ``max_gap`` is null for a single event.
    """
    within = Window.partitionBy(key, "_period").orderBy(time)
    periods = (events.select(key, time, F.floor(F.col(time) / period).alias("_period"))
               .withColumn("_gap", F.col(time) - F.lag(time).over(within))
               .groupBy(key, "_period").agg(F.count(F.lit(1)).alias("_n"), F.min(time).alias("_first"),
                                            F.max(time).alias("_last"), F.max("_gap").alias("_gap")))
    edge = F.col("_first") - F.lag("_last").over(Window.partitionBy(key).orderBy("_period"))
    return periods.withColumn("_edge", edge).groupBy(key).agg(
        F.sum("_n").alias("n"), (F.max("_last") - F.min("_first")).alias("span"),
        F.greatest(F.max("_gap"), F.max("_edge")).alias("max_gap"))
