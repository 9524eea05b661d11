"""Minimum with ties, range filters, ranks and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def min_with_ties(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the global minimum (all ties kept).

    The minimum is an uncorrelated scalar subquery; Spark evaluates it once
    and reuses the exchange of ``df``.
    """
    return df.where(F.col(col) == df.agg(F.min(col)).scalar())


def outside_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows with ``col`` strictly above ``high`` or strictly below ``low``."""
    return df.where((F.col(col) > F.lit(high)) | (F.col(col) < F.lit(low)))


def rank_by_histogram(df: DataFrame, value: str, rank_col: str = "rank",
                      ascending: bool = True) -> DataFrame:
    """rank = 1 + number of rows with a strictly smaller (or larger) value.

    Instead of one global window, count rows per distinct value, rank that
    histogram (one row per distinct value, far fewer than rows) and join the
    ranks back. Ties share a rank. For counts, the histogram has at most
    sqrt(2 * total) rows (distinct positive counts add up to at most the
    total), so it is broadcast: many rows share a value, and a shuffled join
    on the value would put them all in one task.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).alias(rank_col))
    return df.join(F.broadcast(ranks), value, "inner")


def top_k_per_group(df: DataFrame, group: str, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``; rank = 1 + rows with a greater value.

    Spark applies such a limit in each task before the shuffle too, so a
    large group arrives as its best rows only.
    """
    order = Window.partitionBy(group).orderBy(F.col(value).desc())
    return (df.withColumn(rank_col, F.rank().over(order)).where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def global_positions(spark: SparkSession, df: DataFrame, order: Sequence[Column],
                     pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in the given order without a single-partition window.

    Rows are range-partitioned and sorted, each row gets its index inside
    its partition, and a small table of per-partition counts gives the
    offsets. The sorted data is checkpointed to the shared checkpoint folder
    so that counts and rows come from the same evaluation.
    """
    from tallyframe.session import checkpoint_root

    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, (F.col("_off") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_mid", "_local", "_off"))


def share_bounds(spark: SparkSession, df: DataFrame, group: str, value: str, shares: int) -> dict:
    """Per group, the exact values at positions ceil(k n / shares) of its n rows in ascending order, k from 1 to shares - 1.

    A value is above the k-th bound if at least k / shares of the group's rows
    are smaller. Rows are first counted by value, so that ties are one row;
    the counts are dealt out by ranges of values and summed up within each
    range, with a table of one row per range and group to begin from.
    """
    from tallyframe.session import checkpoint_root

    checkpoint_root(spark)
    counted = (df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(group, value)
               .withColumn("_range", F.spark_partition_id()).checkpoint())
    ranges = counted.groupBy(group, "_range").agg(F.sum("_n").alias("_in_range"))
    before = Window.partitionBy(group).orderBy("_range")
    ranges = ranges.select(group, "_range", (F.sum("_in_range").over(before) - F.col("_in_range")).alias("_before"),
                           F.sum("_in_range").over(Window.partitionBy(group)).alias("_all"))
    up_to = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_range").orderBy(value))
    placed = counted.join(F.broadcast(ranges), [group, "_range"]).withColumn("_up_to", up_to)
    # As many bounds lie at or before a position as its share of the rows has whole parts.
    low, high = (F.expr(f"{rows} * {shares} div _all") for rows in ("(_up_to - _n)", "_up_to"))
    rows = (placed.select(group, value, low.alias("_low"), F.least(high, F.lit(shares - 1)).alias("_high")).where("_low < _high")
            .select(group, F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))).alias("_k"), value))
    bounds: dict = {}
    for key, _, bound in sorted(rows.collect(), key=lambda r: r[1]):
        bounds.setdefault(key, []).append(bound)
    return bounds
