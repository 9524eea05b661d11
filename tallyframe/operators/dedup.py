"""Collapsing repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_row_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest row comparing ``order_cols`` left to right.

    Nulls rank below every value and text compares by code points, as in
    Spark's struct ordering. The aggregate is combined map-side, so a key
    repeated in many rows is reduced before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order_cols])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(key, *[F.col("_best")[c].alias(c) for c in order_cols]))


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """Repeated customer ids collapse to their greatest whole row."""
    return greatest_row_per_key(customers, "id",
                                ["name", "age", "gender", "country_code", "salary"])


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Drop re-delivered copies: rows sharing ``key`` are identical copies.

    Only the columns used downstream survive column pruning, so the shuffle
    carries the key and those columns.
    """
    return df.dropDuplicates([key])
