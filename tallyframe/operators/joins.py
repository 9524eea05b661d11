"""Joins: the outer join with defaults of the per-customer reports, and a
salted join that spreads keys holding a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer_with_defaults(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                             defaults: Mapping[str, object]) -> DataFrame:
    """Full outer equi-join; a side that did not match takes ``defaults``.

    A null key never matches, so null keys from either side come out as
    their own unmatched rows. Both inputs should already hold one row per
    key (aggregate first), which keeps the join free of duplicate blow-up
    and lets it reuse the partitioning of those aggregates.
    """
    joined = left.join(right, left[left_key] == right[right_key], "full_outer")
    cols = []
    for name in joined.columns:
        if name in defaults:
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name])).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def frequent_keys(df: DataFrame, key: str, min_share: float, max_error: float | None = None) -> DataFrame:
    """(key, estimate) for every key with at least ``min_share`` of the rows, found in one pass.

    Nulls count as rows but are never a key. Estimates lie within
    ``max_error`` (a tenth of ``min_share`` if not given) times the number of
    rows, so a returned key falls short of the share by no more than that.
    """
    error = max_error or min_share / 10
    found = F.expr(f"approx_top_k(`{key}`, {math.ceil(1 / (min_share - error))}, {math.ceil(3.5 / error)}) "
                   f"FILTER (WHERE `{key}` IS NOT NULL)")
    return (df.agg(found.alias("_found"), F.count(F.lit(1)).alias("_rows"))
            .select("_rows", F.inline("_found").alias(key, "estimate"))
            .where(F.col("estimate") >= min_share * F.col("_rows")).select(key, "estimate"))


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the rows (null excluded), at most about 1 / ``min_share`` of them."""
    return [r[0] for r in frequent_keys(df, key, min_share).select(key).collect()]


def salted_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
                hot: Sequence | None = None, buckets: int | None = None) -> DataFrame:
    """Equi-join a large fact table to a dimension, splitting hot keys.

    Fact rows of a hot key are spread over ``buckets`` salt values (by
    default the session's shuffle partition count) drawn from a hash of the
    whole row; the dimension rows of those keys (few, as there are few hot
    keys) are copied once per salt. All other keys join with salt 0. The
    result equals the plain join, but no single task receives all rows of a
    hot key.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if not hot:
        return fact.join(dim, fact[fact_key] == dim[dim_key], how)
    if buckets is None:
        buckets = max(2, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot_lit = [F.lit(k) for k in hot]
    is_hot_fact = F.col(fact_key).isin(*hot_lit)
    salt = F.when(is_hot_fact, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]),
                                      F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    fact_s = fact.withColumn("_salt", salt)
    is_hot_dim = F.col(dim_key).isin(*hot_lit)
    salts = F.when(is_hot_dim, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    dim_s = dim.withColumn("_dsalt", F.explode(salts))
    cond = (fact_s[fact_key] == dim_s[dim_key]) & (fact_s["_salt"] == dim_s["_dsalt"])
    return fact_s.join(dim_s, cond, how).drop("_salt", "_dsalt")


def key_in(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (semi join)."""
    return df.join(other.select(F.col(other_key).alias("_k")), F.col(key) == F.col("_k"), "left_semi")


def key_not_in(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key is null or occurs nowhere in ``other`` (anti join)."""
    return df.join(other.select(F.col(other_key).alias("_k")), F.col(key) == F.col("_k"), "left_anti")

