"""Versioned output tables for streaming upserts without a table format.

Each micro-batch writes the rows it changed into its own folder
``batch=<id>``, overwriting that folder if the batch is replayed after a
failure, so every write is idempotent. Readers resolve a key to its row
from the highest batch (merge on read); ``compact`` rewrites the current
rows as a single version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_all_versions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """All rows of an append-only versioned table."""
    return read_all_versions(spark, table).drop("batch")


def read_current(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str],
                 order: Sequence[str] = ("batch",)) -> DataFrame:
    """One row per key: the values from the greatest ``order`` (by default, the latest batch)."""
    versions = read_all_versions(spark, table)
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return (versions.groupBy(*keys).agg(best.alias("_v"))
            .select(*keys, *[F.col("_v")[v].alias(v) for v in values]))


def compact(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str], out: str) -> None:
    read_current(spark, table, keys, values).write.mode("errorifexists").parquet(out)
