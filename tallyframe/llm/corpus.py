"""Reading documents and keeping intermediate tables where all executors see them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """The id and the text alone, a null text as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of what was
    written, and several readers share one computation.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As ``stored``, but what was written is removed once the block has ended."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    try:
        df.write.parquet(path, compression="zstd")
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def rows_at_once(spark: SparkSession, rows: int):
    """Jobs run within the block send at most ``rows`` rows to Python in one Arrow batch, for tables with long arrays or texts."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def shuffles_removed(spark: SparkSession):
    """What is stored within the block leaves no shuffled files behind; they would else stay until the driver collects garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def id_remainder(divisor: int):
    """crc32 of the id as text, modulo ``divisor``: a fixed fold for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def drawn(name: str, share: Column | float) -> Column:
    """Whether the hash of a row's id and ``name`` lies in the lowest ``share`` of all 64-bit values."""
    return F.xxhash64("doc_id", F.lit(name)).cast("double") / 2.0**64 + 0.5 < share


def labelled_sample(docs: DataFrame, rows: int) -> DataFrame:
    """At most about ``rows`` rows, those with the smallest hash of the id.

    Only the ids are counted first, so the texts of other documents never move.
    """
    total = docs.agg(F.count(F.lit(1))).first()[0]
    return docs if total <= rows else docs.where(drawn("sample", rows / total))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
