"""From raw documents to token ids: filter, remove repeats and benchmark leaks, then encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of the documents. ``tables_dir`` holds the labels and the
benchmark that some stages need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import corpus, decontamination, near_duplicates, passages, pieces, quality

# Near duplicates share about 0.8 of their shingles or more; of a copy, at least this part is repeated.
MOST_REPEATED = 0.75


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame], by_id: bool = False) -> DataFrame:
    """The rows whose number ``rejected`` does not return; it gets the texts, with the number as doc_id.

    Rows are told apart by number, not by id, so repeated and missing ids do
    not matter, and all their columns are in one, so that no name can clash.
    With ``by_id``, numbers rise with the ids, rows without one coming last.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    if by_id:
        order = [F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text")]
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = corpus.stored(rows.withColumn("number", F.monotonically_increasing_id()), "rows")
    gone = rejected(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number")).distinct()
    # Once stored, the size of the numbers is known, and while they are few the texts need not be shuffled.
    gone = corpus.stored(gone, "gone")
    return rows.join(gone, "number", "left_anti").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, does not reject."""
    model = quality.fit(docs, corpus.read(spark, tables_dir, "labels"))
    return _without(docs, lambda d: quality.quality(d, model).where("predicted = 0"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; one that is mostly repeated is left to the next stage whole."""
    return passages.without_repeated_passages(docs, most=MOST_REPEATED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return _without(docs, lambda d: near_duplicates.near_duplicates(d).where("NOT kept"), by_id=True)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = corpus.read(spark, tables_dir, "benchmark")
    return _without(docs, lambda d: decontamination.benchmark_overlaps(d, benchmark))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, and the text they decode to."""
    return pieces.encode(docs, corpus.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("passages", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = corpus.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, tables_dir), name)
    return docs
