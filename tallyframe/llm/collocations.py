"""Phrases whose words stand together more often than their parts explain, by set-oriented mining.

The occurrences of frequent words are stored as a relation ordered by document,
piece and position. Joining the relation with itself at neighbouring positions
gives the occurrences of phrases one word longer; these are counted in groups,
and only occurrences of frequent phrases go into the next relation. A bit set of
fixed size tells the tasks which phrases are frequent. It may let others pass,
which are then counted and dropped, but never holds a frequent one back, so all
counts are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import corpus
from tallyframe.llm.hashing import hash_words, mix, pieces, slices

# Bits that mark the frequent phrases of one length, 2 for each; a power of two.
BITS = 1 << 26
# Characters whose words are in memory at once, unless one text is longer.
CHARACTERS = 2_000_000
# Occurrences that are joined at once, unless one text has more.
WORDS = 1_000_000
# Parts in which the phrases of a language are ranked before its best are put together.
PARTS = 64

# Pieces end at these marks and at line ends; A-Z count as a-z.
_CHARACTERS = bytes.maketrans(b".,;:!?ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n\n\n\n\n\nabcdefghijklmnopqrstuvwxyz")
_ENDS_PIECE = np.isin(np.arange(256), [10, 11, 12, 13])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RELATION = "gap array<int>, gram array<long>"


def _language(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def _occurrences(batches: Iterator[pa.RecordBatch]):
    """Languages and raw bytes of some texts, and of each of their words: text, first byte, place and key.

    Neighbours in a piece have consecutive places; there is a gap between pieces. Words of other languages have other keys.
    """
    for batch in batches:
        languages, texts = (batch.column(i).to_pylist() for i in (0, 1))
        for lo, hi in slices([len(t) for t in texts], CHARACTERS):
            raw = [t.encode("utf-8", "replace") for t in texts[lo:hi]]
            begins = np.cumsum([0, *[len(r) + 1 for r in raw[:-1]]])
            raw = b"\n".join(raw).translate(_CHARACTERS)
            keys, starts, places, at, ended = [], [], [], 0, 0
            for part in pieces(raw):
                key, start = hash_words(part)
                ends = np.cumsum(_ENDS_PIECE[np.frombuffer(part, np.uint8)])
                keys.append(key)
                starts.append(start + at)
                places.append(ends[start] + ended)
                at, ended = at + len(part), ended + (int(ends[-1]) if len(ends) else 0)
            start = np.concatenate(starts)
            text = np.searchsorted(begins, start, "right") - 1
            language = np.array([_language(x) for x in languages[lo:hi]], np.uint64)
            yield (languages[lo:hi], raw, text, start, np.concatenate(places) + np.arange(len(start)),
                   mix(np.concatenate(keys) + language[text]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for languages, raw, text, start, _, key in _occurrences(batches):
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        after = np.append(start, len(raw))[first + 1]
        words = [raw[a:b].rstrip(b" \t\n\v\f\r").decode("utf-8", "replace") for a, b in zip(start[first].tolist(), after.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([languages[t] for t in text[first].tolist()], pa.string()), pa.array(words, pa.string()),
             pa.array(n, pa.int64())], ["lang", "word", "n"])


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the keys of counted words; they follow from the words, so counting need not shuffle them."""
    for batch in batches:
        languages, words = (batch.column(i).to_pylist() for i in (0, 1))
        if words:
            language = np.array([_language(x) for x in languages], np.uint64)
            gram = mix(hash_words("\n".join(words).encode())[0] + language)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(gram.view(np.int64))], ["lang", "word", "n", "gram"])


def _bits(frequent: DataFrame) -> np.ndarray:
    """The bit set of the frequent phrases; at most ``BITS`` / 64 rows reach the driver."""
    bit = F.explode(F.array(F.col("gram").bitwiseAND(BITS - 1), F.shiftrightunsigned("gram", 32).bitwiseAND(BITS - 1)))
    rows = (frequent.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toPandas())
    out = np.zeros(BITS // 64, np.uint64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _may_be_frequent(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    out = np.ones(len(key), bool)
    for half in (key, key >> np.uint64(32)):
        bit = half & np.uint64(64 * len(bits) - 1)
        out &= (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return out


def _relation(place: np.ndarray, row: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    """One row a document: the distance of each occurrence from the one before it, and its phrase."""
    ends = pa.array(np.concatenate([[0], np.flatnonzero(np.diff(row)) + 1, [len(row)]]) if len(row) else [0], pa.int32())
    gap = pa.array(np.diff(place, prepend=-1), pa.int32())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, gap),
                                       pa.ListArray.from_arrays(ends, pa.array(key.view(np.int64)))], ["gap", "gram"])


def _words(shared):
    """The relation of frequent words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, text, _, place, key in _occurrences(batches):
            kept = _may_be_frequent(shared.value, key)
            yield _relation(place[kept], text[kept], key[kept])
    return run


def _neighbours(batches: Iterator[pa.RecordBatch]):
    """Join each occurrence with the next one if that begins a word later: places, documents, both phrases and the new one."""
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        for lo, hi in slices(sizes.tolist(), WORDS):
            gap, gram = (c.slice(lo, hi - lo).flatten().to_numpy() for c in batch.columns)
            row = np.repeat(np.arange(hi - lo), sizes[lo:hi])
            at = np.flatnonzero((gap[1:] == 1) & (row[1:] == row[:-1]))
            gram = gram.view(np.uint64)
            left, right = gram[at], gram[at + 1]
            yield np.cumsum(gap, dtype=np.int64)[at], row[at], left, right, _joined(left, right)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each phrase occurs, told by the two phrases of which it consists."""
    for *_, left, right, key in _neighbours(batches):
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (left[first], right[first], n)], ["left", "right", "n"])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the phrase that two overlapping or neighbouring phrases make."""
    return mix(mix(left * _MULTIPLIER) + right)


def _phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the keys of counted phrases, which follow from their parts."""
    for batch in batches:
        left, right = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(left, right).view(np.int64))],
                                         ["left", "right", "n", "gram"])


def _longer(shared):
    """The relation of frequent phrases that are one word longer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, row, _, _, key in _neighbours(batches):
            kept = _may_be_frequent(shared.value, key)
            yield _relation(place[kept], row[kept], key[kept])
    return run


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times in their language, and the words of each language.

    The first table has lang, words (an array) and n, the second lang and total.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = corpus.stored(texts.mapInArrow(_count_words, "lang string, word string, n long")
                            .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = corpus.stored(counted.where(F.col("n") >= least)
                             .mapInArrow(_word_keys, "lang string, word string, n long, gram long")
                             .select("gram", "lang", F.array("word").alias("words"), "n"), "phrases")
    found, relation = frequent, None
    for length in range(2, longest + 1):
        bits = context.broadcast(_bits(frequent))
        relation = corpus.stored(texts.mapInArrow(_words(bits), _RELATION) if relation is None
                                 else relation.mapInArrow(_longer(bits), _RELATION), f"occurrences{length - 1}")
        counts = (relation.mapInArrow(_count, "left long, right long, n long")
                  .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                  .mapInArrow(_phrase_keys, "left long, right long, n long, gram long"))
        left = frequent.select(F.col("gram").alias("left"), "lang", "words")
        right = frequent.select(F.col("gram").alias("right"), F.slice("words", -1, 1).alias("last"))
        frequent = corpus.stored(counts.join(left, "left").join(right, "right")
                                 .select("gram", "lang", F.concat("words", "last").alias("words"), "n"), "phrases")
        found = found.union(frequent)
    return found.drop("gram"), totals


def _between(words: str, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, first: int = 2000) -> DataFrame:
    """The ``first`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``longest`` words in a row within a piece of text and
    occur ``a`` times, at least ``least``. Cut in two, with ``l`` and ``r``
    occurrences of the parts among ``n`` words, a phrase scores 1000 a n / (l r),
    rounded down; its weakest cut counts, the leftmost of equals. A phrase is left
    out if one longer phrase around it has ``covered`` percent of its
    occurrences. Ties in score go by ``a``, then by the phrase. A null language
    is ``und``; null and empty texts have no words. Repeated rows count each
    time; other columns are not used. Words are told apart by 64-bit hashes.
    """
    found, totals = frequent_phrases(docs, longest, least)
    found = corpus.stored(found.withColumn("phrase", F.array_join("words", " ")), "found")
    longer = found.where(F.size("words") > 1)
    inside = (longer.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
              .groupBy("lang", _between("words", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("n").alias("around")))
    candidates = longer.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < covered * F.col("n"), F.lit(True)))
    part = found.select("lang", "phrase", "n")
    cut = (candidates.select("lang", "phrase", F.col("n").alias("a"), "words")
           .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
           .withColumn("begin", _between("words", F.lit(1), F.col("k")))
           .withColumn("rest", _between("words", F.col("k") + 1, F.size("words") - F.col("k")))
           .join(part.toDF("lang", "begin", "l"), ["lang", "begin"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
           .join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang"))
    exact = "CAST({} AS DECIMAL(38,0))".format
    cut = cut.withColumn("score", F.expr(f"({exact(1000)} * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})"))
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language first, so that no task sorts all phrases of a language.
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= first)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= first)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the stored documents."""
    return collocations(corpus.read(spark, tables_dir, "documents"))
