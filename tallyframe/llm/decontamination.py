"""Benchmark passages inside documents, found by spaced seeds.

A seed is the hash of some words of a window; its mask ignores the others, so
a passage with replaced words still shares seeds with its source. Wherever a
document and a benchmark item share one, both are compared word by word at
that alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import corpus
from tallyframe.llm.hashing import mix, slices, word_hashes

# 1: the word counts, 0: it may differ.
MASKS = ("1101100111", "1110010111", "1011011011", "1111110000", "0000111111")
SPAN = len(MASKS[0])
# Words of benchmark text that tasks hold at a time; a larger benchmark takes several passes over the documents.
WORDS_AT_ONCE = 1_000_000
# A region counts from this many equal words on, or from this share of a shorter item.
LEAST_WORDS, LEAST_SHARE, SHORTEST_ITEM = 13, 0.8, 5
_WEIGHTS = np.random.default_rng(11).integers(1, 2**63, SPAN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 22


def _seeds(words: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each mask, cut to ``length`` words, the seeds at every position."""
    n = len(words) - length + 1
    for k, mask in enumerate(MASKS):
        total = np.full(max(n, 0), np.uint64(k * 64 + length))
        for i, kept in enumerate(mask[:length]):
            if kept == "1":
                total += words[i:i + n] * _WEIGHTS[i]
        if n > 0 and mask[:length].count("1") >= 4:
            yield mix(total)


class _Benchmark:
    """Words and sorted seeds of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, bounds = word_hashes([t.lower() for t in texts])
        found = [(i, hashes[a:b]) for i, a, b in zip(ids, bounds, bounds[1:]) if b - a >= SHORTEST_ITEM]
        self.ids, self.words = [i for i, _ in found], [w for _, w in found]
        seeds, items, places = [], [], []
        for k, words in enumerate(self.words):
            for s in _seeds(words, min(SPAN, len(words))):
                seeds.append(s)
                items.append(np.full(len(s), k))
                places.append(np.arange(len(s)))
        self.lengths = sorted({min(SPAN, len(w)) for w in self.words})
        if seeds:
            order = np.argsort(np.concatenate(seeds), kind="stable")
            self.seeds, self.items, self.places = (np.concatenate(x)[order] for x in (seeds, items, places))
            self.filter = np.zeros(1 << _FILTER_BITS, bool)
            self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def alignments(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, where the item would begin) for every shared seed."""
        out: set[tuple[int, int]] = set()
        for length in self.lengths:
            for seeds in _seeds(words, length):
                at = np.flatnonzero(self.filter[seeds >> np.uint64(64 - _FILTER_BITS)])
                lo = np.searchsorted(self.seeds, seeds[at], "left")
                n = np.searchsorted(self.seeds, seeds[at], "right") - lo
                if n.any():
                    hit = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
                    begin = np.repeat(at, n) - self.places[hit]
                    out.update(zip(self.items[hit].tolist(), begin.tolist()))
        return out


def _region(equal: np.ndarray) -> tuple[int, int, int]:
    """The stretch with the most equal words, where a different word costs as much as two equal ones gain."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -2))])
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    begin = int(np.flatnonzero(total[:end + 1] == low[end])[-1])
    return begin, end, int(equal[begin:end].sum())


def _search(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bench = shared.value
        for batch in batches:
            found = {}
            for lo, hi in slices(batch["text"].str.len().tolist(), 4_000_000):
                part = batch.iloc[lo:hi]
                hashes, bounds = word_hashes(part["text"].str.lower().tolist())
                for item, begin in bench.alignments(hashes):
                    words = bench.words[item]
                    ends = {int(np.searchsorted(bounds, min(max(p, 0), len(hashes) - 1), "right")) - 1
                            for p in range(begin, begin + len(words), SHORTEST_ITEM)}
                    for row in ends | {int(np.searchsorted(bounds, min(begin + len(words), len(hashes)) - 1, "right")) - 1}:
                        a, b = max(begin, bounds[row]), min(begin + len(words), bounds[row + 1])
                        if b - a < SHORTEST_ITEM:
                            continue
                        first, last, same = _region(hashes[a:b] == words[a - begin:b - begin])
                        if same < min(LEAST_WORDS, LEAST_SHARE * len(words)):
                            continue
                        key = lo + row, item
                        start = int(a - bounds[row])
                        found[key] = max(found.get(key, (0, 0, 0)), (same, -(start + first), start + last))
            ids = batch["doc_id"].tolist()
            rows = [(ids[row], bench.ids[item], -first, last, same, len(bench.words[item]))
                    for (row, item), (same, first, last) in sorted(found.items())]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "end_word", "equal_words", "item_words"])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item (item_id, text) that overlap.

    first_word and end_word bound the longest common region in the document,
    equal_words counts its equal words and item_words those of the item. A
    region counts with ``LEAST_WORDS`` equal words, or with ``LEAST_SHARE`` of
    an item if that is less. Items with fewer than ``SHORTEST_ITEM`` words
    tell nothing and are left out. Texts without words overlap with nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).where("item_id IS NOT NULL")
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    passes = total // WORDS_AT_ONCE + 1
    texts, out = corpus.texts(docs).where("doc_id IS NOT NULL"), None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        shared = spark.sparkContext.broadcast(_Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows]))
        found = texts.mapInPandas(_search(shared), "doc_id long, item_id long, first_word long, end_word long, "
                                                   "equal_words long, item_words long")
        out = found if out is None else out.union(found)
    return out


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that overlap with no benchmark item; those without an id stay."""
    found = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def run_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps of the stored documents with the stored benchmark."""
    return benchmark_overlaps(corpus.read(spark, tables_dir, "documents"), corpus.read(spark, tables_dir, "benchmark"))
