"""Near-duplicate documents: MinHash signatures joined on their distance.

A document's signature has one b-bit symbol for each of ``CHUNKS * WIDTH``
hash functions. Two signatures that differ in at most
``CHUNKS * (ERRORS + 1) - 1`` symbols must agree, up to ``ERRORS`` symbols, in
one chunk at least. So each chunk is a key once for every choice of ``ERRORS``
ignored symbols, and equal keys give every pair within that distance. What a
key brings together is confirmed on the full sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import corpus
from tallyframe.llm.components import connected_components
from tallyframe.llm.hashing import mix, shingle_hashes, slices, word_hashes

CHUNKS, WIDTH, ERRORS, BITS = 8, 5, 1, 16
SYMBOLS = CHUNKS * WIDTH
# Long one-bit signatures tell beforehand which pairs are not worth a full comparison: at a similarity s they
# differ in LONG_BITS * (1 - s) / 2 bits on average, and by SLACK standard deviations more once in 100,000 times.
LONG_BITS, SLACK = 512, 4.3
# So do the parities of the numbers of shingles in so many hash classes: each shingle that only one of two sets has
# changes one. Small sets thus differ in about as many parities as shingles.
PARITIES = 1024
_SEEDS = np.random.default_rng(7).integers(1, 2**63, SYMBOLS + LONG_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi in slices(batch["text"].str.len().tolist(), 4_000_000):
                part = batch.iloc[lo:hi]
                hashes, bounds = word_hashes(part["text"].tolist())
                sets = [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(bounds, bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                symbols = np.zeros((len(sets), SYMBOLS), np.int32)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    flat = np.concatenate(sets)
                    first = np.concatenate([[0], np.cumsum(sizes[full])])[:-1]
                    for i, seed in enumerate(_SEEDS[:SYMBOLS]):
                        least = np.minimum.reduceat((flat ^ (flat >> np.uint64(32))) * seed, first)
                        symbols[full, i] = (mix(least) >> np.uint64(64 - BITS)).astype(np.int32)
                    for i in range(2):
                        sums[i, full] = np.add.reduceat(mix(flat + _SEEDS[i]), first)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_shingles": sizes,
                                    "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
                                    "symbols": list(symbols)})
    return run


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: the number of distinct shingles, a 128-bit hash of their set, and the signature."""
    return corpus.texts(docs).mapInPandas(
        _signatures(words), "doc_id long, n_shingles long, set_a long, set_b long, symbols array<int>")


def _keys() -> Column:
    """All keys of a signature: each chunk with each choice of ignored symbols."""
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(chunk * WIDTH, (chunk + 1) * WIDTH), WIDTH - ERRORS):
            keys.append(F.xxhash64(F.lit(len(keys)), *[F.col("symbols")[i] for i in kept]))
    return F.array(*keys)


def _long_signatures(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi in slices(batch["text"].str.len().tolist(), 4_000_000):
                part = batch.iloc[lo:hi]
                hashes, bounds = word_hashes(part["text"].tolist())
                sets = [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(bounds, bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                flat = np.concatenate(sets)
                place = np.repeat(np.arange(len(sets)) * PARITIES, sizes) + (flat % np.uint64(PARITIES)).astype(np.int64)
                odd = (np.bincount(place, minlength=len(sets) * PARITIES) & 1).astype(np.uint8).reshape(-1, PARITIES)
                flat ^= flat >> np.uint64(32)
                first = np.cumsum(sizes) - sizes
                bits = np.stack([mix(np.minimum.reduceat(flat * seed, first)) & np.uint64(1)
                                 for seed in _SEEDS[SYMBOLS:]], axis=1).astype(np.uint8)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "size": sizes,
                                    "bits": list(np.packbits(bits, axis=1).view(np.int64)),
                                    "odd": list(np.packbits(odd, axis=1).view(np.int64))})
    return run


def _confirm(words: int, similarity: float):
    percent = round(similarity * 100)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = np.zeros(len(batch), bool)
            for lo, hi in slices((batch["text_a"].str.len() + batch["text_b"].str.len()).tolist(), 4_000_000):
                place, texts = pd.factorize(pd.concat([batch["text_a"].iloc[lo:hi], batch["text_b"].iloc[lo:hi]]))
                hashes, bounds = word_hashes(texts.tolist())
                sets = [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(bounds, bounds[1:])]
                for i in range(hi - lo):
                    x, y = sets[place[i]], sets[place[hi - lo + i]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    good[lo + i] = both > 0 and 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.loc[good, ["a", "b"]]
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInPandas(
        _confirm(words, similarity), "a long, b long")


def _centres(members: DataFrame, turn: int) -> DataFrame:
    """For each document, one document of another component to compare it with.

    Every key names one of its documents as centre, at first the one whose
    keys are the most common: in a group of edited copies that is the text the
    others stem from. Of the centres that a document meets, it takes the one
    it shares most keys with: one pair for each document, however many
    documents share a key.
    """
    order = F.xxhash64(F.lit(turn), "doc_id") if turn else -F.col("common")
    rank = F.struct(order.alias("rank"), F.col("doc_id").alias("b"), F.col("component").alias("other"))
    centres = members.groupBy("key").agg(F.min(rank).alias("centre")).select("key", "centre.*")
    return (members.join(centres, "key").where("component != other").groupBy(F.col("doc_id").alias("a"), "b")
            .agg(F.count(F.lit(1)).alias("shared"), F.first("rank").alias("rank"))
            .groupBy("a").agg(F.max_by("b", F.struct("shared", "rank")).alias("b")))


def _all_pairs(members: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """Every pair that shares a key across components, unless signatures or parities are clearly too far apart."""
    side = members.join(marks, "doc_id")
    left, right = (side.select("key", F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in (
        "component", "size", "bits", "odd")]) for name in "ab")

    def apart(column: str, bits: int) -> Column:
        return sum(F.bit_count(F.col(f"{column}_a")[i].bitwiseXOR(F.col(f"{column}_b")[i])) for i in range(bits // 64))

    share = (1 - similarity) / 2
    farthest = LONG_BITS * share + SLACK * (LONG_BITS * share * (1 - share)) ** 0.5
    # Linked sets differ in this many shingles at most, which never change more parities, and mostly fewer.
    differ = (F.col("size_a") + F.col("size_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    odd = (1 - F.exp(differ * (-2 / PARITIES))) / 2
    usual = PARITIES * odd + SLACK * F.sqrt(PARITIES * odd * (1 - odd))
    near = ((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
            & (apart("bits", LONG_BITS) <= farthest) & (apart("odd", PARITIES) <= differ)
            & (apart("odd", PARITIES) <= usual))
    return left.join(right, (left["key"] == right["key"]) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by similar sets of ``words``-word shingles.

    Returns for each row doc_id, n_shingles, component_id (the smallest id
    that links reach) and kept (whether that is its own). Two documents are
    linked if their sets' Jaccard similarity is ``similarity`` or more; a text
    with fewer words is one shingle, and one without words has no links. A row
    without an id is never linked and is kept.

    Equal sets are compared once. The rest is linked in turns: while keys hold
    many documents of different components, each document is compared with
    one centre, which joins large groups of copies at a linear price. Once
    that links few of them, what is still apart is compared in full. A pair at
    a similarity of exactly 0.8 shares no key, and can stay apart, once in about
    40,000 times; above that the odds are smaller.
    """
    marks = corpus.stored(signatures(docs, words), "signatures")
    linkable = marks.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = corpus.stored(linkable.groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "symbols")).alias("least")).select("set_a", "set_b", "least.*"), "classes")
    keys = classes.select("doc_id", F.explode(_keys()).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = corpus.stored(keys.join(shared, "key"), "members")
    some = members.groupBy("doc_id").agg(F.sum("n").alias("common"))
    members = corpus.stored(members.select("key", "doc_id").join(some, "doc_id"), "members")
    texts = corpus.stored(corpus.texts(docs).join(some.select("doc_id"), "doc_id"), "candidates")

    links = labels = None
    found, turn = float("inf"), 0
    while True:
        state = members.withColumn("component", F.col("doc_id")) if labels is None else members.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        each = state.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        mixed = each.groupBy("key").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("n")).alias("inner"),
                                        F.count(F.lit(1)).alias("parts")).where("parts > 1")
        state = corpus.stored(state.join(mixed.select("key", "rows", "inner"), "key"), "open")
        rows, pairs, apart = state.agg(F.count(F.lit(1)), F.sum((F.col("rows") - F.col("inner") / F.col("rows")) / 2),
                                       F.approx_count_distinct("doc_id")).first()
        if not rows:
            break
        last = pairs <= 2 * rows or found < apart // 50
        if last:
            marked = corpus.stored(texts.join(state.select("doc_id").distinct(), "doc_id", "left_semi").mapInPandas(
                _long_signatures(words), "doc_id long, size long, bits array<long>, odd array<long>"), "marks")
        pair = _all_pairs(state, marked, similarity) if last else _centres(state, turn)
        new = corpus.stored(_confirmed(pair, texts, words, similarity), "confirmed")
        found = new.count()
        if found:
            links = new if links is None else links.union(new)
            labels = corpus.stored(connected_components(links), "components")
        if last:
            break
        turn += 1

    named = classes.select("set_a", "set_b", F.col("doc_id").alias("node"))
    if labels is not None:
        named = named.join(labels, "node", "left")
    else:
        named = named.withColumn("component", F.col("node"))
    named = named.select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    out = marks.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(
        F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, over four-word shingles."""
    return near_duplicates(corpus.read(spark, tables_dir, "documents"), words=4)
