"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by relative
frequency times inverse document frequency. The weights come from
follow-the-regularised-leader updates with L1 and L2 penalties, which leave
most of them at zero; a temperature then calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import corpus
from tallyframe.llm.hashing import slices

BUCKETS = 1 << 16
LONGEST = 3
# Bounds of the training sample: labelled documents for each language, and languages.
SAMPLE_PER_LANGUAGE, LANGUAGES = 700, 500
NONE = "und"


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each character, and where each text starts.

    Every text is followed by as many zeros as keep its n-grams apart from the next one's.
    """
    gap = "\0" * LONGEST
    codes = np.frombuffer((gap.join(t.lower() for t in texts) + gap).encode("utf-32-le", "replace"), np.uint32)
    first = np.cumsum([0] + [len(t.lower()) + LONGEST for t in texts])[:-1]
    n = len(codes) - LONGEST + 1
    out = np.empty((n, LONGEST), np.int32)
    total = np.zeros(n, np.uint32)
    for i in range(LONGEST):
        total = (total + codes[i:i + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
        out[:, i] = (total * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return out, first


def _each(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    for lo, hi in slices(batch["text"].str.len().tolist(), 500_000):
        part = batch.iloc[lo:hi]
        yield part, *_ngrams(part["text"].tolist())


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents of this task have each bucket; bucket -1 counts the documents."""
    seen, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for _, grams, first in _each(batch):
            for a, b in zip(first, np.append(first[1:], len(grams))):
                has = np.zeros(BUCKETS, bool)
                has[grams[a:b]] = True
                seen += has
            rows += len(first)
    found = np.flatnonzero(seen)
    yield pd.DataFrame({"bucket": np.append(found, -1), "n": np.append(seen[found], rows)})


def _vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct buckets of each document and their relative frequencies in percent."""
    for batch in batches:
        for part, grams, first in _each(batch):
            found = [np.unique(grams[a:b], return_counts=True)
                     for a, b in zip(first, np.append(first[1:], len(grams)))]
            yield pd.DataFrame({"lang": part["lang"].to_numpy(), "buckets": [u for u, _ in found],
                                "shares": [(100 * n / n.sum()).astype(np.float32) for _, n in found]})


def _train(rows: list, idf: np.ndarray, names: list[str], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
           l2: float = 0.01, passes: int = 3) -> np.ndarray:
    """Weights (bucket, language) after ``passes`` rounds of per-coordinate updates; the last row is the bias."""
    z, n = np.zeros((2, BUCKETS + 1, len(names)), np.float64)

    def weights(at: np.ndarray) -> np.ndarray:
        kept = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -kept / ((beta + np.sqrt(n[at])) / alpha + l2)

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            g = np.outer(x, p)
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    return weights(np.arange(BUCKETS + 1))


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    def loss(t: float) -> float:
        x = logits / t
        top = x.max(axis=1)
        return float(np.mean(np.log(np.exp(x - top[:, None]).sum(axis=1)) + top - x[np.arange(len(x)), labels]))
    return min(np.geomspace(0.1, 10, 81), key=loss)


def fit(labelled: DataFrame) -> dict:
    """Learn from the columns text and lang of ``labelled``; rows without either are skipped.

    Document frequencies are counted over all rows. The weights are learned
    from a sample of about ``SAMPLE_PER_LANGUAGE`` rows of each language,
    chosen by a hash of the text, for the ``LANGUAGES`` most frequent ones.
    A fifth of it is kept aside to set the temperature.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    names = sorted(r["lang"] for r in sizes)
    if not names:
        return {"names": []}
    share = F.lit(0.0)
    for r in sizes:
        share = F.when(F.col("lang") == r["lang"], F.lit(SAMPLE_PER_LANGUAGE / r["count"])).otherwise(share)
    counted = labelled.select("text").mapInPandas(_document_frequencies, "bucket long, n long")
    seen = np.zeros(BUCKETS + 1)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        seen[r["bucket"]] = r["n"]
    idf = np.append(np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1, 1.0)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rows = []
    for r in sample.mapInPandas(_vectors, "lang string, buckets array<int>, shares array<float>").collect():
        at = np.append(np.array(r["buckets"], np.int64), BUCKETS)
        rows.append((at, np.append(np.array(r["shares"]), 1.0) * idf[at], names.index(r["lang"])))
    rows.sort(key=lambda r: (len(r[0]), r[1].sum()))
    aside = rows[::5] if len(rows) >= 50 else rows
    w = _train([r for i, r in enumerate(rows) if i % 5] or rows, idf, names)
    t = _temperature(np.array([x @ w[at] for at, x, _ in aside]), np.array([y for *_, y in aside]))
    scaled = w / t
    return {"names": names, "weights": (scaled[:-1] * idf[:-1, None] * 100).astype(np.float32), "bias": scaled[-1]}


def _predict(model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, weights, bias = (model.value[k] for k in ("names", "weights", "bias"))
        for batch in batches:
            for part, grams, first in _each(batch):
                ends = np.append(first[1:], len(grams))
                logits = np.empty((len(part), len(names)))
                for k in range(len(names)):
                    each = weights[:, k][grams].sum(axis=1, dtype=np.float64)
                    logits[:, k] = np.add.reduceat(each, first) / (LONGEST * (ends - first)) + bias[k]
                p = np.exp(logits - logits.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                best = p.argmax(axis=1)
                letters = part["letters"].to_numpy()
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(),
                                    "lang_pred": np.where(letters, np.array(names, object)[best], NONE),
                                    "score": np.where(letters, p[np.arange(len(p)), best], 0.0)})
    return run


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, lang_pred and score (its probability) for each row, from the whole text.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    texts = corpus.texts(docs)
    if not model["names"]:
        return texts.select("doc_id", F.lit(NONE).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.withColumn("letters", F.col("text").rlike(r"\p{L}")).mapInPandas(
        _predict(shared), "doc_id long, lang_pred string, score double")


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each stored document; a fixed quarter of them is held out from learning."""
    docs = corpus.read(spark, tables_dir, "documents")
    held_out = F.coalesce(corpus.id_remainder(4) == 2, F.lit(False))
    model = fit(docs.where(corpus.id_remainder(4) != 2))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
