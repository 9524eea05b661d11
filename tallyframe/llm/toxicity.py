"""Toxicity scores: gradient-boosted trees over a few dense features, with isotonic calibration.

The features of a text are the densities of three word lists (plain insults,
words and word beginnings that labelled toxic texts favour), how often such
words stand near the second person, and the rates of capitals, punctuation and
obfuscated words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import corpus

# Bound of the labelled sample that the lists and the trees are learned from.
SAMPLE_ROWS = 20_000
# Longest learned lists, and the length of a word beginning.
LIST_WORDS, BEGINNING = 5_000, 6

# Plain insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool imbecile
    dumm dummkopf trottel abschaum wertlos widerlich
    imbécile stupide crétin débile ordure
    estúpido imbécil tonto basura asqueroso
""".split())
# Second-person words in the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi vous votre ton ta "
                          "tú ti usted ustedes vosotros".split())
_WORDS = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][*@$#%0-9][^\W\d_]")
_UPPER, _MARKS = (bytes(range(65, 91)), b"!?*#$%&@|~^")
NEAR = 5


def _features(text: str, words: frozenset, beginnings: frozenset) -> list[float]:
    found = _WORDS.findall(text.lower())
    counts, total = Counter(found), max(len(found), 1)
    insults = counts.keys() & INSULTS
    listed = counts.keys() & words
    begun = {w for w in counts if w[:BEGINNING] in beginnings}
    close = 0
    if (bad := insults | listed) and counts.keys() & SECOND_PERSON:
        last = {True: -NEAR - 1, False: -NEAR - 1}
        for i, w in enumerate(found):
            if (kind := w in bad) or w in SECOND_PERSON:
                close += i - last[not kind] <= NEAR
                last[kind] = i
    raw = text.encode("utf-8", "replace")
    rate = lambda chars: (len(raw) - len(raw.translate(None, chars))) / max(len(raw), 1)
    return [100 * sum(counts[w] for w in group) / total for group in (insults, listed, begun)] + [
        float(min(len(insults), 9)), float(min(len(listed), 9)), 100 * close / total, rate(_UPPER), rate(_MARKS),
        100 * len(_OBFUSCATED.findall(text)) / total, float(min(total, 1000))]


def featurized(texts: DataFrame, lists) -> DataFrame:
    """The columns but text, and ``features``. ``lists`` maps a row's ``fold`` to its two word lists."""
    kept = [f for f in texts.schema.fields if f.name != "text"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", features array<double>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lists.value
        for batch in batches:
            rows = [_features(t, *known[fold]) for t, fold in zip(batch["text"], batch["fold"])]
            yield batch.drop(columns="text").assign(features=rows)
    return texts.mapInPandas(run, schema)


def _learned_lists(sample: DataFrame) -> dict[int, tuple[frozenset, frozenset]]:
    """Words, and word beginnings, that toxic texts hold far more often than others.

    A row of fold 0 or 1 gets the lists learned from the other fold, so that
    the trees meet lists as unfamiliar as they will be for new texts; -1 has
    the lists learned from both.
    """
    rows = {(r["fold"], r["toxic"]): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    words = sample.select("fold", "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    out = {}
    for of, folds in ((0, [1]), (1, [0]), (-1, [0, 1])):
        bad, good = (sum(rows.get((f, t), 0) for f in folds) + 1 for t in (1, 0))
        lists = []
        for term in (F.col("word"), F.substring("word", 1, BEGINNING)):
            counts = words.where(F.col("fold").isin(folds) & (F.length("word") > 2)).groupBy(term.alias("term")).agg(
                F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
            lift = ((F.col("bad") + 0.1) / bad) / ((F.col("good") + 0.5) / good)
            chosen = counts.where((F.col("bad") >= 3) & (lift >= 8)).orderBy(F.desc("bad"), "term").limit(LIST_WORDS)
            lists.append(frozenset(r["term"] for r in chosen.collect()))
        out[of] = tuple(lists)
    return out


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.3 on) for each row of ``docs``.

    ``labels`` (doc_id, toxic) says what to learn from: a sample of about
    ``SAMPLE_ROWS`` of its documents. Rows whose label is null are skipped. An
    empty or null text is scored from its zero features. Without both kinds of
    label every score is the share of toxic ones (0 without labels).
    """
    texts = corpus.texts(docs)
    known = corpus.labelled_sample(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), SAMPLE_ROWS)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = corpus.stored(texts.join(F.broadcast(known), "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")), "labelled")
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return texts.select("doc_id", F.lit(share).alias("score"), F.lit(int(share >= 0.3)).alias("predicted"))

    lists = docs.sparkSession.sparkContext.broadcast(_learned_lists(sample))
    rows = corpus.stored(featurized(sample, lists), "features").coalesce(8).select(
        "doc_id", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1, minInstancesPerNode=3).fit(rows.where(part > 0))
    raw = vector_to_array("rawPrediction")[1]
    scored = trees.transform(rows.where(part == 0)).select("label", raw.alias("margin"))
    curve = IsotonicRegression(featuresCol="margin").fit(scored)

    every = featurized(texts.withColumn("fold", F.lit(-1)), lists).select(
        "doc_id", array_to_vector("features").alias("features"))
    every = trees.transform(every).select("doc_id", raw.alias("margin"))
    # The curve has flat steps; a hundredth of the margin's own probability keeps texts on one step in order.
    step = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction")))
    score = 0.99 * step + 0.01 / (1 + F.exp(-2 * F.col("margin")))
    return curve.transform(every).select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each stored document; a fixed quarter of them is held out from learning."""
    docs = corpus.read(spark, tables_dir, "documents")
    labels = corpus.read(spark, tables_dir, "labels").where(corpus.id_remainder(4) != 2)
    held_out = F.coalesce(corpus.id_remainder(4) == 2, F.lit(False))
    return toxicity(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
