"""Benchmark passages planted in documents, with and without replaced words."""

import random

import pytest

from tallyframe.llm import decontamination
from tallyframe.llm.decontamination import benchmark_overlaps, without_overlaps


def words(draw, n):
    return [f"w{draw.randrange(100_000)}" for _ in range(n)]


@pytest.mark.parametrize("at_once", [decontamination.WORDS_AT_ONCE, 60])
def test_planted_passages(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", at_once)
    draw = random.Random(5)
    items = [words(draw, n) for n in (40, 25, 15, 6, 3)]
    texts, planted = [None, "", "x y z"] + [" ".join(words(draw, 200)) for _ in range(20)], set()
    for k, item in enumerate(items[:4]):
        for changed in (0, len(item) // 12):
            copy = list(item)
            for at in draw.sample(range(len(item)), changed):
                copy[at] = "other"
            planted.add((len(texts), k))
            texts.append(" ".join(words(draw, 50) + copy + words(draw, 30)).upper())
    texts.append(" ".join(words(draw, 50) + items[0][:9] + words(draw, 50)))
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None), (10, "")],
                                  "item_id long, text string")
    docs = documents(texts)
    found = benchmark_overlaps(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == planted
    assert all(r["first_word"] >= 50 and r["end_word"] <= 50 + r["item_words"] for r in found)
    clean = without_overlaps(docs, bench)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in planted}


def test_no_benchmark(spark, documents):
    docs = documents(["a b c d e f g"])
    assert benchmark_overlaps(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []
