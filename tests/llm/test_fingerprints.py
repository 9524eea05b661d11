"""Fingerprints: edited texts, equal texts, and the order of words."""

import hashlib

from pyspark.sql import functions as F

from tallyframe.llm.fingerprints import fingerprint, fingerprints, likeness


def test_edited_texts_and_neighbours(documents):
    texts = [None, "", "one", "one two three é" * 3, " ".join(f"w{i}" for i in range(300)), "same words here", "same words here",
             "a " * 20_000, " ".join(f"v{i}" for i in range(50))]
    ids = [5, 9, -3, 40, 41, 42, 1000, 7, 8]
    rows = {r["doc_id"]: r for r in fingerprints(documents(texts, ids)).collect()}
    text = {i: t or "" for i, t in zip(ids, texts)}
    order = sorted(ids)
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(text[i]) // 2
        edited = text[i][:len(text[i]) - half] + text[following][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text[i])
        assert (rows[i]["fingerprint"] == rows[following]["fingerprint"]) == (rows[i]["near_next"] == 1)
        assert 0 <= rows[i]["near_edited"] <= 1
    assert rows[42]["fingerprint"] == rows[1000]["fingerprint"] and rows[5]["fingerprint"] == rows[9]["fingerprint"]


def test_small_edits_are_nearer_than_moved_words(spark):
    words = [f"w{i}" for i in range(400)]
    edited = words[:200] + ["new"] + words[201:]
    moved = words[200:] + words[:200]
    row = spark.createDataFrame([(" ".join(words), " ".join(edited), " ".join(moved))], "a string, b string, c string").select(
        *[fingerprint(F.col(c)).alias(c) for c in "abc"]).select(
        likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert row[0] > 0.9 and row[1] < 0.8


def test_no_rows(documents):
    assert fingerprints(documents(["a"]).where("false")).collect() == []
