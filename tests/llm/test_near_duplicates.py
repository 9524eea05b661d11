"""Near-duplicate groups against a comparison of every pair."""

import random
import re
from itertools import combinations

from tallyframe.llm import corpus, near_duplicates as near_duplicates_module
from tallyframe.llm.near_duplicates import near_duplicates


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1)))


def brute_force(rows, words):
    sets = {i: shingles(t, words) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    by_shingle = {}
    for i, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, set()).add(i)
    pairs = {p for ids in by_shingle.values() for p in combinations(sorted(ids), 2)}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * len(sets[a] | sets[b]) and root(a) != root(b):
            x, y = sorted((root(a), root(b)))
            label[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_stored_documents(spark, small_tables):
    docs = corpus.read(spark, small_tables, "documents")
    assert result(near_duplicates(docs, 4)) == brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], 4)


def test_large_group_of_edited_copies_and_odd_texts(documents):
    draw = random.Random(3)
    base = [f"w{draw.randrange(9999)}" for _ in range(120)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a" * 50_000, "é " * 3, "É " * 3]
    for _ in range(150):
        copy = list(base)
        for at in draw.sample(range(120), draw.randrange(1, 5)):
            copy[at] = "edited%d" % draw.randrange(9999)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 20
    assert result(near_duplicates(documents(texts), 4)) == brute_force(list(enumerate(texts)), 4)


def test_no_rows(documents):
    assert near_duplicates(documents(["a"]).where("false")).collect() == []


def test_few_comparisons_of_texts_just_below_the_similarity(documents, monkeypatch):
    """Edited copies of one text, each two of them similar to about 0.72, are told apart without a full comparison."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(9999)}" for _ in range(150)]
    texts = []
    for _ in range(120):
        copy = list(base)
        for at in draw.sample(range(5, 145, 5), 3):
            copy[at] = "edited%d" % draw.randrange(10**9)
        texts.append(" ".join(copy))
    texts.append(texts[7] + " end")
    compared, confirmed = [], near_duplicates_module._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)
    monkeypatch.setattr(near_duplicates_module, "_confirmed", counted)
    assert result(near_duplicates(documents(texts), 4)) == brute_force(list(enumerate(texts)), 4)
    assert max(compared) <= 2 * len(texts), compared
