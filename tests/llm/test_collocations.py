"""Phrases against a count of all phrases in plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyframe.llm import collocations, corpus


def expected(rows, longest=5, least=100, covered=100, first=2000):
    """Ranked phrases of (lang, text) rows."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    hidden = {(lang, p[i:i + size]) for (lang, p), n in found.items() for size in range(2, len(p))
              for i in range(len(p) - size + 1) if 100 * n >= covered * counts[lang, p[i:i + size]]}
    out = {}
    for (lang, p), a in found.items():
        if (lang, p) not in hidden:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, ranked in out.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:first], 1)]


def rows_of(docs):
    return [(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()]


def test_stored_documents(spark, small_tables):
    docs = corpus.read(spark, small_tables, "documents")
    got = [tuple(r) for r in collocations.collocations(docs, least=20, first=300).collect()]
    assert sorted(got) == sorted(expected(rows_of(docs), least=20, first=300)) and len(got) > 300


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_made_up_documents(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations, "BITS", bits)  # with 64 bits, nearly every phrase looks frequent
    rng = random.Random(5)
    words = ["New", "york", "é\x1c", "a", "a", "b", "ß,", "c.", "d\n", "e\t\t", "日本", "!", "A"]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("en", "one two three four five six " * 400), ("fr", "a a a a a a a"), ("en", rows[0][1])] * 2
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'x' AS gram", "2 AS score")
    got = [tuple(r) for r in collocations.collocations(docs.repartition(3), least=5, covered=60, first=90).collect()]
    assert sorted(got) == sorted(expected(rows, least=5, covered=60, first=90))


def test_no_task_gets_all_phrases_of_a_language(spark, documents, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        collocations.collocations(documents(["a b c d", "a b"]), least=1).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert not re.search(r"SortMergeJoin \[lang#\d+\],", plan)
    assert len(re.findall(r"Window \[row_number", plan)) == 2


def test_slices_of_a_batch_do_not_matter(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 40, "text": [f"one two, {i} three\nfour" * (i % 7) for i in range(40)]})
    whole = pa.Table.from_batches(collocations._count_words([batch])).to_pandas()
    monkeypatch.setattr(collocations, "CHARACTERS", 100)
    parts = pa.Table.from_batches(collocations._count_words([batch])).to_pandas()
    assert len(parts) > len(whole)
    keys = ["lang", "word"]
    assert parts.groupby(keys)["n"].sum().equals(whole.groupby(keys)["n"].sum())


def test_counted_words_get_the_keys_they_have_in_texts():
    texts = ["One two, é😀 three\nfour", "", "two\x1cx \u00a0 ONE\u2028a\t\ud83d", "." * 9 + "x" * 5000]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de", "und", "en"], "text": [t.encode("utf-8", "replace").decode() for t in texts]})
    in_texts = [key for *_, key in collocations._occurrences([batch])]
    keyed = pa.Table.from_batches(collocations._word_keys(collocations._count_words([batch])))
    assert sorted(keyed["gram"].to_pylist()) == sorted({int(k) for keys in in_texts for k in keys.view("int64")})


def test_nothing_frequent_and_no_rows(documents):
    assert collocations.collocations(documents(["a b c", "a b"])).collect() == []
    assert collocations.collocations(documents(["a"]).where("false")).collect() == []
