"""Alignments against a plain comparison of token bytes over whole texts."""

import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import alignment, corpus
from tallyframe.llm.byte_pairs import byte_letters

A, B = corpus.tokenizer_file("byte_bpe_50k.json"), corpus.tokenizer_file("piece_bpe_32k.model")
ODD = [None, "", " ", "  a   b\n\n  c ", "日本語 with\ttabs 🙂🙂", "a ▁ b", "x　 y \n z  ", "a b▁c and more text",
       "x<|endoftext|>y </s><0x41> <unk>", "z" * 5000, "\U0001f600\r\n\x0b- \0 ÿ", "a b", "中文没有空格" * 50, "a b"]


def expected(texts):
    """Tokens, groups and links of each text, found token by token."""
    a_side, b_side = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_side.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_letters())}
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_raw = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in a]
        b_raw = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                 for i in b for p in [b_side.id_to_piece(i)]]
        if not text or b"".join(a_raw) != whole or b"".join(b_raw) != whole:
            out.append(([], [], "", 0, []))
            continue
        a_end, b_end = np.cumsum([len(x) for x in a_raw]).tolist(), np.cumsum([len(x) for x in b_raw]).tolist()
        links, first = [], 0
        for i, e in enumerate(a_end):
            while b_end[first] <= e - len(a_raw[i]):
                first += 1
            j = first
            while j < len(b) and b_end[j] - len(b_raw[j]) < e:
                links.append((a[i], b[j]))
                j += 1
        groups, i, j = [], 0, 0
        for cut in sorted(set(a_end) & set(b_end)):
            k, m = a_end.index(cut, i) + 1, b_end.index(cut, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        out.append((a, b, ";".join(groups), len(groups), links))
    counts = Counter(link for *_, links in out for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(len(a), len(b), n, len(links), groups, sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
            for a, b, groups, n, links in out]


@pytest.mark.parametrize("common", [1, 300, 1_000_000])
def test_equals_plain_comparison(spark, documents, small_tables, common):
    texts = ODD + [r["text"] for r in corpus.read(spark, small_tables, "documents").where("doc_id < 150").collect()]
    docs, files = documents(texts), alignment.read_pair(A, B)
    aligned = alignment.align(docs, files)
    counted = alignment.with_link_counts(aligned, alignment.link_counts(aligned, files), common)
    got = {r["doc_id"]: r for r in counted.collect()}
    for i, row in enumerate(expected(texts)):
        assert tuple(got[i])[1:] == row, texts[i]


def test_words_are_forgotten(documents, monkeypatch):
    files = alignment.read_pair(A, B)
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    monkeypatch.setattr(alignment, "slices", lambda sizes, limit: ((i, i + 1) for i in range(len(sizes))))
    texts = ["one two", "two three", "one", "four four"]
    batch = pd.DataFrame({"doc_id": range(4), "text": texts})
    got = pd.concat(alignment._align(type("Shared", (), {"value": files}))([batch]))
    assert got["groups"].tolist() == [row[4] for row in expected(texts)]


def test_no_rows(documents):
    docs, files = documents(["a"]).where("false"), alignment.read_pair(A, B)
    aligned = alignment.align(docs, files)
    assert alignment.with_link_counts(aligned, alignment.link_counts(aligned, files)).collect() == []


def test_remembered_words_take_little_memory():
    aligner, words = alignment.Aligner(alignment.read_pair(A, B)), [f" w{i}x" for i in range(20_000)]
    tracemalloc.start()
    table = alignment.Words().joined(aligner.align(words))
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    numbers = sum(x.nbytes for x in (table.n_a, table.n_b, table.n_groups, table.sound, table.link, table.link_word))
    assert used - numbers < 40 * len(words)


def test_links_are_counted_some_documents_at_a_time(spark, monkeypatch):
    """With all documents of a task in one batch, their links would fill its memory."""
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([1])], ["link", "n"])
    monkeypatch.setattr(alignment, "_count", rows)
    aligned = spark.range(0, 5000, 1, 1).select(F.array("id").alias("links"))
    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert max(r["link"] for r in alignment.link_counts(aligned, alignment.read_pair(A, B)).collect()) <= 500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting
