"""Piece ids and decoded texts against the tokenizer library."""

import sentencepiece

from tallyframe.llm import corpus
from tallyframe.llm.pieces import encode

ODD = [None, "", " ", "  a   b\n\n  c ", "日本語 with\ttabs", "\U0001f600 x", "def f(x):\n        return  x+1", "▁ a",
       "a" * 5_000, "http://www.example.com/the?x=1&y=counterrevolutionaries).,", "word. " * 20_000, "\0 ÿ"]


def test_equals_library_and_decodes(spark, documents, small_tables):
    path = corpus.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + [r["text"] for r in corpus.read(spark, small_tables, "documents").where("doc_id < 300").collect()]
    for r in encode(documents(texts), path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text), text[:80]
        assert r["decoded"] == text.replace("▁", " ") and r["n_tokens"] == len(r["ids"])


def test_no_rows(documents):
    assert encode(documents(["a"]).where("false"), corpus.tokenizer_file("piece_bpe_32k.model")).collect() == []
