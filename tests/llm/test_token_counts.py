"""Token counts against the tokenizer library over whole texts."""

import pytest
from tokenizers import Tokenizer

from tallyframe.llm import corpus
from tallyframe.llm.token_counts import token_counts

ODD = [None, "", " ", "it's I'LL we've !'s", "a\x1c! b c", "é ́x", "ΑΣ ΑΣΑ İ", "日本語 123 ½",
       "x<|endoftext|>y <|startoftext|>", "<|EndOfText|>", "word " * 3000, "z" * 20_000, "\U0001f600\r\n\x0b-"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_library(spark, documents, small_tables, name):
    path = corpus.tokenizer_file(name)
    library = Tokenizer.from_file(path)
    stored = [r["text"] for r in corpus.read(spark, small_tables, "documents").where("doc_id < 200").collect()]
    texts = ODD + stored
    got = {r["doc_id"]: r for r in token_counts(documents(texts), path).collect()}
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False))
        assert got[i][1:] == (len((text or "").encode()), expected, expected > 2048), text


def test_no_rows(documents):
    assert token_counts(documents(["a"]).where("false"), corpus.tokenizer_file("word_bpe_49k.json")).collect() == []
