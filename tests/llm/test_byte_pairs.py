"""Token ids and decoded texts against the tokenizer library."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallyframe.llm import corpus
from tallyframe.llm.byte_pairs import Merges, encode, run_encode

ODD = [None, "", " ", "  a   b\n\n  c ", "it's I'LL we've !'s 'd", "a\x1c! b\x85c\xa0 d\t\n e", "日本語 with\ttabs", "ééé ́x",
       "x<|endoftext|>y <|endoftext|>", "<|EndOfText|>", "word " * 3000, "z" * 20_000, "\U0001f600\r\n\x0b- \0 ÿ",
       "中文没有空格" * 500, "İ ½ ① ٣٤  x", "    return  x+1", "ab" * 7 + " " + "the" * 50]


def test_equals_library_and_decodes(spark, documents, small_tables):
    path = corpus.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + [r["text"] for r in corpus.read(spark, small_tables, "documents").where("doc_id < 300").collect()]
    for r in encode(documents(texts), path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert r["decoded"] == text and r["n_tokens"] == len(r["ids"])


def test_digests(spark, small_tables):
    library = Tokenizer.from_file(corpus.tokenizer_file("byte_bpe_50k.json"))
    got = {r["doc_id"]: r for r in run_encode(spark, small_tables).collect()}
    for r in corpus.read(spark, small_tables, "documents").collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[r["doc_id"]][1:] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest()
                                                    for x in (",".join(map(str, ids)), decoded)))


MERGES = Merges(corpus.tokenizer_file("byte_bpe_50k.json"))
LIBRARY = Tokenizer.from_file(corpus.tokenizer_file("byte_bpe_50k.json"))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aehinrst", min_size=1, max_size=40), min_size=1, max_size=60))
def test_words_merged_together_and_alone_agree(words):
    raw = sorted((w.encode() for w in words), key=len)
    expected = [LIBRARY.encode(w.decode()).ids for w in raw]
    assert [MERGES.merge_alone(w) for w in raw] == expected
    ids, counts = MERGES.merge_together(raw, 64)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=30) | st.text("aZé×÷ßœɏɐ–“…\u2028' \t\xa0\x1f\x851s", max_size=30))
def test_words_are_cut_as_the_library_cuts_them(text):
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    assert MERGES.words(text, split) == [text[a:b] for _, (a, b) in split(text)]


def test_no_rows(documents):
    assert encode(documents(["a"]).where("false"), corpus.tokenizer_file("byte_bpe_50k.json")).collect() == []
