"""The whole pipeline over stored documents, stage by stage."""

import random

import sentencepiece

import corpus_pipeline
from tallyframe.llm import corpus


def test_stages(spark, small_tables):
    docs = corpus.read(spark, small_tables, "documents")
    labels = {r["doc_id"]: r["quality"] for r in corpus.read(spark, small_tables, "labels").collect()}
    bad, good = ({i for i, q in labels.items() if q == kind} for kind in (0, 1))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus.stored(stage(spark, docs, small_tables), name)
        sizes.append(docs.count())
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name != "encoding":
            assert docs.columns == columns
        if name == "quality":
            kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
            assert len(bad & kept) <= 0.1 * len(bad)
            assert len(kept & good) >= 0.98 * len(good)
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] == sizes[5] > 0.5 * sizes[0]
    library = sentencepiece.SentencePieceProcessor(model_file=corpus.tokenizer_file("piece_bpe_32k.model"))
    assert all(library.encode(r["decoded"]) == r["ids"] for r in docs.collect())


def test_short_documents_lose_a_shared_passage(spark, documents):
    draw = random.Random(5)
    sentences = lambda n: " ".join(" ".join("w%d" % draw.randrange(10**6) for _ in range(9)) + "." for _ in range(n))
    passage = sentences(12)
    texts = [f"{sentences(4)} {passage} {sentences(4)}" for _ in range(6)]
    docs = documents(texts + texts[:1])
    for name, stage in corpus_pipeline.STAGES:
        if name in ("passages", "near_duplicates"):
            docs = corpus.stored(stage(spark, docs, ""), name)
    got = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5] and got[0] == texts[0]
    middle = passage.split(". ")[6]
    assert not any(middle in got[i] for i in range(1, 6))
    assert all(got[i][:30] == texts[i][:30] and got[i][-30:] == texts[i][-30:] for i in range(1, 6))


def test_documents_without_an_id_are_searched_too(spark, documents, small_tables):
    item = max((r["text"] for r in corpus.read(spark, small_tables, "benchmark").collect()), key=len)
    copy = " ".join(f"word{i}" for i in range(60))
    docs = documents([copy, copy, copy, item, "Something else."], [7, None, None, None, None])
    docs = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_tables)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == sorted(
        [(7, copy), (0, item), (0, "Something else.")])
    docs = corpus_pipeline.remove_benchmark_leaks(spark, docs, small_tables)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [(0, "Something else."), (7, copy)]


def test_rows_with_the_same_id_are_judged_alone(spark, documents, small_tables):
    copy, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("copy", "other"))
    docs = documents([copy, copy, copy, other], [3, 5, 5, 5]).withColumnsRenamed({"key": "number", "hash": "row"})
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.remove_benchmark_leaks):
        docs = stage(spark, docs, small_tables)
        assert docs.columns[-2:] == ["number", "row"]
        assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [(3, copy), (5, other)]


def test_no_documents(spark, documents, small_tables):
    docs = documents(["a"]).where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus.stored(stage(spark, docs, small_tables), name)
    assert docs.count() == 0
