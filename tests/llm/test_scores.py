"""Quality and toxicity on documents held out from learning, and on odd input."""

import pytest

from tallyframe.llm import corpus, quality, toxicity


@pytest.mark.parametrize("run, label, least", [(quality.run_quality, "quality", 0.97), (toxicity.run_toxicity, "toxic", 0.93)])
def test_held_out_documents(spark, small_tables, run, label, least):
    truth = {r["doc_id"]: r[label] for r in corpus.read(spark, small_tables, "labels").collect()}
    rows = run(spark, small_tables).collect()
    assert len(rows) == corpus.read(spark, small_tables, "documents").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in unseen) / len(unseen) > least


@pytest.mark.parametrize("run", [quality.run_quality, toxicity.run_toxicity])
def test_odd_tables(spark, odd_tables, run):
    assert run(spark, odd_tables).where("score IS NOT NULL").count() == corpus.read(spark, odd_tables, "documents").count()


def test_odd_texts_and_one_kind_of_label(spark, documents):
    docs = documents([None, "", "\n\n", "a\n" * 30_000, "b " * 50_000])
    labels = spark.createDataFrame([(0, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.where("false")):
        assert {r["score"] for r in quality.quality(docs, quality.fit(docs, some)).collect()} == {1.0}
        assert {r["score"] for r in toxicity.toxicity(docs, some).collect()} == {0.0}
    mixed = spark.createDataFrame([(0, 0), (1, 0), (3, 1), (4, 1)], "doc_id long, quality int")
    assert quality.quality(docs, quality.fit(docs, mixed)).where("score BETWEEN 0 AND 1").count() == 5


def test_a_sample_of_billions_is_not_empty(spark):
    ids = spark.range(1_000_000).withColumnRenamed("id", "doc_id")
    assert 900 < ids.where(corpus.drawn("sample", 1e-3)).count() < 1100
    assert corpus.labelled_sample(ids, 1).count() < 12
    millionths = [ids.where(corpus.drawn(f"sample{i}", 4e-7)).count() for i in range(12)]
    assert 0 < sum(millionths) < 20
