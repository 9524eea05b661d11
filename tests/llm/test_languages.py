"""Language identification on documents held out from learning."""

from tallyframe.llm import corpus
from tallyframe.llm.languages import fit, identify, run_identify_languages


def test_held_out_documents(spark, small_tables):
    truth = {r["doc_id"]: r["lang"] for r in corpus.read(spark, small_tables, "documents").collect()}
    rows = run_identify_languages(spark, small_tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(truth)
    unseen = [r for r in rows if r["held_out"]]
    assert len(unseen) > 200
    right = sum(r["lang_pred"] == truth[r["doc_id"]] for r in unseen) / len(unseen)
    assert right > 0.98
    assert abs(right - sum(r["score"] for r in unseen) / len(unseen)) < 0.05


def test_odd_texts(spark, odd_tables, documents):
    model = fit(corpus.read(spark, odd_tables, "documents"))
    assert model["names"] == ["de", "en", "es", "fr"]
    texts = [None, "", "123 !?", "the", "the and of " * 50_000]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(documents(texts), model).collect()}
    assert got[0] == got[1] == got[2] == ("und", 0.0)
    assert got[3][0] in model["names"] and got[4][0] == "en" and 0 < got[4][1] <= 1


def test_nothing_to_learn(documents):
    docs = documents(["a", None])
    assert {r["lang_pred"] for r in identify(docs, fit(docs.where("false"))).collect()} == {"und"}
