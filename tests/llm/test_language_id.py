"""Held-out accuracy, the back-off to letter groups, and odd texts."""

import math

import pytest

from basketry.llm import language_id
from basketry.llm.language_id import fit, identify, language_report


def test_held_out_accuracy(spark, sf01):
    known = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language_report(spark, sf01).join(known, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)


@pytest.fixture
def model(documents):
    rows = [("the house and the tree", "en"), ("das haus und der baum", "de"), (None, "fr"), ("lost", None)]
    return fit(documents(rows, "text string, lang string"))


def test_words_then_letter_groups(model):
    assert model.languages == ["de", "en"]
    word = model.places[0]["haus"]
    de, en = math.log(1.5), math.log(0.5)
    assert model.logs[word][0] - model.logs[word][1] == pytest.approx(de - en)
    assert model.predict("baumhaus")[0] == "de"
    assert model.predict("treehouses")[0] == "en"


def test_odd_texts(documents, model):
    texts = [None, "", "123 _ !?", "½", "the " * 200_000, "漢字"]
    docs = documents([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["doc"]["doc_id"]: r for r in identify(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(4)] == ["und"] * 4
    assert got[4]["lang_pred"] == "en" and got[5]["lang_pred"] in ("de", "en")
    assert all(0 <= r["score"] <= 1 for r in got.values())
    none = fit(docs.limit(0).withColumn("lang", docs["score"]))
    assert [r["lang_pred"] for r in identify(docs, none).collect()] == ["und"] * 6


def test_training_bound(documents, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 20)
    model = fit(documents([(f"word{chr(97 + i % 26)}x{i}", "en") for i in range(400)], "text string, lang string"))
    assert 1 < len(model.places[0]) < 60


def test_rare_languages_and_repeated_texts(documents, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 100)
    common = [(f"the house number {i}", "en") for i in range(3000)] + [(f"das haus nummer {i}", "de") for i in range(2000)]
    rare = [(f"talo numero {i}", "fi") for i in range(10)]
    labelled = documents(common + rare + [("the same words", "en")] * 1500, "text string, lang string")
    drawn = [tuple(r) for r in language_id.training_texts(labelled).collect()]
    assert len(set(drawn)) == len(drawn) and set(rare) <= set(drawn)
    assert all(20 < sum(lang == its for _, its in drawn) < 80 for lang in ("en", "de"))
    assert fit(labelled).predict("talo")[0] == "fi"
