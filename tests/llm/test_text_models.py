"""Text models on sentences made up for the test, held-out ones included."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tabselect.llm import language, toxicity

WORDS = {
    "aa": ["takan", "tolor", "tikka", "tonne", "tarma"],
    "bb": ["zuvé", "zoqué", "zaxi", "zepé", "zumba"],
}


def _text(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "", ",", "."]) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, WORDS[lang], rng.randrange(3, 60)), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    train = spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "takan", None)], "doc_id long, text string, lang string")
    odd = [(500, None, "aa"), (501, "", "aa"), (502, " 12 !? ", "bb"), (503, "takan " * 50_000, "aa"), rows[250], rows[250]]
    test = spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, score string")
    found = language.identify(test, language.train(train)).collect()
    assert len(found) == 106
    expected = {i: lang for i, _, lang in rows[200:] + odd} | dict.fromkeys((500, 501, 502), "und")
    assert all(row.lang_pred == expected[row.doc_id] and 0 <= row.score <= 1 for row in found)
    assert all(row.rejected for row in found if row.lang_pred == "und")


def test_a_rare_language_is_learnt(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, WORDS["bb" if i % 200 == 7 else "aa"], 20), "bb" if i % 200 == 7 else "aa") for i in range(6000)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    test = spark.createDataFrame([(lang, _text(rng, WORDS[lang], 20)) for lang in ("aa", "bb") * 20], "lang string, text string")
    assert all(row.lang_pred == row.lang for row in language.identify(test, model).collect())


def test_language_without_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "takan")], "doc_id long, text string")
    assert [tuple(r) for r in language.identify(docs, language.train(empty)).collect()] == [(1, "und", 0.0, True)]
    assert language.identify(empty, language.train(empty)).collect() == []


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        sentences = [_text(rng, WORDS["aa"] + WORDS["bb"], 8).replace(".", "") + "." for _ in range(rng.randrange(1, 9))]
        if i % 4 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1), f"Takan {rng.choice(['Grobble', 'snarfed'])} tolor!")
        rows.append((i, " ".join(sentences), int(i % 4 == 0)))
    schema = "doc_id long, text string, toxic int"
    model = toxicity.train(spark.createDataFrame(rows[:400] + [(900, None, 1), (901, "takan", None)], schema))
    odd = [(700, None, 0), (701, "", 0), (702, "takan. " * 50_000, 0), rows[400]]
    found = toxicity.score(spark.createDataFrame(rows[400:] + odd, schema), model).collect()
    assert len(found) == 204
    assert all((row.score >= 0.5) == bool(row.toxic) for row in found)
    assert all(["grobble" in s.lower() or "snarfed" in s for s in row.offending] == [True] for row in found if row.toxic)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "takan", None)], "doc_id long, text string, toxic int")
    assert [row.score < 0.01 for row in toxicity.score(docs, toxicity.train(docs)).collect()] == [True]


def test_a_cut_never_runs_between_equal_odds():
    odds, label = np.array([-27.0, -27.0, -27.0, -27.0, 5.0]), np.array([False, False, False, True, True])
    assert -27 < toxicity._best_cut(odds, label) < 5


def test_labelled_sample_moves_each_labelled_text_once(spark):
    docs = spark.createDataFrame([(i % 900, f"text {i}") for i in range(1000)] + [(None, "x"), (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 400)] * 2 + [(None, 1), (5000, 1)], "doc_id long, toxic int")
    found = [tuple(r) for r in toxicity.labelled_sample(docs, labels).collect()]
    assert sorted(found) == sorted((f"text {i}", i % 900 % 2) for i in range(1000) if i % 900 < 400)
    assert toxicity.labelled_sample(docs.limit(890), labels, 50).count() <= 100


def test_toxicity_sends_each_text_to_the_workers_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a line made up for this test")], "doc_id long, text string")
    model = toxicity.ToxicityModel(np.zeros(1 << 18), -50.0, 1.0, 0.0)
    scored = toxicity.score(docs.select(F.struct("*").alias("doc")), model, text="doc.text")
    assert scored.first()["doc"]["text"] == "a line made up for this test"
    scored.explain()
    assert re.search(r"scored\(row#\d+\)", capsys.readouterr().out)
