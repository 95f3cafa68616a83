"""Language and toxicity models: held-out accuracy on the landed tables, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from skywatch.llm import jobs, language, toxicity
from tests.llm.helpers import frame


def test_language_on_held_out_documents(spark, sf001):
    found = jobs.identify_language_job(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.99 * held.count()
    assert found.where("score < 0 or score > 1").count() == 0


def test_language_of_odd_texts(spark, sf001):
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"), 100)
    rows = [(1, None, None, 0), (2, "12 345 ...", None, 0), (3, "", None, 0), (4, "the", None, 0), (5, "漢字" * 40, None, 0)]
    found = {r.doc_id: r.found for r in frame(spark, rows).select(
        "doc_id", language.identify(F.col("text"), model, spark).alias("found")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and all(found[i].rejected for i in (1, 2, 3, 5))
    assert found[4].lang_pred == "en" and not found[4].rejected


def test_copies_of_a_text_leave_the_language_model_as_it_is(spark):
    # Made-up texts; the copied one comes first in the order in which texts are drawn.
    texts = [f"word{chr(97 + i)} {'lorem ipsum dolor sit amet'[i:]} {chr(97 + i) * 4}" for i in range(20)]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, lang string")
    first = table.orderBy(F.xxhash64("text")).first().text
    copies = spark.createDataFrame([(first, "x")] * 100, table.schema)
    once, often = (language.train(t, 20) for t in (table, table.union(copies).repartition(3)))
    assert all(np.array_equal(a, b) for x, y in zip(once.grams, often.grams) for a, b in zip(x, y))
    assert once.limits.tolist() == often.limits.tolist()


def test_least_hashes_are_those_of_a_full_sort(spark):
    rows = [(lang, hash(f"{lang}{i}") * 7919 % 2 ** 64 - 2 ** 63) for lang, n in (("a", 5000), ("b", 30), ("c", 300)) for i in range(n)]
    found = {(r.lang, r.hash, r.drawn) for r in language._least_hashes(spark.createDataFrame(rows, "lang string, hash long"), 100).collect()}
    assert found == {(lang, h, i + 1) for lang in "abc" for i, h in enumerate(sorted(h for x, h in rows if x == lang)[:100])}


def test_language_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for given in (docs, docs.where("false")):
        model = language.train(given)
        found = [r.found for r in docs.select(language.identify(F.col("text"), model, spark).alias("found")).collect()]
        assert [(f.lang_pred, f.score, f.rejected) for f in found] == [("und", 0.0, True)] * 2
        assert corpus_pipeline.keep_known_languages(spark, given, "").count() == given.count()


def test_kneser_ney_prefers_seen_words():
    rates = language.fit({"x": {"abab": 3, "abba": 1, "b": 2}, "y": {"cdcd": 5}}).rate(["abab", "cdcd", "12"])
    assert rates[0, 0] > rates[0, 1] and rates[1, 1] > rates[1, 0]
    assert rates[:, 2].tolist() == [5, 5, 0]               # characters with the word's end; none without letters


def test_toxicity_on_held_out_documents(spark, sf01):
    found = jobs.toxicity_job(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held = found.where("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    toxic, clean = held[held.toxic == 1].predicted, held[held.toxic == 0].predicted
    assert toxic.mean() >= 0.85                            # some labels are wrong, so not all can be found
    assert clean.mean() <= 0.015
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_disguised_insults_are_tolerated():
    # Made-up insults among made-up words.
    clean = [a + b for a in ("the", "ing", "ond", "ere", "ati", "ble") for b in ("re", "an", "on", "sh", "ha", "nt", "ea")]
    model = toxicity.fit({"idiot": 9, "moron": 8}, dict.fromkeys(clean, 3))
    rate = lambda w: float(model.rate([w])[0, 0])
    assert min(map(rate, ("idiot", "id*iot", "idi-ot", "Moron!", "i-d-i-o-t"))) > max(map(rate, clean))
    assert "idiot" in toxicity.split_words("you i d i o t there")


def test_copies_of_a_text_teach_toxicity_once(spark):
    # Made-up insults among made-up words; one toxic text is copied 200 times.
    rows = [(i, f"common{i % 7} word{i % 5} " + ("idiot" if i % 3 == 0 else f"fine{i % 11}"), int(i % 3 == 0)) for i in range(60)]
    copied = "harmless orchard idiot"
    once, often = ([*rows, *((100 + i, copied, 1) for i in range(n))] for n in (1, 200))
    models = []
    for given in (once, often):
        table = spark.createDataFrame(given, "doc_id long, text string, toxic int").repartition(3)
        drawn = toxicity.draw_labelled(table.select("doc_id", "text"), table.select("doc_id", "toxic"), 1000)
        assert drawn.count() == len({text for _, text, _ in given})
        models += [toxicity.train(drawn), toxicity.train(table)]
    for model in models[1:]:
        assert np.allclose(model.weights, models[0].weights, atol=1e-4)
        assert np.allclose([model.offset, *model.shares, model.start],
                           [models[0].offset, *models[0].shares, models[0].start], rtol=1e-3)


def test_every_clean_word_has_its_say(monkeypatch):
    # Made-up words; the machine starts with few of them and must end where it does with all.
    clean = [a + b + c for a in ("the", "mor", "ond", "idi") for b in ("re", "an", "on", "ot") for c in ("", "s", "al", "en")]
    times = {w: 1 + i % 5 for i, w in enumerate(clean)}
    whole = toxicity.fit({"idiot": 9, "moron": 8}, times)
    monkeypatch.setattr(toxicity, "FIRST_WORDS", 5)
    assert np.allclose(toxicity.fit({"idiot": 9, "moron": 8}, times).rate(clean), whole.rate(clean), atol=0.02)


def test_toxicity_without_labels_or_texts(spark):
    rows = [(1, None, None, 0), (2, "", None, 1), (3, "plain words", None, 0), (4, "long text " * 50_000, None, 0)]
    model = toxicity.train(frame(spark, rows).withColumnRenamed("record", "toxic"))
    scores = frame(spark, rows).select(toxicity.score(F.col("text"), model, spark).alias("s")).collect()
    assert len(scores) == 4 and all(0 <= r.s <= 1 for r in scores)
    assert frame(spark, []).select(toxicity.score(F.col("text"), model, spark)).count() == 0
