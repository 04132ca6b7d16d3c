import random

from carelens.llm import language
from llm.corpus import SCHEMA, clashing, corpus, text


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, lang), lang, "s") for i, lang in enumerate(["en", "de", "fr"] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(docs.filter("doc_id % 5 > 0"))
    found = language.identify_languages(docs.filter("doc_id % 5 = 0"), model).collect()
    assert len(found) == 36
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 35
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts(spark):
    docs = clashing(spark.createDataFrame(corpus(), SCHEMA))
    model = language.fit_languages(docs)
    found = language.identify_languages(docs, model)
    assert found.count() == docs.count()
    for r in found.collect():
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "und") == (not letters)
        assert letters or r["score"] == 0
    assert language.identify_languages(docs.limit(0), model).count() == 0
    untaught = language.identify_languages(docs, language.fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_unseen_words_use_their_longest_known_grams():
    model = language._model([("a", "xyx", 4), ("b", "zzz", 4)],
                            [("a", "xy", 4), ("a", "x", 8), ("b", "z", 12), ("b", " z", 4)])
    assert language.score_texts(model, ["xyxy", "zq", "xyx zzz zzz"])[0] == ["a", "b", "b"]
    assert language.score_texts(model, ["x²", "²", "1 _ 2"])[0] == ["a", "und", "und"]


def test_grams_of_short_and_long_words(spark):
    words = spark.createDataFrame([("ab",), ("c",)], "item string")
    found = {r[0]: r[1:] for r in words.select("item", *(language._grams(k) for k in (1, 3, 4)))
             .collect()}
    assert found["ab"] == ([" ", "a", "b", " "], [" ab", "ab "], [" ab "])
    assert found["c"] == ([" ", "c", " "], [" c "], [])
