"""Language identification: held-out accuracy and odd rows."""

import random

from wifiscope.llm import language

# Made-up word lists for two invented languages.
WORDS = {"aa": ["tharen", "ingol", "wesh", "onder", "thill"], "bb": ["queau", "éloi", "aimé", "leçon", "oueux"]}


def _texts(seed, count):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang], k=8)), lang) for i, lang in enumerate(rng.choices(sorted(WORDS), k=count))]


def test_held_out_accuracy(spark):
    prototypes = language.learn_prototypes(spark.createDataFrame(_texts(1, 60), "doc_id long, text string, lang string"))
    found = language.identify_languages(spark.createDataFrame(_texts(2, 60), "doc_id long, text string, lang string"), prototypes)
    rows = found.collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in rows)


def test_unknown_languages_are_told_apart(spark):
    prototypes = language.learn_prototypes(spark.createDataFrame(_texts(1, 60), "doc_id long, text string, lang string"))
    # Made-up words of a third language, in plain letters and in others.
    foreign = [(i, " ".join(random.Random(i).choices(words, k=20)), "und") for i, words in enumerate([["zukkapu", "pivvolby", "jymäfix"], ["погода", "северный", "лесами"]] * 5)]
    texts = spark.createDataFrame(_texts(2, 60) + foreign + [(99, "thar", "aa")], "doc_id long, text string, lang string")
    assert all(r.lang == r.lang_pred for r in language.identify_languages(texts, prototypes, least_likeness=0.3).collect())


def test_odd_rows(spark):
    prototypes = language.learn_prototypes(spark.createDataFrame(_texts(1, 60), "doc_id long, text string, lang string"))
    rows = [(1, None, 7), (2, "", 7), (3, "12 !? 34", 7), (None, "tharen", 7), (5, "queau éloi " * 40_000, 7), (5, "queau", 7)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = sorted((r.doc_id or 0, r.lang_pred, r.score > 0) for r in language.identify_languages(odd, prototypes).collect())
    assert found == [(0, "aa", True), (1, "und", False), (2, "und", False), (3, "und", False), (5, "bb", True), (5, "bb", True)]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language.learn_prototypes(empty) == {}
    assert language.identify_languages(empty, {}).count() == 0
    one = spark.createDataFrame([("a word",)], "text string")
    assert [(r.lang_pred, r.score) for r in language.identify_languages(one, {}).collect()] == [("und", 0.0)]
