"""Language identification: accuracy on texts kept back, over made-up languages."""

import random

import pytest

from candela.llm import language

LETTERS = {"aa": "aeioulmnrst", "bb": "aeiouzkgpvd", "cc": "абвгдеиност"}


def text_in(lang, seed, words=40):
    choose = random.Random(f"{lang}{seed}")
    syllables = random.Random(lang)
    known = ["".join(syllables.choices(LETTERS[lang], k=syllables.randint(2, 7))) for _ in range(80)]
    return " ".join(choose.choices(known, k=words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text_in(lang, i), lang, "s") for lang in LETTERS for i in range(25)]
    rows += [(None, "aa", "s"), (text_in("aa", 99), None, "s"), ("123 !", "dd", "s"), ("", "bb", "s")]
    return language.fit_languages(spark.createDataFrame(rows, "text string, lang string, source string").repartition(3))


def test_held_out_accuracy(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    rows = [(i, text_in(lang, i, words=3 + i % 20), lang) for i, lang in enumerate(list(LETTERS) * 20, 100)]
    found = model.predict(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 58
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, model):
    long = " ".join([text_in("bb", 1, 300_000), "."])
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "42 – 17", 0.5), (4, long, 0.5), (5, text_in("cc", 3).upper(), 0.5), (5, "x", 0.5)]
    found = model.predict(spark.createDataFrame(rows, "doc_id bigint, text string, score double"))
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()][:5] == ["und", "und", "und", "bb", "cc"]


def test_long_texts_are_read_whole(monkeypatch):
    text = text_in("aa", 1, 3000)
    whole = language.profile(text)
    monkeypatch.setattr(language, "HELD_CHARACTERS", 1000)
    assert language.profile(text) @ whole > 0.99


def test_no_labelled_text(spark):
    empty = spark.createDataFrame([(None, "aa")], "text string, lang string")
    model = language.fit_languages(empty)
    assert [tuple(r) for r in model.predict(spark.createDataFrame([("some text",)], "text string")).collect()] == [("some text", "und", 0.0)]
