"""Language identification on held-out made-up texts and odd ones."""

from __future__ import annotations

import random

from ledgerlens.llm import language

# Invented words from the endings and small words of each language.
SYLLABLES = {
    "en": "the ing tion and of ly er th wh ed ou ness".split(),
    "de": "der ung keit und sch ein ge ver ich tz ü heit".split(),
    "fr": "le eau tion et que ment eux é la oir ais ê".split(),
}


def _text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


def _documents(seed: int, per_language: int, words: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(f"{lang}{i}", lang, _text(draw, lang, words)) for lang in SYLLABLES for i in range(per_language)]


def _frame(spark, rows):
    # The other columns bear names that the operator uses itself.
    return spark.createDataFrame([(*r, 5.0, "x") for r in rows], "id string, lang string, text string, score double, language string")


def test_held_out_texts(spark):
    learned = language.learn_languages(_frame(spark, _documents(1, 80, 60)).repartition(4), "text", "lang")
    assert sorted(learned) == ["de", "en", "fr"]
    assert learned == language.learn_languages(_frame(spark, _documents(1, 80, 60)[::-1]), "text", "lang")
    for words, at_least in ((400, 1.0), (60, 1.0), (8, 0.9)):
        got = language.identify_language(_frame(spark, _documents(2, 40, words)), "text", learned).collect()
        assert sum(r.lang_pred == r.lang for r in got) >= at_least * len(got)
        assert all(0 <= r.score <= 1 for r in got)
        assert words < 60 or all(r.accepted for r in got)


def test_capitals_and_signs_do_not_matter(spark):
    learned = language.learn_languages(_frame(spark, _documents(1, 80, 60)), "text", "lang")
    rows = _documents(3, 5, 40)
    loud = [(i, lang, "!! 17% ".join(text.upper().split())) for i, lang, text in rows]
    plain, shouted = (sorted(map(tuple, language.identify_language(_frame(spark, r), "text", learned).drop("text").collect()))
                      for r in (rows, loud))
    assert plain == shouted


def test_texts_without_letters_and_no_known_language(spark):
    rows = [("a", "en", None), ("b", "en", ""), ("c", "en", "12 + 4 = 16 ?!"), ("d", None, _text(random.Random(6), "en", 30))]
    learned = language.learn_languages(_frame(spark, _documents(1, 20, 60) + rows), "text", "lang")
    got = {r.id: r for r in language.identify_language(_frame(spark, rows), "text", learned).collect()}
    assert [(got[i].lang_pred, got[i].score, got[i].accepted) for i in "abc"] == [("und", 0.0, False)] * 3
    assert got["d"].lang_pred == "en"
    assert language.learn_languages(_frame(spark, rows[:3]), "text", "lang") == {}
    assert {r.lang_pred for r in language.identify_language(_frame(spark, rows), "text", {}).collect()} == {"und"}
    assert language.identify_language(_frame(spark, []), "text", learned).count() == 0


def test_a_text_in_no_known_language_is_not_accepted(spark):
    learned = language.learn_languages(_frame(spark, _documents(1, 80, 60)), "text", "lang")
    draw = random.Random(4)
    foreign = " ".join("".join(draw.choices("бвгджзклмнпрстфх", k=6)) for _ in range(50))
    got = language.identify_language(_frame(spark, [("m", None, foreign)]), "text", learned).first()
    assert got.lang_pred in SYLLABLES and not got.accepted


def test_of_equals_the_more_frequent_language_wins(spark):
    rows = [r for r in _documents(1, 80, 60) if r[1] != "de" or r[0] < "de3"]
    learned = language.learn_languages(_frame(spark, rows), "text", "lang")
    assert list(learned) == ["en", "fr", "de"]
    assert language.identify_language(_frame(spark, [("m", None, "ж")]), "text", learned).first().lang_pred == "en"
