"""Languages, benchmark phrases and credentials."""

from __future__ import annotations

import random

from quire.llm import contamination, language, secrets
from tests.llm.samples import documents, prose

SOUNDS = {"aa": ["ba", "do", "ki", "mu"], "bb": ["tre", "sch", "ung", "ent"]}


def _text(lang: str, seed: int, words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rows = [(_text(lang, i), lang) for lang in SOUNDS for i in range(30)] + [(None, "aa"), ("x", None)]
    filters = language.train_filters(spark.createDataFrame(rows, "text string, lang string"))
    texts = [_text(lang, 100 + i) for i in range(10) for lang in SOUNDS] + [None, "", "12 - 34"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.with_language(documents(spark, texts), filters).collect()}
    assert [got[i][0] for i in range(23)] == ["aa", "bb"] * 10 + ["und"] * 3
    assert all(0 <= score <= 1 for _, score in got.values())
    empty = language.train_filters(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.with_language(documents(spark, ["a"]), empty).collect()} == {"und"}


def test_copies_of_a_text_teach_once(spark):
    rows = [(_text(lang, i), lang) for lang in SOUNDS for i in range(100)]
    copies = [(_text("aa", 200 + i), "aa") for i in range(3)]
    once, often = (language.train_filters(spark.createDataFrame(rows + copies * n, "text string, lang string"), texts=20) for n in (1, 300))
    assert once.languages == often.languages and all((a == b).all() for a, b in zip(once.planes, often.planes))


def test_benchmark_phrases(spark):
    item, short = prose(8, 20), "Only Four Words here"
    benchmark = spark.createDataFrame([("a", item), ("b", short), ("c", None), (None, "zz yy"), ("d", "")], "item_id string, text string")
    words = item.split()
    texts = [item.upper().replace("É", "é").replace("SS", "ß"), " ".join(["x", *words[:13], "y", *words[7:], "z"]), " ".join(words[:12]), "only four, WORDS: here!", None, "", "four words here only"]
    for block in (10**6, 30):  # all phrases at once, and in several passes
        found = contamination.with_benchmark_hits(documents(spark, texts), benchmark, block_chars=block).collect()
        got = {r.doc_id: ([tuple(s) for s in r.spans], sorted(set(r["items"]))) for r in found}
        assert got[1] == ([(1, 14), (15, 28)], ["a"]) and got[3] == ([(0, 4)], ["b"])
        assert all(got[i] == ([], []) for i in (2, 4, 5, 6))


def test_credentials(spark):
    # All credentials here are made up for the test.
    texts = ["My_API_KEY: 'abcdef' é token=abc secret = s3cr3t.", "AKIA" + "Q7" * 9, "deadbeef" * 4, None, "", "key zX9qP2vL7kR4tW8mN3bJ6hD1 and internationalization2"]
    models = secrets.train_character_models(documents(spark, ["token = " + "9f3a7c" * 6, "plain words and some_identifier2 more_identifiers33"] * 5))
    found = secrets.with_secrets(documents(spark, texts), models).select("doc_id", secrets.spans_text("secrets").alias("s"))
    got = {r.doc_id: r.s for r in found.collect()}
    assert got[0] == "assign:3:19,assign:33:49" and got[1] == "access:0:22" and got[2] == "hex:0:32" and got[3] == got[4] == ""
    assert "assign" not in got[5]


def test_random_keys_without_digits(spark):
    # All credentials here are made up for the test.
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = "customer account delivery warehouse position movement report invoice quantity transfer number before after other return should".split()
    learned = ["token = " + "".join(rng.choices(letters + "0123456789", k=200)) + " " + " ".join(rng.choices(words + [w.capitalize() for w in words], k=40)) for _ in range(400)]
    models = secrets.train_character_models(documents(spark, learned))
    keys = ["".join(rng.choices(letters, k=24)) for _ in range(20)]
    names = ["".join(w.capitalize() for w in rng.sample(words, 4)) for _ in range(20)] + ["_".join(rng.sample(words, 4)) for _ in range(20)]
    found = secrets.with_secrets(documents(spark, keys + names), models).select("doc_id", secrets.spans_text("secrets").alias("s"))
    got = {r.doc_id: r.s for r in found.collect()}
    assert [got[i] for i in range(60)] == ["random:0:24"] * 20 + [""] * 40


def test_random_keys_are_found_without_a_single_known_one(spark):
    # All credentials here are made up for the test.
    rng = random.Random(12)
    words = "customer account delivery warehouse position movement report invoice quantity transfer number before after other return should".split()
    models = secrets.train_character_models(documents(spark, [" ".join(rng.choices(words + [w.capitalize() for w in words], k=40)) for _ in range(400)]))
    keys = ["ghp" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=33)) for _ in range(200)]
    names = ["_".join(rng.sample(words, 4)) for _ in range(200)]
    found = secrets.with_secrets(documents(spark, [f"use {x} here" for x in keys + names]), models).select("doc_id", secrets.spans_text("secrets").alias("s"))
    got = {r.doc_id: r.s for r in found.collect()}
    # So few words leave most pairs of characters unknown, so a key may be missed, but no name is taken for one.
    assert sum(got[i] == "random:4:40" for i in range(200)) >= 190
    assert not any(got[i] for i in range(200, 400))
