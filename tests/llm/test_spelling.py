"""Spelling variants, against comparing every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.llm.spelling import Acceptor, letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed: int, n: int) -> Counter:
    # Few letters, so that most words have near ones and edits lie at every place.
    rng = random.Random(seed)
    return Counter("".join(rng.choice("abéc") for _ in range(rng.choice((1, 2, 6, 7, 8)))) for _ in range(n))


@pytest.mark.parametrize("most", [2, 30, 20_000])
def test_near_words_equal_all_pairs(spark, most):
    words = made_up_words(most, 500)
    got = near_words(spark.createDataFrame(list(words.items()), "word string, n bigint"), most).collect()
    want = {(a, b, words[b]) for a in words for b in words if one_edit(a, b)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_variants_follow_frequent_forms(spark):
    words = Counter({"reading": 1000, "readings": 60, "readingss": 5, "readingsz": 5, "readinx": 2, "readxing": 1, "lonely": 9, "solitary": 2})
    rows = [(w, None) for w, n in words.items() for _ in range(n)] + [(None, "x")] * 3
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark.createDataFrame(rows, "word string, n string")).collect()}
    assert got == {"reading": (None, "reading", 1000, 2, None), "readings": ("reading", "reading", 60, 3, 1000), "readingss": ("readings", "reading", 5, 2, 60),
                   "readingsz": ("readings", "reading", 5, 2, 60), "readinx": ("reading", "reading", 2, 1, 1000), "solitary": (None, "solitary", 2, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_equally_frequent_forms_and_long_words(spark):
    long = "y" * 30_000
    words = {"mmmmmmm": 1, "mmmmmmé": 20, "mmmmmmz": 20, long: 2, long + "y": 1}
    rows = [(w,) for w, n in words.items() for _ in range(n)]
    got = {r.word: (r.form, r.n_near) for r in spelling_variants(spark.createDataFrame(rows, "word string"), least_count=1).collect()}
    assert got == {"mmmmmmm": ("mmmmmmz", 2), "mmmmmmé": (None, 2), "mmmmmmz": (None, 2), long: (None, 1), long + "y": (None, 1)}


def test_runs_of_letters(spark):
    df = spark.createDataFrame([("Don't É1b x_Y",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(letter_runs(F.col("text"))).collect()] == [["don", "t", "É", "b", "x", "y"], [], None]


def test_equal_rests_are_one_state():
    assert len(Acceptor(sorted(["walking", "talking", "walked", "talked"])).arcs) == 9
