"""Near duplicates and fingerprints, against exact similarities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quire.llm.fingerprints import likeness, signatures, with_fingerprints
from quire.llm.near_duplicates import _Block, near_duplicate_classes, probability_minhash, similarity, without_near_duplicates
from quire.llm.words import shingles_of
from tests.llm.samples import documents, prose


def _edited(text: str, word: int) -> str:
    words = text.split()
    words[word] = "changed"
    return " ".join(words)


def test_classes(spark):
    base = prose(3, 200)
    texts = [base, _edited(base, 50), base, prose(4, 200), None, "", "one two", "One, two!", base + " " + prose(5, 200)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    left = without_near_duplicates(documents(spark, texts, [1, 1, None, 4, 5, 6, 7, 8, 9]))
    assert left.count() == 5 and left.columns == ["doc_id", "text", "_row", "key", "n"]
    assert without_near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_no_link_is_lost_among_unlike_members_of_a_bucket(spark):
    # Each text differs from the next in a few words, so only neighbours are near, but many more share buckets.
    words = prose(8, 300).split()
    texts = []
    for i in range(24):
        words[i * 12 + 5] = f"new{i}"
        texts.append(" ".join(words))
    texts += [_edited(t, 2) for t in texts[::-5]]
    column = pa.array(texts)
    lists = [part.hashes[part.bounds[i]:part.bounds[i + 1]] for part in shingles_of(column) for i in range(part.last - part.first)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if similarity(np.sort(lists[a]), np.sort(lists[b])) >= 0.93:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts), least=0.93).collect()}
    assert got == dict(enumerate(root))


def test_no_link_is_lost_in_a_large_bucket(spark):
    # 40 texts differ from the first in one word; ten more are near to one of these only, but all share buckets.
    edited = [_edited(prose(11, 3000), 50 * i + 5) for i in range(40)]
    texts = [prose(11, 3000), *edited, *[_edited(text, 2500 + 40 * i) for i, text in enumerate(edited[::4])]]
    assert [r.class_id for r in near_duplicate_classes(documents(spark, texts), least=0.995).collect()] == [0] * len(texts)


def test_pairs_with_few_equal_registers_are_compared(spark):
    # The last words differ, which leaves the similarity above the least one but changes a register.
    text = prose(33, 6500)
    got = near_duplicate_classes(documents(spark, [text, _edited(text, -1)]), least=0.99968).collect()
    assert [r.class_id for r in got] == [0, 0]


def test_bound_of_similarity():
    rng = np.random.default_rng(3)
    lists = [np.sort(rng.integers(0, 60, n)).astype(np.int32) for n in (50, 80, 120)] + [np.arange(n, n + 40, dtype=np.int32) for n in (0, 5)]
    row = lambda i, shingles: {"_row": i, "class": i, "bands": [i], "shingles": shingles}
    block = _Block(pa.array([row(i, x) for i, x in enumerate(lists)], pa.struct({"_row": pa.int64(), "class": pa.int64(), "bands": pa.list_(pa.int64()), "shingles": pa.list_(pa.int32())})))
    for x in lists:
        assert all(bound >= similarity(x, y) - 1e-9 for bound, y in zip(block.most_similar(*np.unique(x, return_counts=True)), lists))
    assert abs(block.most_similar(*np.unique(lists[3], return_counts=True))[4] - 35 / 45) < 1e-12


def test_registers_estimate_probability_jaccard():
    rng = np.random.default_rng(7)
    elements = rng.integers(1, 2**62, 60, np.uint64)
    a, b = rng.integers(1, 5, 40), rng.integers(1, 5, 40)
    row = np.repeat([0, 1], 40)
    found = probability_minhash(row, np.concatenate((elements[:40], elements[20:])), np.concatenate((a, b)).astype(float), 2, 20_000)
    exact = similarity(np.repeat(np.arange(40), a), np.repeat(np.arange(20, 60), b))
    assert abs((found[0] == found[1]).mean() - exact) < 0.02


def test_fingerprints(spark):
    base = prose(6, 400)
    texts = [base, " ".join(base.split()[:300]), base, None, "", "?!"]
    rows = {r.doc_id: r.f for r in with_fingerprints(documents(spark, texts), {"text": "f"}).collect()}
    assert rows[0] == rows[2] != rows[1] and rows[3] == rows[4] == rows[5]
    pair = spark.createDataFrame([(rows[0], rows[1])], "a string, b string")
    assert abs(pair.select(likeness(F.col("a"), F.col("b"))).first()[0] - 0.75) < 0.2
    many = signatures(pa.array([base, " ".join(base.split()[:300])]), 512)
    assert abs((many[0] == many[1]).mean() - 296 / 396) < 0.08


def test_fingerprints_of_long_texts():
    # Made-up words: two unrelated texts, and one that shares half of its words with the first.
    rng = np.random.default_rng(9)
    one, two = (rng.integers(0, 10**9, 120_000).astype(str) for _ in range(2))
    found = signatures(pa.array([" ".join(one), " ".join(two), " ".join([*one[:60_000], *two[60_000:]])]), 512)
    assert (found[0] == found[1]).mean() < 0.01
    assert abs((found[0] == found[2]).mean() - 1 / 3) < 0.08


def test_fingerprints_weigh_repeated_shingles():
    words = prose(10, 900).split()
    texts = [" ".join(words[:200] * 5 + words[200:600] * 2 + words[600:]), " ".join(words[:200] * 2 + words[200:600] * 3 + words[700:])]
    (a, na), (b, nb) = (np.unique(part.hashes, return_counts=True) for text in texts for part in shingles_of(pa.array([text])))
    _, i, j = np.intersect1d(a, b, return_indices=True)
    shared = np.minimum(na[i], nb[j]).sum()
    found = signatures(pa.array(texts), 8192)
    assert abs((found[0] == found[1]).mean() - shared / (na.sum() + nb.sum() - shared)) < 0.025
