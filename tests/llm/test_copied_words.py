"""Removing copied word sequences, against a plain search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from quire.llm import copied_words
from quire.llm.copied_words import first_ends, without_copied_words
from tests.llm.samples import documents, prose


def plain_removal(texts: list[str | None]) -> list[tuple[int, int, str]]:
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def corpus() -> list[str | None]:
    # Made-up texts that lend each other passages, some of them edited, and some periodic ones.
    rng = random.Random(11)
    words = [prose(s, 120).split() for s in range(6)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source, at = rng.choice(words), rng.randint(0, 90)
            part = source[at:at + rng.randint(5, 60)]
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edited"
            parts += part
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(parts))
    return texts + [None, "", "  \n", "a b " * 40, "a " * 70, "\x00 é x " * 30, texts[0], texts[0] + " ", prose(99, 3000), prose(99, 3000)]


@pytest.mark.parametrize("shard", [1, 40, 1 << 13])
def test_equals_a_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(copied_words, "SHARD_PASSAGES", shard)
    texts = corpus()
    got = without_copied_words(documents(spark, texts).repartition(5)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_removal(texts)


def test_odd_ids_and_no_rows(spark):
    text = prose(5, 50)
    got = without_copied_words(documents(spark, [text, text, text + " x"], [7, None, 7])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (7, 50), (7, 50)]
    assert without_copied_words(documents(spark, [text]).limit(0)).count() == 0


def test_automaton_finds_first_ends():
    rng = random.Random(3)
    for _ in range(200):
        passages = [[rng.randint(0, 2) for _ in range(rng.randint(0, 12))] for _ in range(6)]
        seen, want, at = {}, [], 0
        for words in passages:
            for i in range(len(words)):
                window = tuple(words[i - 2:i + 1]) if i >= 2 else None
                want.append(seen.setdefault(window, at) if window else -1)
                at += 1
        assert first_ends(passages, 3) == want
