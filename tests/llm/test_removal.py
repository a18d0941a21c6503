"""Shared lines and repeated passages, against plain loops."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from quire.llm import passages
from quire.llm.lines import without_shared_lines
from tests.llm.samples import documents, prose

SHARED = prose(1, 40)


def test_shared_lines(spark):
    line = "  All Rights Reserved É.\t"
    texts = [f"a\n{line}\nb", line.upper().replace("É", "é"), f"{line}\n{line}", None, "", f"c\n{line.lower().replace('é', 'É')}", "short\nshort", "short", "short"]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda text: text.strip(" \t\n\x0b\f\r").translate(low)
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for x in (text or "").split("\n"):
            holders[key(x)].add(i)
    drop = lambda i, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and i != max(holders[key(x)])
    got = {r.doc_id: r for r in without_shared_lines(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not drop(i, x)]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert got[i]._row == "x" and sum(run.n for run in got[i].kept_runs) == len(kept)


def _first_windows(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        change = np.zeros(len(data) + 1, int)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                change[i] += 1
                change[i + 100] -= 1
            seen.add(data[i:i + 100])
        out.append(np.frombuffer(data, np.uint8)[np.cumsum(change)[:-1] == 0].tobytes())
    return out


def test_repeated_passages(spark, monkeypatch):
    texts = [SHARED, "x" + SHARED[:150] + "y", None, "", "a" * 300, "ab" * 200, SHARED[20:] + SHARED, "é" * 120, prose(2, 30), "a" * 99]
    texts += [prose(10 + i, 5) + SHARED[:130] + prose(50 + i, 5) for i in range(12)]
    want = _first_windows(texts)
    for group in (4096, 3):  # also with groups so small that they are split
        monkeypatch.setattr(passages, "GROUP", group)
        got = {r.doc_id: bytes(r.kept) for r in passages.without_repeats(documents(spark, texts)).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_missing_and_repeated_ids(spark):
    got = passages.without_repeats(documents(spark, [SHARED, SHARED, "z"], [5, None, 5])).collect()
    assert sorted((r.doc_id is None, len(r.kept)) for r in got) == [(False, 0), (False, 1), (True, len(SHARED.encode()))]
    assert passages.without_repeats(documents(spark, ["a"]).limit(0)).count() == 0
