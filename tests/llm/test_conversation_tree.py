"""The tree of conversation beginnings, against a plain walk over all of them."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from quire.llm.conversation_tree import conversation_tree, ends_digests

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, a string"


def plain_tree(rows: list[tuple], ids: set[int]) -> set[tuple]:
    by = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            by[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(by.get(c, []))) for c in ids | set(by)}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), sum(not children[x] for x in below),
                 sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), sha256(ends.encode()).hexdigest() if ends else None))
    return out


def found_tree(spark, rows: list[tuple], ids: set[int], block: int) -> set[tuple]:
    df = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    tree = conversation_tree(df, conversations=spark.createDataFrame([(i,) for i in ids], "conv_id bigint"), block_turns=block)
    joined = tree.nodes.join(ends_digests(tree.ends), ["depth", "a", "b"], "left")
    got = joined.select("conv", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved", "digest").collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("block", [1, 2, 4])
def test_equals_a_plain_walk(spark, block):
    # Made-up turns from a few phrases, so that many conversations begin alike, some with repeated or unnumbered turns.
    rng = random.Random(block)
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, "user" if turn % 2 else None, rng.choice(["hi", "hé", "" if turn % 2 else None]) if turn > 2 else "hello"))
    rows += [(1, None, "user", "early"), (2, 0, None, "hello"), (3, 0, None, "hello"), (None, 1, "user", "nobody")]
    ids = {5, 100, 101}
    assert found_tree(spark, rows, ids, block) == plain_tree(rows, ids)


def test_long_and_empty_conversations(spark):
    rows = [(c, t, "user", "x" * (50_000 if t == 3 else 1)) for c in (1, 2) for t in range(300)]
    assert found_tree(spark, rows, set(), 4) == plain_tree(rows, set())
    assert found_tree(spark, [], set(), 4) == set()
    assert found_tree(spark, [], {7}, 4) == plain_tree([], {7})
