"""The tree of conversation beginnings, found by hashing blocks of turns.

Every distinct beginning of a conversation is a node; conversations that begin
alike share nodes.  Turns are hashed in blocks of fixed length and conversations
grouped by the blocks that they have gone through.  Only inside a block where the
conversations of a group part are single turns hashed for each of them; elsewhere
the smallest conversation of a group walks the block for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rows import with_places
from quire.llm.tasks import map_batches
from quire.session import stage_table

BLOCK_TURNS = 4
# Running totals over a conversation's blocks are taken in runs of so many blocks.
RUN_BLOCKS = 4096
_NODE = ["depth", "a", "b"]


class ConversationTree(NamedTuple):
    """``nodes`` has a row for each node, ``ends`` the node at which each conversation ends.

    A node is named by ``depth`` and the hashes ``a`` and ``b`` of its turns.
    """

    nodes: DataFrame
    ends: DataFrame


def _with_totals_before(blocks: DataFrame) -> DataFrame:
    """Blocks (conv, block, a, b, size, turns) with the totals of the blocks before them in their conversation."""
    def before(c: str, window) -> Column:
        return F.coalesce((F.sum if c in ("size", "turns") else F.bit_xor)(c).over(window), F.lit(0))

    names = ["a", "b", "size", "turns"]
    cut = blocks.withColumn("run", F.floor(F.col("block") / RUN_BLOCKS))
    runs = cut.groupBy("conv", "run").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("size"), F.sum("turns").alias("turns"))
    back = lambda key, order: Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv", "run", *[before(c, back(["conv"], "run")).alias(f"run_{c}") for c in names])
    inside = cut.withColumns({f"before_{c}": before(c, back(["conv", "run"], "block")) for c in names})
    add = lambda c: F.col(f"before_{c}") + F.col(f"run_{c}") if c in ("size", "turns") else F.col(f"before_{c}").bitwiseXOR(F.col(f"run_{c}"))
    return inside.join(runs, ["conv", "run"]).select("conv", "block", *names, *[add(c).alias(f"before_{c}") for c in names])


def conversation_tree(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                      conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> ConversationTree:
    """The tree of all beginnings, with the text that sharing them saves.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows
    are turns of their own.  A null role or text equals an empty one.  Rows without
    a conversation id belong to no conversation.  ``conversations`` may list ids
    (column ``conv``) that have no turns and end at the root; without any
    conversation there is no node.

    Nodes have ``conv`` (the smallest conversation that starts so), the same for
    their parent as ``parent``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children at or below it) and ``saved`` (bytes of the texts at or below
    it that would not have to be stored again).
    """
    said = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(f"`{conv}`").isNotNull()).select(F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").alias("turn"), said[0].alias("role"), said[1].alias("text"))
    placed = with_places(rows, "conv", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "depth")
    hashes = [F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role", "depth").alias("b")]
    steps = stage_table(placed.select("conv", "depth", F.floor((F.col("depth") - 1) / block_turns).alias("block"), *hashes, F.octet_length("text").cast("bigint").alias("size")), "turns")

    blocks = steps.groupBy("conv", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("turns"))
    blocks = stage_table(_with_totals_before(blocks), "blocks")
    # Of a group that goes through a block together, only the smallest conversation walks it.
    group = ["block", "before_a", "before_b"]
    together = blocks.groupBy(*group).agg(F.min("conv").alias("low"), (F.min(F.struct("a", "b")) == F.max(F.struct("a", "b"))).alias("same"))
    members = stage_table(blocks.join(together, group).withColumn("walker", F.when(F.col("same"), F.col("low")).otherwise(F.col("conv"))).drop("low", "same"), "members")
    walks = members.groupBy(F.col("walker").alias("conv"), "block").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(f"before_{c}").alias(f"before_{c}") for c in ("a", "b", "size")])
    inside = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    walked = steps.join(walks, ["conv", "block"])
    through = {"through_a": F.bit_xor("a").over(inside).bitwiseXOR(F.col("before_a")), "through_b": F.bit_xor("b").over(inside).bitwiseXOR(F.col("before_b")),
               "start": F.sum("size").over(inside) + F.col("before_size") - F.col("size")}
    walked = walked.withColumns(through).select("conv", "block", "depth", F.col("through_a").alias("a"), F.col("through_b").alias("b"), "n", "size", "start",
                                                F.col("through_a").bitwiseXOR(F.col("a")).alias("parent_a"), F.col("through_b").bitwiseXOR(F.col("b")).alias("parent_b"))
    walked = stage_table(walked, "walked")

    every = steps.select("conv") if conversations is None else steps.select("conv").unionByName(conversations.select(F.col(f"`{conv}`").alias("conv")).where("conv is not null"))
    every = stage_table(every.distinct(), "conversations")
    zero = F.lit(0).cast("bigint")
    root = every.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv", "n_convs", zero.alias("start"), F.lit(None).cast("bigint").alias("parent_a"), F.lit(None).cast("bigint").alias("parent_b"))
    nodes = walked.groupBy(*_NODE).agg(F.min("conv").alias("conv"), F.sum("n").alias("n_convs"), *[F.first(c).alias(c) for c in ("start", "parent_a", "parent_b")])
    nodes = stage_table(nodes.unionByName(root), "nodes")

    # A conversation stores its turns from the first node on of which it is the smallest; what is before is saved.
    whole = members.groupBy("conv").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("total"), F.sum("turns").alias("depth"))
    ends = every.join(whole, "conv", "left").select("conv", *[F.coalesce(c, zero).alias(c) for c in (*_NODE, "total")])
    below = nodes.where("parent_a is not null").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    leaves = nodes.join(below, _NODE, "left_anti").select("conv", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("conv").agg(F.min("start").alias("shared"))
    worth = ends.join(owned, "conv", "left").join(leaves, "conv", "left").select("conv", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", zero).alias("leaf"))
    worth = stage_table(worth, "shared")
    sums = members.join(worth, "conv").groupBy(F.col("walker").alias("conv"), "block").agg(
        F.sum("leaf").alias("leaves"), F.sum("shared").alias("all"), F.sum(F.when(F.col("conv") == F.col("walker"), F.col("shared"))).alias("own"))
    saved = F.col("all") - F.col("own") - (F.col("n") - 1) * F.col("start") + F.greatest(F.lit(0), F.col("own") - F.col("start"))
    subtree = walked.join(sums, ["conv", "block"]).groupBy(*_NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum(saved).alias("saved"))
    subtree = subtree.unionByName(worth.agg(F.sum("leaf").alias("n_leaves"), F.sum("shared").alias("saved")).select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), "n_leaves", "saved"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv").alias("parent"))
    full = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").join(below, _NODE, "left").join(subtree, _NODE)
    return ConversationTree(full.select(*_NODE, "conv", "parent", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved"), ends.select("conv", *_NODE))


def ends_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 (``digest``) of their ids, ascending and joined by commas.

    The ids of a node are hashed as they stream by, so no list of them is built.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if key != node:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            if done:
                yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, digest.hexdigest())])

    ordered = ends.select(*_NODE, "conv").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv")
    return map_batches(ordered, run, "depth bigint, a bigint, b bigint, digest string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=[*_NODE, "digest"])
