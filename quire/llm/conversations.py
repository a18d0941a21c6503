"""Rendering logged conversations once, with Spark functions only.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  A running hash over the turns
identifies every beginning; conversations equal to the beginning of a longer one
are dropped by an anti-join, and one of several equal conversations stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turn numbers are cut into parts of so many, which bounds every window and every rendered text.
PART_TURNS = 256
ROLE_MARK, TURN_END = "<|{}|>\n", "<|end|>\n"


def _parts(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The different turns (``lines``, in order) of every part of every conversation.

    The id is wrapped in ``key``, a struct: two structs with null inside are equal,
    so joins on it need no null-safe comparison and keep the partitioning.
    """
    number = F.coalesce(F.col(f"`{turn}`").cast("bigint"), F.lit(-1))
    # Never null by its type: a null filter before one use of the parts would keep Spark from reusing their shuffle.
    part = F.coalesce(F.floor(number / PART_TURNS).cast("bigint"), F.lit(-1))
    rows = df.select(F.struct(F.col(f"`{conv}`").alias("id")).alias("key"), part.alias("part"),
                     F.struct(number.alias("turn"), F.coalesce(F.col(f"`{role}`").cast("string"), F.lit("unknown")).alias("role"),
                              F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text")).alias("line"))
    return rows.groupBy("key", "part").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def _maximal(parts: DataFrame) -> DataFrame:
    """``key`` and ``part`` of the conversations that begin no longer one; of equal ones the smallest id.

    The turns stay where ``_parts`` put them; only hashes of beginnings are shuffled.
    """
    line = [F.col(f"line.{c}") for c in ("turn", "role", "text")]
    hashes = parts.select("key", "part", F.explode("lines").alias("line")).select("key", "part", "line.turn", F.xxhash64(*line).alias("a"), F.xxhash64(*line[::-1]).alias("b"))
    # Beginnings end after a whole turn number, whose rows hash together in any order.
    steps = hashes.groupBy("key", "part", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    inside = Window.partitionBy("key", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("key", "part").orderBy(F.col("turn").desc())
    running = steps.select("key", "part", F.bit_xor("a").over(inside).alias("a"), F.bit_xor("b").over(inside).alias("b"), (F.row_number().over(back) == 1).alias("last_turn"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("key").orderBy(F.col("part").desc())
    earlier = running.where("last_turn").select("key", "part", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in ("a", "b")],
                                                (F.row_number().over(after) == 1).alias("last_part"))
    begun = running.join(earlier, ["key", "part"]).select("key", F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b"),
                                                          (F.col("last_part") & F.col("last_turn")).alias("whole"))
    whole = begun.where("whole").groupBy("a", "b").agg(F.min("key").alias("key"))
    longer = begun.where("not whole").select("a", "b").distinct()
    return earlier.select("key", "part").join(whole.join(longer, ["a", "b"], "left_anti").select("key"), "key")


def maximal_conversations(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Ids (``conv``) of the conversations that begin no longer one; of equal ones the smallest id.

    Turns are compared by number, role and text.  Repeated rows count once, and
    rows without a conversation id form one conversation.
    """
    return _maximal(_parts(df, conv, turn, role, text)).select("key").distinct().select(F.col("key.id").alias(conv))


def rendered_conversations(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The maximal conversations as text: ``conv``, ``part``, ``n_turns``, ``rendered``.

    A conversation longer than ``PART_TURNS`` turn numbers comes in several parts,
    to be joined in order.  A null role is written as ``unknown``.
    """
    parts = _parts(df, conv, turn, role, text)
    start, end = ROLE_MARK.split("{}")
    shown = F.transform("lines", lambda x: F.concat(F.lit(start), x["role"], F.lit(end), x["text"], F.lit(TURN_END)))
    return (parts.join(_maximal(parts), ["key", "part"], "left_semi")
            .select(F.col("key.id").alias(conv), "part", F.size("lines").cast("bigint").alias("n_turns"), F.array_join(shown, "").alias("rendered")))
