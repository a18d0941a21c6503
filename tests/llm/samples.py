"""Small made-up tables with the oddities that corpora have."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, _row string, key string, n string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyzéß") for _ in range(rng.randint(2, 8))) for _ in range(words))


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """Documents with extra columns whose names operators may use inside."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in zip(ids, texts)], SCHEMA)
