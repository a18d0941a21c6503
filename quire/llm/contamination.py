"""Finding benchmark phrases in documents with an FM-index for every shard of documents.

Each task indexes its documents as shards of a megabyte.  A shard's words
become codes of the benchmark's vocabulary; only runs of known words that are
long enough for a phrase are indexed, since no other words can match.  All
phrases are then searched backwards together over a wavelet matrix of the
Burrows-Wheeler transform, their occurrences are located from sampled suffix
positions, and overlapping occurrences are merged into spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tasks import map_batches
from quire.llm.words import words_of

PHRASE_WORDS = 13
SHARD_BYTES = 1 << 20
# Characters of benchmark text whose phrases one pass over the documents searches.
BLOCK_CHARS = 32_000_000
SAMPLE_EVERY = 8


class FMIndex:
    """Full-text index of a sequence of codes of 1 and more; 0 separates runs and never matches."""

    def __init__(self, codes: np.ndarray, largest: int):
        text = np.concatenate((codes.astype(np.int64) + 1, [0]))
        order = self._suffix_order(text)
        self.size = len(text)
        self.bwt = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 2))))
        self.sampled = order % SAMPLE_EVERY == 0
        self.positions = np.where(self.sampled, order, 0)
        self.levels = []
        current = self.bwt
        for bit in reversed(range(int(largest + 1).bit_length())):
            ones = current >> bit & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones)))))
            current = np.concatenate((current[ones == 0], current[ones == 1]))

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling."""
        rank, step, n = text, 1, len(text)
        while True:
            key = rank * (n + int(rank.max()) + 2)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            ranked = key[order]
            new = np.empty(n, np.int64)
            new[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
            rank, step = new, step * 2
            if int(rank[order[-1]]) == n - 1 or step >= n:
                return order

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        start = np.zeros(len(at), np.int64)
        for bit, ones in self.levels:
            high = (symbols >> bit & 1).astype(bool)
            zeros = self.size - ones[-1]
            at = np.where(high, zeros + ones[at], at - ones[at])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of every phrase (a row of codes): the suffix interval that begins with it."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for k in reversed(range(phrases.shape[1])):
            some = np.flatnonzero((k < lengths) & (low < high))
            symbols = phrases[some, k].astype(np.int64) + 1
            low[some] = self.before[symbols] + self._rank(symbols, low[some])
            high[some] = self.before[symbols] + self._rank(symbols, high[some])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the next sampled one."""
        out = np.zeros(len(rows), np.int64)
        open_rows, steps = np.arange(len(rows)), 0
        rows = rows.copy()
        while len(open_rows):
            done = self.sampled[rows]
            out[open_rows[done]] = self.positions[rows[done]] + steps
            open_rows, rows, steps = open_rows[~done], rows[~done], steps + 1
            symbols = self.bwt[rows]
            rows = self.before[symbols] + self._rank(symbols, rows)
        return out


class PhraseSet(NamedTuple):
    """Distinct phrases of benchmark items, as rows of vocabulary codes from 1."""

    vocabulary: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    item_rows: np.ndarray
    items: list[str]


def phrase_set(items: list[tuple[str, str]], size: int = PHRASE_WORDS) -> PhraseSet:
    """Every run of ``size`` words of each (id, text); a shorter text with any word is one phrase."""
    found, bounds = [], [np.zeros(1, np.int64)]
    for part in words_of(pa.array([text for _, text in items], pa.string())):
        found.append(part.hashes)
        bounds.append(part.bounds[1:] + bounds[-1][-1])
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    at = np.concatenate(bounds)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    counts = np.diff(at)
    out = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    item = np.repeat(np.arange(len(items)), out)
    start = at[item] + np.arange(len(item)) - np.concatenate(([0], np.cumsum(out)))[item]
    padded = np.concatenate((codes + 1, np.zeros(size, np.int64)))
    rows = np.stack([np.where(start + k < at[item + 1], padded[start + k], 0) for k in range(size)], axis=1)
    phrases, which = np.unique(rows.astype(np.int32), axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    return PhraseSet(vocabulary, phrases, (phrases > 0).sum(axis=1),
                     np.searchsorted(which.ravel()[order], np.arange(len(phrases) + 1)), item[order], [str(i) for i, _ in items])


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every integer of the ranges [low, high), and the range it is from."""
    n = high - low
    owner = np.repeat(np.arange(len(n)), n)
    return low[owner] + np.arange(len(owner)) - np.concatenate(([0], np.cumsum(n)))[owner], owner


def find_phrases(hashes: np.ndarray, bounds: np.ndarray, wanted: PhraseSet) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences in one shard: the first word of each, and the phrase."""
    none = np.zeros(0, np.int64)
    if len(wanted.phrases) == 0 or len(hashes) == 0:
        return none, none
    at = np.minimum(np.searchsorted(wanted.vocabulary, hashes), len(wanted.vocabulary) - 1)
    codes = np.where(wanted.vocabulary[at] == hashes, at + 1, 0)
    known = np.flatnonzero(codes)
    if len(known) == 0:
        return none, none
    # Runs of neighbouring known words within one document.
    row = np.searchsorted(bounds, known, "right")
    run = np.concatenate(([0], np.cumsum((np.diff(known) != 1) | (np.diff(row) != 0))))
    kept = np.bincount(run)[run] >= wanted.lengths.min()
    known, run = known[kept], run[kept]
    if len(known) == 0:
        return none, none
    place = np.arange(len(known)) + np.concatenate(([0], np.cumsum(np.diff(run) != 0)))
    text = np.zeros(int(place[-1]) + 1, np.int64)
    text[place] = codes[known]
    word = np.zeros(len(text), np.int64)
    word[place] = known
    index = FMIndex(text, len(wanted.vocabulary))
    rows, phrase = _expand(*index.search(wanted.phrases, wanted.lengths))
    return word[index.locate(rows)], phrase


def _lists(owner: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))


def _mark(column: pa.Array, spans: pa.Array, items: pa.Array, wanted: PhraseSet) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, merged spans and item ids of each text, with those found by earlier passes."""
    n_words = np.zeros(len(column), np.int64)
    at, start, end, item_at, item = [], [], [], [], []
    for part in words_of(column, SHARD_BYTES):
        n_words[part.first:part.last] = np.diff(part.bounds)
        word, phrase = find_phrases(part.hashes, part.bounds, wanted)
        row = np.searchsorted(part.bounds, word, "right") - 1
        at.append(row + part.first)
        start.append(word - part.bounds[row])
        end.append(start[-1] + wanted.lengths[phrase])
        refs, owner = _expand(wanted.item_bounds[phrase], wanted.item_bounds[phrase + 1])
        pair = np.unique(np.stack((row[owner] + part.first, wanted.item_rows[refs])), axis=1)
        item_at.append(pair[0])
        item.append(pair[1])
    old = spans.flatten()
    if len(old):
        at.append(np.repeat(np.arange(len(column)), spans.value_lengths().to_numpy()))
        start.append(old.field("start").to_numpy())
        end.append(old.field("end").to_numpy())
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    at, start, end = join(at), join(start), join(end)
    order = np.lexsort((start, at))
    at, start, end = at[order], start[order], end[order]
    # A span begins where its start lies beyond every earlier end in its text.
    far = int(n_words.max(initial=0)) + 1
    reach = np.maximum.accumulate(at * far + end) if len(at) else at
    first = np.concatenate(([True], at[1:] * far + start[1:] > reach[:-1])) if len(at) else np.zeros(0, bool)
    heads = np.flatnonzero(first)
    stops = np.concatenate((heads[1:], [len(at)])).astype(np.int64) - 1 if len(heads) else heads
    merged = pa.StructArray.from_arrays([pa.array(start[heads].astype(np.int32)), pa.array((reach[stops] - at[heads] * far).astype(np.int32))],
                                        names=["start", "end"])
    new = pa.ListArray.from_arrays(_lists(at[heads], len(column)), merged)
    item_at, item = join(item_at), join(item)
    ids = pa.ListArray.from_arrays(_lists(item_at, len(column)), pa.array([wanted.items[i] for i in item], pa.string()))
    if len(items.flatten()):
        ids = pa.array([a + b for a, b in zip(items.to_pylist(), ids.to_pylist())], pa.list_(pa.string()))
    return pa.array(n_words), new, ids


def with_benchmark_hits(df: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "item_id",
                        item_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``df`` with ``n_words``, ``spans`` (ranges of words inside benchmark phrases) and ``items`` (their ids).

    The benchmark's phrases go to the tasks in blocks of at most ``block_chars``
    characters, or one longer item; each further block is another pass over the
    documents.  Null texts have no words, a null item id counts as empty text, and
    columns of the three names are replaced.
    """
    added = ("n_words", "spans", "items")
    items = benchmark.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"),
                             F.col(f"`{item_text_col}`").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    keep = [f for f in df.schema.fields if f.name not in added]
    names = [f.name for f in keep]
    types = "n_words bigint, spans array<struct<start: int, end: int>>, items array<string>"
    shown = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in keep)
    out = df.select(*[F.col(f"`{c}`") for c in names], F.lit(0).cast("bigint").alias("n_words"),
                    F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
                    F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        wanted = phrase_set([(r.id, r.text) for r in part.collect()])

        def run(batches: Iterator[pa.RecordBatch], wanted: PhraseSet = wanted) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = _mark(batch.column(text_col), batch.column("spans"), batch.column("items"), wanted)
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + list(made), names=names + list(added))

        out = map_batches(out, run, shown + types)
    return out


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A text is contaminated if at least one word in twenty lies inside benchmark phrases."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def hit_words(spans: str = "spans") -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])
