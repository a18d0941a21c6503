"""Removing word sequences that occur earlier in the corpus, with suffix automata.

A window is a run of ``WINDOW`` words.  Every window has an anchor, its run of
``ANCHOR`` words with the smallest hash, so equal windows have equal anchors at
equal places.  The windows that share an anchor form a passage.  Passages whose
anchor occurs once cannot match anything and are dropped; of the others, each
different one joins the reference shard of its anchor.

The passages of a shard stream through its suffix automaton in the order of the
corpus.  Every state keeps the earliest end of its word sequences, so the state of
the last ``WINDOW`` words tells where they occurred first.  A window that occurs
earlier than where it stands is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rows import with_row_ids
from quire.llm.tasks import map_batches
from quire.llm.words import SLICE_BYTES, _power_tables, mix, slices, text_bytes, word_edges, words_of
from quire.session import stage_table

WINDOW, ANCHOR = 20, 5
# A window starts at most so many words before its anchor.
REACH = WINDOW - ANCHOR
# Words end at ASCII white space only; the byte 0 takes the free place of the space.
PLAIN_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else b or 32 for b in range(256)], np.uint8)
_PLACE = np.uint64(31)
# Different passages that share an automaton; anchors with more are compared window by window.
SHARD_PASSAGES = 1 << 13


def passages_of(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Passages of a slice of texts: row, first word, windows, words before the anchor, anchor's hash and passage's hash."""
    n = len(hashes)
    if n < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    up, down = _power_tables(n + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:n], dtype=np.uint64)))
    # The smallest hash of each run of REACH + 1 anchors, with its distance in the lowest five bits.
    best, span = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[:n - ANCHOR + 1]) & ~_PLACE, 1
    anchors = best
    while span <= REACH:
        step = min(span, REACH + 1 - span)
        best = np.minimum(best[:-step], best[step:] + np.uint64(step))
        span += step
    row = np.searchsorted(bounds, np.arange(len(best)), "right") - 1
    start = np.flatnonzero(np.arange(len(best)) + WINDOW <= bounds[row + 1])
    row, anchor = row[start], start + (best[start] & _PLACE).astype(np.int64)
    head = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))[:len(start)])
    windows = np.diff(np.concatenate((head, [len(start)])))
    low, row, before = start[head], row[head], anchor[head] - start[head]
    whole = mix((total[low + windows + WINDOW - 1] - total[low]) * down[low] + (windows << 5 | before).astype(np.uint64))
    return row, low - bounds[row], windows, before, anchors[anchor[head]], whole


def _passage_rows(texts: DataFrame) -> DataFrame:
    """key, whole, _row and place of every passage; ``place`` packs its first word, windows and words before the anchor.

    ``spread`` is 0 for the first passage of a key in a batch; all others of the
    batch are known to repeat (``again``) and get other numbers, so no key gathers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for words in words_of(batch.column(1), word_bytes=PLAIN_BYTES):
                row, at, windows, before, key, whole = passages_of(words.hashes, words.bounds)
                parts.append((key, whole, ids[row + words.first], at << 10 | windows << 5 | before))
            if not parts:
                continue
            key, whole, row, place = (np.concatenate(x) for x in zip(*parts))
            _, first, where, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            spread = 1 + np.arange(len(key), dtype=np.int32) % 255
            spread[first] = 0
            columns = [key.view(np.int64), whole.view(np.int64), row, place, spread, count[where] > 1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "whole", "_row", "place", "spread", "again"])

    return map_batches(texts, run, "key bigint, whole bigint, _row bigint, place bigint, spread int, again boolean")


def _with_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Passages (key, whole, _row, place) with their words as 32-bit hashes, four bytes each."""
    by_row = passages.groupBy("_row").agg(F.collect_list(F.struct("key", "whole", "place")).alias("passages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            for words in words_of(batch.column(2), word_bytes=PLAIN_BYTES):
                own = lists.slice(words.first, words.last - words.first)
                found, n = own.flatten(), own.value_lengths().to_numpy()
                place = found.field("place").to_numpy()
                size = (place >> 5 & 31) + WINDOW - 1
                start = np.repeat(words.bounds[:-1], n) + (place >> 10)
                ends = np.concatenate(([0], np.cumsum(size)))
                codes = (words.hashes >> np.uint64(32)).astype(np.uint32)[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
                joined = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((4 * ends).astype(np.int32).tobytes()), pa.py_buffer(codes.tobytes())])
                row = batch.column(0).slice(words.first, len(own)).take(pa.array(np.repeat(np.arange(len(own)), n)))
                yield pa.RecordBatch.from_arrays([found.field("key"), found.field("whole"), row, found.field("place"), joined], names=["key", "whole", "_row", "place", "words"])

    return map_batches(texts.join(by_row, "_row").select("_row", "passages", "text"), run, "key bigint, whole bigint, _row bigint, place bigint, words binary")


def first_ends(passages: list[list[int]], window: int = WINDOW) -> list[int]:
    """For every word of every passage, the number of the word at which the ``window`` words up to it ended first; -1 before.

    Words are numbered through all passages, which extend one suffix automaton in turn.
    """
    arcs: list[dict[int, int]] = [{}]
    length, link, earliest = [0], [-1], [-1]

    def split(state: int, word: int, to: int) -> int:
        """A state for the sequences of ``to`` that are one word longer than those of ``state``."""
        new = len(arcs)
        arcs.append(arcs[to].copy())
        length.append(length[state] + 1)
        link.append(link[to])
        earliest.append(earliest[to])
        link[to] = new
        while state >= 0 and arcs[state].get(word) == to:
            arcs[state][word] = new
            state = link[state]
        return new

    found, at = [], 0
    for words in passages:
        last = 0
        for word in words:
            to = arcs[last].get(word)
            if to is not None:
                last = to if length[to] == length[last] + 1 else split(last, word, to)
            else:
                state, last = last, len(arcs)
                arcs.append({})
                length.append(length[state] + 1)
                earliest.append(at)
                link.append(0)
                while state >= 0 and word not in arcs[state]:
                    arcs[state][word] = last
                    state = link[state]
                if state >= 0:
                    to = arcs[state][word]
                    link[last] = to if length[to] == length[state] + 1 else split(state, word, to)
            state = last
            while length[link[state]] >= window:
                state = link[state]
            found.append(earliest[state] if length[state] >= window else -1)
            at += 1
    return found


_SOURCES = "key bigint, whole bigint, skip int, windows int, from_row bigint, from_word bigint"


def _shard_sources(passages: DataFrame) -> DataFrame:
    """Where the windows of each passage occur first: runs of ``windows`` after ``skip`` that have one source."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        row, place = table.column("_row").to_numpy(), table.column("place").to_numpy()
        order = np.lexsort((place, row))
        row, place = row[order], place[order]
        words = [np.frombuffer(x, np.uint32).tolist() for x in table.column("words").take(pa.array(order)).to_pylist()]
        ends = np.array(first_ends(words))
        size = np.array([len(x) for x in words])
        start = np.cumsum(size) - size
        owner = np.repeat(np.arange(len(size)), size)
        window = np.flatnonzero(ends >= 0)
        source, own = owner[ends[window]], owner[window]
        word = (place[source] >> 10) + ends[window] - start[source] - WINDOW + 1
        skip = window - start[own] - WINDOW + 1
        head = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (source[1:] != source[:-1]) | (word[1:] != word[:-1] + 1)))[:len(own)])
        names = table.select(["key", "whole"]).take(pa.array(order[own[head]]))
        runs = np.diff(np.concatenate((head, [len(own)])))
        return pa.RecordBatch.from_arrays([names.column(0).combine_chunks(), names.column(1).combine_chunks(), pa.array(skip[head].astype(np.int32)), pa.array(runs.astype(np.int32)),
                                           pa.array(row[source[head]]), pa.array(word[head])], names=["key", "whole", "skip", "windows", "from_row", "from_word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n < SHARD_PASSAGES:
                continue
            table = pa.Table.from_batches(waiting)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut:
                yield solve(table.slice(0, cut))
                waiting, n = table.slice(cut).to_batches(), len(table) - cut
        if n:
            yield solve(pa.Table.from_batches(waiting))

    return map_batches(passages.select("key", "whole", "_row", "place", "words").repartition("key").sortWithinPartitions("key"), run, _SOURCES)


def _window_sources(passages: DataFrame) -> DataFrame:
    """The same for anchors that too many different passages share: every window is looked up by its own words."""
    at = F.expr("explode(sequence(0, cast(shiftright(place, 5) & 31 as int) - 1)) as skip")
    windows = passages.select("key", "whole", "_row", "place", "words", at)
    words = F.substring("words", 4 * F.col("skip") + 1, F.lit(4 * WINDOW))
    windows = windows.select("key", "whole", "skip", F.struct("_row", (F.expr("shiftright(place, 10)") + F.col("skip")).alias("word")).alias("source"), F.xxhash64("key", words).alias("window"))
    first = windows.groupBy("window").agg(F.min("source").alias("first"))
    return windows.join(first, "window").select("key", "whole", "skip", F.lit(1).alias("windows"), F.col("first._row").alias("from_row"), F.col("first.word").alias("from_word"))


def copied_ranges(texts: DataFrame) -> DataFrame:
    """_row, start and end of word ranges covered by windows that also start earlier; ranges may overlap."""
    rows = _passage_rows(texts)
    counted = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key", "spread")))
    repeated = stage_table(counted.where("again or (spread = 0 and n > 1)").select("key", "whole", "_row", "place"), "passages")
    different = repeated.groupBy("key", "whole").agg(F.min(F.struct("_row", "place")).alias("first")).select("key", "whole", "first.*")
    different = stage_table(_with_words(different, texts), "references")
    crowded = stage_table(different.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SHARD_PASSAGES).select("key"), "crowded")
    sources = _shard_sources(different.join(crowded, "key", "left_anti"))
    if not crowded.isEmpty():
        sources = sources.unionByName(_window_sources(different.join(crowded, "key")))
    word = F.expr("shiftright(place, 10)") + F.col("skip")
    later = repeated.join(sources, ["key", "whole"]).where((F.col("from_row") < F.col("_row")) | (F.col("from_row") == F.col("_row")) & (F.col("from_word") < word))
    return later.select("_row", word.alias("start"), (word + F.col("windows") + WINDOW - 1).alias("end"))


def _kept_words(data: np.ndarray, offsets: np.ndarray, ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and removed words of each row of a slice, and the bytes of its kept words, one space between two, with their offsets."""
    begin, stop = word_edges(PLAIN_BYTES[data], offsets) if len(data) else (np.zeros(0, np.int64),) * 2
    bounds = np.searchsorted(begin, offsets)
    found, n = ranges.flatten(), ranges.value_lengths().fill_null(0).to_numpy()
    change = np.zeros(len(begin) + 1, np.int64)
    if len(found):
        own = np.repeat(bounds[:-1], n)
        np.add.at(change, own + found.field("start").to_numpy(), 1)
        np.add.at(change, own + found.field("end").to_numpy(), -1)
    keep = np.cumsum(change)[:-1] == 0
    kept = np.concatenate(([0], np.cumsum(keep)))[bounds]
    begin, size = begin[keep], (stop - begin)[keep] + 1
    ends = np.concatenate(([0], np.cumsum(size)))
    source = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
    out = np.append(data, np.uint8(32))[source]
    out[ends[1:] - 1] = 32
    some = np.diff(kept) > 0
    last = ends[kept[1:][some]] - 1  # no space after a row's last word
    at = ends[kept] - np.concatenate(([0], np.cumsum(some)))
    return np.diff(bounds), np.diff(bounds) - np.diff(kept), np.delete(out, last), at


def without_copied_words(df: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by one space) of every row.

    A word is a run without ASCII white space; a null text has none.  Of equal word
    sequences the first stays, by id and then place; rows with a null id come first,
    and rows that share an id follow the order of their content.  Sequences are
    compared by 64-bit hashes of their anchor and 32-bit hashes of every word.
    """
    rows = with_row_ids(df.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")), "id")
    ranges = copied_ranges(rows.select("_row", "text")).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets, SLICE_BYTES):
                own = offsets[first:last + 1]
                words, removed, kept, at = _kept_words(data[own[0]:own[-1]], own - own[0], batch.column(2).slice(first, last - first))
                text = pa.Array.from_buffers(pa.string(), last - first, [None, pa.py_buffer(at.astype(np.int32).tobytes()), pa.py_buffer(kept.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(words), pa.array(removed), text], names=[id_col, "n_words", "n_removed", "kept"])

    joined = rows.join(ranges, "_row", "left").select("id", "text", "ranges")
    return map_batches(joined, run, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string")
