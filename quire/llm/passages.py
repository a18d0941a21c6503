"""Removing passages that occur earlier in the corpus, by column-wise suffix sorting.

A repeated passage is a string of ``length`` bytes (a window) that also starts
earlier.  Every window contains an anchor, its 24-byte substring of smallest
hash, so equal windows have equal anchors at equal places.  Only anchors that
occur twice can lie in repeated windows, and equal surroundings of an anchor are
compared once.  What differs is sorted as a collection of strings aligned at the
anchor: one symbol of every string is inserted in each round, from the last
column to the first, updating the order of the suffixes and their common
prefixes.  Neighbours with a common prefix of a whole window are equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rows import with_row_ids
from quire.llm.tasks import map_batches
from quire.llm.words import _BYTE_VALUES, _power_tables, mix, slices, text_bytes
from quire.session import stage_table

LENGTH = 100
ANCHOR = 24
# A window starts at most so many bytes before its anchor.
REACH = LENGTH - ANCHOR
# Strings with one anchor that are sorted together; larger groups are split by what surrounds the anchor.
GROUP = 4096
CHUNK = 1 << 15
_NO_BYTE = 0xFF  # in no UTF-8 text
_OFFSET = np.uint64(127)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of a slice of texts: row, place in the text, most and fewest bytes to a window's start, anchor hash, surroundings' hash."""
    n, size = len(data), np.diff(offsets)
    if n < LENGTH or size.max(initial=0) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_BYTE_VALUES[data] + np.uint64(1)) * up[:n], out=total[1:])
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[:n - ANCHOR + 1])
    # The smallest hash of each run of REACH + 1, with its distance in the lowest seven bits.
    best, span = hashes & ~_OFFSET, 1
    while span * 2 <= REACH + 1:
        best = np.minimum(best[:-span], best[span:] + np.uint64(span))
        span *= 2
    rest = REACH + 1 - span
    if rest:
        best = np.minimum(best[:-rest], best[rest:] + np.uint64(rest))
    row = np.repeat(np.arange(len(size)), size)[:len(best)]
    start = np.flatnonzero(np.arange(len(best)) + LENGTH <= offsets[row + 1])
    anchor, row = start + (best[start] & _OFFSET).astype(np.int64), row[start]
    heads = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
    tails = np.concatenate((heads[1:], [len(start)])) - 1
    low, high, at, row = start[heads], start[tails], anchor[heads], row[heads]
    around = mix((total[high + LENGTH] - total[low]) * down[low] + ((at - low) << 8 | at - high).astype(np.uint64))
    return row, at - offsets[row], at - low, at - high, hashes[at], around


def _anchor_rows(rows: DataFrame) -> DataFrame:
    """key, _row, place and around of every anchor.

    ``place`` packs the anchor's position, its distances to the first and last
    window start, a spreading number and whether the task has seen the key twice.
    Of a key that a task sees often, only the first row is counted with other
    tasks' rows; all others get a spreading number, so no key gathers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            parts = []
            for first, last in slices(offsets):
                row, *rest = _anchors(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                parts.append((ids[row + first], *rest))
            if not parts:
                continue
            row, at, left, right, key, around = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([True], np.diff(key[order]) != 0))[:len(key)]
            again = np.zeros(len(key), np.int64)
            spread = np.zeros(len(key), np.int64)
            spread[order] = np.where(new, 0, 1 + np.arange(len(key)) % 255)
            again[order] = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] > 1 if len(key) else 0
            place = at << 23 | left << 16 | right << 9 | spread << 1 | again
            for low in range(0, len(key), 1 << 18):
                cut = slice(low, low + (1 << 18))
                yield pa.RecordBatch.from_arrays([pa.array(key[cut].view(np.int64)), pa.array(row[cut]), pa.array(place[cut]), pa.array(around[cut].view(np.int64))],
                                                 names=["key", "_row", "place", "around"])

    return map_batches(rows, run, "key bigint, _row bigint, place bigint, around bigint")


_AT, _LEFT, _RIGHT = "shiftright(place, 23)", "(shiftright(place, 16) & 127)", "(shiftright(place, 9) & 127)"


def _strings(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """The bytes around the wanted anchors: key, _row, at, left, right, bytes."""
    by_row = wanted.groupBy("_row").agg(F.collect_list(F.struct("key", F.expr(f"{_AT} as at"), F.expr(f"int({_LEFT}) as left"), F.expr(f"int({_RIGHT}) as right"))).alias("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column(1)
            found = anchors.flatten()
            if not len(found):
                continue
            owner = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy())
            data, offsets = text_bytes(batch.column(2))
            at, left, right = (found.field(c).to_numpy().astype(np.int64) for c in ("at", "left", "right"))
            start = offsets[owner] + at - left
            size = LENGTH + left - right
            for low in range(0, len(at), CHUNK):
                cut = slice(low, low + CHUNK)
                ends = np.concatenate(([0], np.cumsum(size[cut])))
                source = np.repeat(start[cut] - ends[:-1], size[cut]) + np.arange(ends[-1])
                joined = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data[source].tobytes())])
                yield pa.RecordBatch.from_arrays([found.field("key")[cut], batch.column(0).take(pa.array(owner[cut])), found.field("at")[cut], found.field("left")[cut],
                                                  found.field("right")[cut], joined], names=["key", "_row", "at", "left", "right", "bytes"])

    joined = rows.join(by_row, "_row").select("_row", "anchors", "text")
    return map_batches(joined, run, "key bigint, _row bigint, at bigint, left int, right int, bytes binary")


def repeated_windows(strings: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For every string and distance from its anchor, whether the window there also occurs in a string of lower rank.

    ``strings`` holds aligned bytes, one string in each row, with ``_NO_BYTE`` where
    a string has none.  Column by column from the last, each string's next symbol is
    put before its suffix: a stable sort by the symbol keeps the suffixes in order,
    and a common prefix grows by one or, between symbols, falls to zero.
    """
    n, width = strings.shape
    out = np.zeros((n, REACH + 1), bool)
    order = np.arange(n)
    prefix = np.zeros(n, np.uint8)  # common prefix of each suffix and the one before it, LENGTH at most
    columns = np.ascontiguousarray(strings.T)
    for column in reversed(range(width)):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != _NO_BYTE)) + 1
        low, high = moved[same - 1] + 1, moved[same] + 1
        # The least prefix between two former places, from minima over powers of two.
        power = np.frexp((high - low).astype(float))[1] - 1
        least, table = np.zeros(len(same), np.uint8), prefix
        for k in range(int(power.max(initial=-1)) + 1):
            if k:
                table = np.minimum(table[:-(1 << k - 1)], table[1 << k - 1:])
            own = np.flatnonzero(power == k)
            least[own] = np.minimum(table[low[own]], table[high[own] - (1 << k)])
        prefix = np.zeros(n, np.uint8)
        prefix[same] = np.minimum(least + 1, LENGTH)
        order = order[moved]
        if column <= REACH and (prefix >= LENGTH).any():
            heads = np.flatnonzero(prefix < LENGTH)
            ranks = rank[order]
            first = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(np.concatenate((heads, [n]))))
            out[order[ranks > first], REACH - column] = True
    return out


def _spans_of(flags: np.ndarray, row: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Byte ranges covered by runs of flagged windows."""
    padded = np.zeros((len(flags), REACH + 3), np.int8)
    padded[:, 1:-1] = flags
    change = np.diff(padded, axis=1)
    owner, near = np.nonzero(change == 1)
    _, far = np.nonzero(change == -1)
    return pa.RecordBatch.from_arrays([pa.array(row[owner]), pa.array(at[owner] - far + 1), pa.array(at[owner] - near + LENGTH)], names=["_row", "start", "end"])


def _sorted_spans(strings: DataFrame) -> DataFrame:
    """Repeated ranges of strings, which meet by key in groups of bounded size."""
    names = ["key", "_row", "at", "left", "right", "bytes"]

    def solve(table: pa.Table) -> pa.RecordBatch:
        row, at, left = (table.column(c).to_numpy() for c in ("_row", "at", "left"))
        _, offsets, data = table.column("bytes").combine_chunks().buffers()
        joined = table.column("bytes").combine_chunks()
        ends = np.frombuffer(offsets, np.int32)[joined.offset:joined.offset + len(joined) + 1].astype(np.int64)
        size = np.diff(ends)
        matrix = np.full((len(row), REACH + LENGTH), _NO_BYTE, np.uint8)
        place = np.repeat(np.arange(len(row)) * (REACH + LENGTH) + REACH - left - (ends[:-1] - ends[0]), size) + np.arange(ends[-1] - ends[0])
        matrix.ravel()[place] = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
        rank = np.empty(len(row), np.int64)
        rank[np.lexsort((at, row))] = np.arange(len(row))
        return _spans_of(repeated_windows(matrix, rank), row, at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n < CHUNK:
                continue
            table = pa.Table.from_batches(waiting)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut:
                yield solve(table.slice(0, cut))
                waiting, n = table.slice(cut).to_batches(), len(table) - cut
        if n:
            yield solve(pa.Table.from_batches(waiting))

    return map_batches(strings.select(*names).repartition("key").sortWithinPartitions("key"), run, "_row bigint, start bigint, end bigint")


def _halves(strings: DataFrame, width: int) -> DataFrame:
    """Each string as two, by the distance of its windows from the anchor, keyed by the bytes that all windows of a half have in common."""
    halves = []
    for half in (0, 1):
        low = F.floor(F.col("right") / (2 * width)) * (2 * width) + half * width
        cut = strings.withColumn("low", low.cast("int")).withColumn("l", F.least("left", F.col("low") + width - 1)).withColumn("r", F.greatest("right", "low")).where("l >= r")
        common = F.substring("bytes", F.col("left") - F.col("low") + 1, F.lit(LENGTH - width + 1))
        halves.append(cut.select(F.xxhash64("key", "low", common).alias("key"), "_row", "at", F.col("l").alias("left"), F.col("r").alias("right"),
                                 F.substring("bytes", F.col("left") - F.col("l") + 1, F.col("l") - F.col("r") + LENGTH).alias("bytes")))
    return halves[0].unionByName(halves[1])


def _compared(strings: DataFrame) -> DataFrame:
    """Repeated ranges among strings that share an anchor.

    Groups beyond ``GROUP`` strings are halved until they are small or their strings
    are equal single windows, of which all but the first repeat.
    """
    spans, width = None, 64
    while True:
        sizes = strings.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        sized = strings.join(sizes.where("n > 1"), "key")
        part = _sorted_spans(sized.where(F.col("n") <= GROUP))
        spans = part if spans is None else spans.unionByName(part)
        large = sized.where(F.col("n") > GROUP).drop("n")
        if large.isEmpty():
            return spans
        if width == 0:
            first = large.groupBy("key").agg(F.min(F.struct("_row", "at")).alias("first"))
            later = large.join(first, "key").where(F.struct("_row", "at") > F.col("first"))
            return spans.unionByName(later.select("_row", F.expr("at - left as start"), F.expr(f"at - right + {LENGTH} as end")))
        strings = stage_table(_halves(large, width), "halves")
        width //= 2


def repeated_ranges(rows: DataFrame) -> DataFrame:
    """_row, start and end of byte ranges covered by windows that start earlier too; ranges may overlap."""
    anchors = _anchor_rows(rows)
    counted = anchors.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key", F.expr("shiftright(place, 1) & 255"))))
    repeated = stage_table(counted.where("n > 1 or place & 1 = 1").drop("n"), "anchors")
    first = stage_table(repeated.groupBy("key", "around").agg(F.min(F.struct("_row", "place")).alias("first")), "surroundings")
    several = first.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    strings = stage_table(_strings(first.join(several, "key").select("key", "first.*"), rows), "strings")
    copies = repeated.join(first, ["key", "around"]).where(F.struct("_row", "place") > F.col("first"))
    copies = copies.select("_row", F.expr(f"{_AT} - {_LEFT} as start"), F.expr(f"{_AT} - {_RIGHT} + {LENGTH} as end"))
    return copies.unionByName(_compared(strings))


def without_repeats(df: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``n_bytes``, ``spans`` (maximal removed byte ranges) and ``kept`` (the remaining bytes).

    Texts are compared as UTF-8 bytes, never across documents; null is empty.  Of
    equal strings the first stays, by id and then position; rows with a null id come
    first, and rows that share an id follow the order of their content.
    """
    rows = with_row_ids(df.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")), "id")
    texts = rows.select("_row", "text")
    ranges = repeated_ranges(texts).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            lists = batch.column(2)
            found = lists.flatten()
            count = lists.value_lengths().fill_null(0).to_numpy()
            owner = np.repeat(np.arange(len(lists)), count)
            # Ranges add to and take from the coverage of every byte; rows are kept apart by one free byte.
            free = offsets + np.arange(len(offsets))
            change = np.zeros(len(data) + len(offsets) + 1, np.int32)
            if len(found):
                np.add.at(change, free[owner] + found.field("start").to_numpy(), 1)
                np.add.at(change, free[owner] + found.field("end").to_numpy(), -1)
            covered = np.cumsum(change) > 0
            edge = np.diff(np.concatenate(([False], covered)).astype(np.int8))
            begin, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            row = np.searchsorted(free, begin, "right") - 1
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(lists) + 1)).astype(np.int32)),
                                             pa.StructArray.from_arrays([pa.array(begin - free[row]), pa.array(stop - free[row])], names=["start", "end"]))
            keep = ~np.delete(covered[:len(data) + len(lists)], free[1:] - 1) if len(lists) else np.zeros(0, bool)
            ends = np.concatenate(([0], np.cumsum(keep)))[offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[keep].tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), spans, kept], names=[id_col, "n_bytes", "spans", "kept"])

    joined = rows.join(ranges, "_row", "left").select("id", "text", "ranges")
    return map_batches(joined, run, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
