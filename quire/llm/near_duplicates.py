"""Groups of near-duplicate documents by ProbMinHash.

A document is its five-word shingles, weighted by their occurrences.  For each
shingle, points of a Poisson process with the shingle's weight as rate arrive and
fall into random registers; a register keeps the shingle of its earliest point.
A document stops as soon as later points cannot change any register.  Two
documents agree in a register with a probability equal to the probability Jaccard
similarity of their weights.  Bands of registers propose pairs, whose similarity
is then computed from the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.rows import with_row_ids
from quire.llm.tasks import map_batches
from quire.llm.words import Words, mix, shingles_of, text_bytes
from quire.session import stage_table

SIMILARITY = 0.8
# 25 bands of 5 registers miss one pair in 20,000 at similarity 0.8.
BANDS, ROWS = 25, 5
# Buckets with more members first meet so many central ones, smaller buckets are compared in full.
SMALL_BUCKET, CENTRES = 32, 4
# Pairs that agree in fewer registers than their similarity lets expect, by so many standard deviations, are compared last.
DEVIATIONS = 4.5
# Members that no earlier link has joined are compared in blocks of about so many bytes.
BLOCK_BYTES = 1 << 20
# Arrivals drawn together, so that short documents need few steps.
_DRAWS = 1 << 14
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def probability_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """The element of the earliest arrival in every register of every row; rows without elements have zeros."""
    earliest = np.full(rows * registers, np.inf)
    winner = np.zeros(rows * registers, np.uint64)
    time = np.zeros(len(row))
    step = 1
    while len(row):
        many = max(1, _DRAWS // len(row))
        draw = mix(element[:, None] + np.arange(step, step + many, dtype=np.uint64) * _GOLDEN)
        step += many
        gaps = -np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight[:, None]
        arrival = time[:, None] + np.cumsum(gaps, axis=1)
        place = (row[:, None] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)).ravel()
        points = arrival.ravel()
        np.minimum.at(earliest, place, points)
        won = np.flatnonzero(points == earliest[place])
        winner[place[won]] = element[won // many]
        # Later points of an element can't win once it is past every register of its row.
        latest = earliest.reshape(rows, registers).max(axis=1)
        going = arrival[:, -1] < latest[row]
        row, element, weight, time = row[going], element[going], weight[going], arrival[going, -1]
    return winner.reshape(rows, registers)


def _counted(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 32-bit hash and occurrences of each different shingle of a slice, sorted."""
    row = np.repeat(np.arange(part.last - part.first), np.diff(part.bounds)).astype(np.uint64)
    keys, counts = np.unique(row << np.uint64(32) | part.hashes >> np.uint64(32), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF), counts


def registers_of(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a slice, the hashes of its ``BANDS`` bands and one byte of each register."""
    n = part.last - part.first
    row, element, counts = _counted(part)
    found = probability_minhash(row, mix(element), counts.astype(float), n, BANDS * ROWS)
    bands = np.zeros((n, BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        bands = mix(bands * _GOLDEN + found.reshape(n, BANDS, ROWS)[:, :, k])
    return bands.view(np.int64), found.astype(np.uint8)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two sorted lists of shingles with repetitions."""
    (ea, na), (eb, nb) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, ia, ib = np.intersect1d(ea, eb, assume_unique=True, return_indices=True)
    if not len(ia):
        return 0.0
    x, y = na[ia].astype(float), nb[ib].astype(float)
    total = 0.0
    for (p, q), n in zip(*np.unique(np.stack((x, y), axis=1), axis=0, return_counts=True)):
        alone = (na.sum() - x.sum()) / p + (nb.sum() - y.sum()) / q
        total += n / (np.maximum(x / p, y / q).sum() + alone)
    return total


def _signatures(rows: DataFrame) -> DataFrame:
    """_row, the text's digest, band hashes and registers; texts without words have no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles_of(batch.column(2)):
                n, some = part.last - part.first, np.diff(part.bounds) > 0
                at = np.concatenate(([0], np.cumsum(some * BANDS))).astype(np.int32)
                bands, registers = registers_of(part)
                ends = np.arange(0, registers.size + 1, BANDS * ROWS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, n), batch.column(1).slice(part.first, n), pa.ListArray.from_arrays(pa.array(at), pa.array(bands[some].ravel())),
                                                  pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(registers.tobytes())])], names=["_row", "digest", "bands", "registers"])

    text = F.coalesce(F.col("_text"), F.lit(""))
    return map_batches(rows.select("_row", F.unhex(F.md5(text)).alias("digest"), text.alias("text")), run, "_row bigint, digest binary, bands array<bigint>, registers binary")


def _shingles(rows: DataFrame) -> DataFrame:
    """_row and the 32-bit hashes of its shingles, repeated as often as they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles_of(batch.column(1)):
                values = (part.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.last - part.first), pa.ListArray.from_arrays(pa.array(part.bounds.astype(np.int32)), pa.array(values))],
                                                 names=["_row", "shingles"])

    return map_batches(rows.select("_row", "_text"), run, "_row bigint, shingles array<int>")


def _agreeing(least: float) -> float:
    """The fewest registers in which two texts with a similarity of ``least`` are expected to agree."""
    n = BANDS * ROWS
    return n * least - DEVIATIONS * (n * least * (1 - least)) ** 0.5


def _likely(pairs: DataFrame, registers: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) that agree in as many registers as a similarity of ``least`` lets expect."""
    n, agreeing = BANDS * ROWS, _agreeing(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_a, of_b = (text_bytes(batch.column(i))[0].reshape(-1, n) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((of_a == of_b).sum(axis=1) >= agreeing))

    of = lambda name: registers.select(F.col("_row").alias(name), F.col("registers").alias(f"of_{name}"))
    return map_batches(pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b"), run, "a bigint, b bigint")


def _verified(pairs: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose similarity reaches ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for i in (2, 3):
                values, at = batch.column(i).flatten().to_numpy(), batch.column(i).offsets.to_numpy()
                lists.append((values, at - at[0]))
            (x, xa), (y, ya) = lists
            near = [similarity(x[xa[k]:xa[k + 1]], y[ya[k]:ya[k + 1]]) >= least for k in range(batch.num_rows)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    of = lambda name: shingles.select(F.col("_row").alias(name), F.col("shingles").alias(f"of_{name}"))
    full = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b")
    return map_batches(full, run, "a bigint, b bigint")


def _unsettled(buckets: DataFrame) -> DataFrame:
    """The members of buckets (band, _row, shared, class) that hold more than one class, with the bucket's size."""
    several = buckets.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("size")).where("low <> high").select("band", "size")
    return buckets.drop("size").join(several, "band")


def _pairs(buckets: DataFrame, centres: int, small: int) -> DataFrame:
    """Pairs (a, b) of members of different classes: all in buckets of up to ``small`` members, else those with a centre.

    Centres are the members that share most buckets with others, one from each of
    ``centres`` parts of the bucket.
    """
    within = F.col("size") <= small
    part = F.when(within, F.col("_row")).otherwise(F.pmod(F.xxhash64("_row"), F.lit(centres))).alias("part")
    best = buckets.groupBy("band", part).agg(F.max(F.struct("shared", (-F.col("_row")).alias("less"), "class")).alias("best"))
    centre = best.select("band", (-F.col("best.less")).alias("centre"), F.col("best.class").alias("centre_class"))
    met = buckets.join(centre, "band").where((F.col("class") != F.col("centre_class")) & (~within | (F.col("_row") > F.col("centre"))))
    return met.select(F.greatest("_row", "centre").alias("a"), F.least("_row", "centre").alias("b")).distinct()


class _Block:
    """Members of a bucket as columns; equal shingles of a member are counted."""

    def __init__(self, members: pa.StructArray):
        row, group, bands, self.shingles = members.flatten()
        self.rows, self.classes = row.to_numpy(), group.to_numpy()
        self.bands, self.in_bands = bands.flatten().to_numpy(), np.repeat(np.arange(len(row)), np.diff(bands.offsets.to_numpy()))
        counted = [np.unique(shingles.values.to_numpy(), return_counts=True) for shingles in self.shingles]
        self.elements, self.counts = (np.concatenate(found) for found in zip(*counted))
        self.starts = np.concatenate(([0], np.cumsum([len(found) for found, _ in counted])))
        self.sizes = np.add.reduceat(self.counts, self.starts[:-1])

    def met_before(self, bands: np.ndarray, band: int) -> np.ndarray:
        """Which members share a bucket of ``bands`` that comes before ``band``."""
        earlier = np.isin(self.bands, bands[bands < band])
        return np.bincount(self.in_bands[earlier], minlength=len(self.rows)) > 0

    def most_similar(self, elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """An upper bound of each member's similarity to a text, exact if neither repeats a shingle."""
        at = np.minimum(np.searchsorted(elements, self.elements), len(elements) - 1)
        shared = elements[at] == self.elements
        total = lambda of: np.add.reduceat(np.where(shared, of(self.counts, counts[at]), 0), self.starts[:-1])
        return total(np.maximum) / (self.sizes + counts.sum() - total(np.minimum))

    def links(self, other: _Block, band: int, least: float) -> Iterator[tuple[int, int]]:
        """Near members of two blocks, a pair for any two classes that have one.

        Members that share several buckets are compared in the one with the smallest ``band``.
        """
        linked = set()
        for i, (row, group) in enumerate(zip(self.rows, self.classes)):
            likely = other.classes != group
            if likely.any():
                likely &= ~other.met_before(self.bands[self.in_bands == i], band)
            if not likely.any():
                continue
            mine = slice(self.starts[i], self.starts[i + 1])
            bound = other.most_similar(self.elements[mine], self.counts[mine])
            # The bound is rounded, so it may be a little too low.
            for j in np.flatnonzero(likely & (bound >= least - 1e-9)):
                if (group, other.classes[j]) not in linked and similarity(self.shingles[i].values.to_numpy(), other.shingles[j].values.to_numpy()) >= least:
                    linked |= {(group, other.classes[j]), (other.classes[j], group)}
                    yield row, other.rows[j]


def _links_between_classes(buckets: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between all classes of each bucket (band, _row, class) that have near members.

    The members outside a bucket's largest class meet all others.  Both are cut into
    blocks, so a task holds two blocks at a time and a large bucket is dealt over many tasks.
    """
    largest = buckets.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(F.max_by("class", F.struct("n", "class")).alias("largest"))
    length = shingles.select("_row", (F.size("shingles") * 4 + BANDS * 8).alias("bytes"))
    members = buckets.join(largest, "band").join(length, "_row").select("band", "_row", "class", (F.col("class") != F.col("largest")).alias("outside"), "bytes")
    parts = members.groupBy("band", "outside").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts"))
    placed = members.join(parts, ["band", "outside"]).withColumn("part", F.pmod(F.xxhash64("_row"), "parts"))
    bands = buckets.groupBy("_row").agg(F.sort_array(F.collect_list("band")).alias("bands"))
    full = placed.join(bands, "_row").join(shingles, "_row")
    blocks = stage_table(full.groupBy("band", "outside", "part").agg(F.collect_list(F.struct("_row", "class", "bands", "shingles")).alias("members")), "blocks")
    one, other = (blocks.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("outside", "part", "members")]) for side in ("a", "b"))
    meet = one.where("outside_a").drop("members_a").join(other.drop("members_b"), "band").where("not outside_b or part_a <= part_b")
    # Files of alike members are small, but a broadcast of them is not, and would leave the work to few tasks.
    pairs = (meet.join(one.hint("merge"), ["band", "outside_a", "part_a"]).join(other.hint("merge"), ["band", "outside_b", "part_b"])
             .select("band", "members_a", "members_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, a, b in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                found = np.array([*_Block(a.values).links(_Block(b.values), band, least)], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return map_batches(pairs, run, "a bigint, b bigint")


def _unsettled_after(buckets: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The buckets that still hold several classes once ``classes`` (node, root) are known."""
    if classes is not None:
        buckets = buckets.join(classes, F.col("_row") == F.col("node"), "left").select("band", "_row", "shared", F.coalesce("root", "_row").alias("class"))
    return stage_table(_unsettled(buckets), "buckets")


def near_duplicate_classes(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", least: float = SIMILARITY,
                           row_col: str | None = None) -> DataFrame:
    """One row for each row of ``df``: ``id_col``, ``class_id`` (the smallest id of its class), ``kept`` and ``_row``.

    Equal texts are one class; null and empty texts are equal, and texts without
    words are compared as a whole only.  Different texts are linked at a similarity
    of ``least`` or more, directly or through others.  ``kept`` marks one row of each
    class.

    Within a bucket, members are compared with its centres, those that share most
    buckets with other texts: an edited copy is nearest to the least edited ones.
    First with one, whose class most members join.  Then those of the buckets that still
    hold several classes meet all others if the bucket is small, else a few centres.
    Both times only pairs with enough equal registers are compared.  What buckets then still
    hold outside their largest class is compared with all other members, whatever their
    registers say, so no link is lost.  ``row_col`` names a column of unique row
    numbers that sort as the ids do, if ``df`` has one.
    """
    needed = df.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")) if row_col is None else df.withColumn("_row", F.col(row_col))
    rows = with_row_ids(needed, id_col) if row_col is None else needed
    rows = rows.select("_row", F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("_text"))
    signed = stage_table(_signatures(rows), "signatures")
    copies = signed.groupBy("digest").agg(F.min("_row").alias("first"))
    first = stage_table(signed.select("_row", "digest").join(copies, "digest").select("_row", "first"), "copies")
    different = first.where("_row = first").select("_row")
    banded = signed.select("_row", "bands").join(different, "_row", "left_semi").select(F.explode("bands").alias("band"), "_row")
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = stage_table(banded.join(sizes, "band"), "members")
    shared = buckets.groupBy("_row").agg(F.sum("size").alias("shared"))
    buckets = stage_table(buckets.join(shared, "_row").withColumn("class", F.col("_row")), "buckets")
    registers = stage_table(signed.select("_row", "registers").join(shared, "_row", "left_semi"), "registers")
    shingles = stage_table(_shingles(rows.join(shared.hint("merge"), "_row", "left_semi")), "shingles")
    links = classes = None
    for centres, small in ((1, 0), (CENTRES, SMALL_BUCKET), (0, 0)):
        if centres:
            likely = stage_table(_likely(_pairs(buckets, centres, small), registers, least), "likely")
            found = stage_table(_verified(likely, shingles, least), "near")
        else:
            if buckets.isEmpty():
                break
            found = stage_table(_links_between_classes(buckets, shingles, least), "near")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            classes = connected_components(links)
        if centres:
            buckets = _unsettled_after(buckets, classes)
    if classes is None:
        member = first.select("_row", F.col("first").alias("root"))
    else:
        member = first.join(classes, F.col("first") == F.col("node"), "left").select("_row", F.coalesce("root", "first").alias("root"))
    ids = rows.select("_row", "id")
    roots = ids.select(F.col("_row").alias("root"), F.col("id").alias("class_id"))
    return member.join(ids, "_row").join(roots, "root").select(F.col("id").alias(id_col), "class_id", (F.col("_row") == F.col("root")).alias("kept"), "_row")


def without_near_duplicates(df: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``df`` with one row of each class of near duplicates: the one with the smallest id."""
    row = "_row_" + "_".join(df.columns)  # no column of df has this name
    rows = with_row_ids(df, id_col, row)
    kept = near_duplicate_classes(rows, text_col, id_col, row_col=f"`{row}`").where("kept").select(F.col("_row").alias(row))
    return rows.join(kept, row, "left_semi").select(*[F.col(f"`{c}`") for c in df.columns])
