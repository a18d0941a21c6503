"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; what is left is bin packing of a huge
number of pieces with few distinct lengths.  Only the histogram of lengths, at
most one row for each length, is packed on the driver: first the reduction of
Martello and Toth fixes pieces whose partner provably dominates every other
choice, then best fit in decreasing order packs the rest.  The plan names pieces
by their rank among those of equal length, and Spark numbers the pieces.
"""

from __future__ import annotations

import bisect
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tasks import map_batches
from quire.llm.words import slices, text_bytes
from quire.operators.sequencing import ordinal_within
from quire.session import stage_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 300_000
SLICE_BYTES = 4 << 20
RANK_BITS = 42
# Marks that end a word: after a letter, a run of them is split off by the tokenizer too.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

_tokenizers: dict[int, "WordTokenizer"] = {}


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the bytes of non-ASCII letters: printable ones as they are, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """A lower-casing tokenizer that drops white space, applied once to each distinct word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {"": b""}

    def _stem_ids(self, word: str) -> bytes:
        if word in self.known:
            return self.known[word]
        # A word of Western European letters is one unit of the vocabulary's model; others need the tokenizer's own splitting.
        if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
            written = word if word.isascii() else word.lower().encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(written)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        made = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.known) < REMEMBERED_WORDS:
            self.known[word] = made
        return made

    def word_ids(self, word: str) -> bytes:
        """Little-endian 32-bit ids of one word without white space or A-Z."""
        stem = word.rstrip(_MARKS)
        if len(stem) < len(word) and stem.isalpha():
            return self._stem_ids(stem) + self._stem_ids(word[len(stem):])
        return self._stem_ids(word)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Rows first to last, their ids joined, and the bounds of each row's ids."""
        texts = texts.fill_null("")
        _, offsets = text_bytes(texts)
        for first, last in slices(offsets, SLICE_BYTES):
            split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(first, last - first)))
            words = split.flatten().dictionary_encode()
            by_word = [self.word_ids(word) for word in words.dictionary.to_pylist()]
            sizes = np.array([len(b) for b in by_word], np.int64) // 4
            flat = np.frombuffer(b"".join(by_word), "<u4")
            code = words.indices.to_numpy()
            n = sizes[code]
            ends = np.concatenate(([0], np.cumsum(n)))
            source = np.repeat((np.cumsum(sizes) - sizes)[code] - ends[:-1], n) + np.arange(ends[-1])
            rows = np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy())))
            yield first, last, flat[source], ends[rows]


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default that of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def tokenized_pieces(df: DataFrame, definition: str, text_col: str = "text", id_col: str = "doc_id",
                     capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row for each piece of at most ``capacity`` tokens: id, piece, start, length, ids_crc32.

    A document is its token ids and then ``end_id``; a null text is ``end_id`` alone.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(broadcast.value)
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(broadcast.value)
        for batch in batches:
            for first, last, ids, bounds in _tokenizers[key].encode(batch.column(1)):
                row, piece, start, length, crc = [], [], [], [], []
                for i in range(last - first):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    for k, low in enumerate(range(0, len(own), capacity)):
                        cut = own[low:low + capacity]
                        row.append(first + i)
                        piece.append(k)
                        start.append(low)
                        length.append(len(cut))
                        crc.append(zlib.crc32(cut.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string").alias("_text"))
    return map_batches(rows, run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for pieces known by length and rank: rows of (length, first rank, first sequence, pieces in each, offset).

    The pieces of a length from a row's first rank on fill its sequences in turn.
    """
    left = {size: n for size, n in histogram.items() if n > 0}
    used = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(size: int, n: int, sequence: int, each: int, offset: int) -> None:
        places.append((size, used[size], sequence, each, offset))
        used[size] += n
        left[size] -= n

    # Dominance: a piece that nothing fits beside stands alone; a partner that
    # fills the sequence dominates every set that could take its place; so does
    # the largest fitting piece where no two others fit together.
    sizes = sorted(left)
    for size in reversed(sizes):
        while left[size]:
            rest = capacity - size
            smallest = next(s for s in sizes if left[s])
            lone = left[size] == 1
            at = bisect.bisect_right(sizes, rest) - 1
            while at >= 0 and (left[sizes[at]] == 0 or sizes[at] == size and lone):
                at -= 1
            if at < 0:
                n = left[size] if rest < size or lone else 1
                place(size, n, sequences, 1, 0)
                sequences += n
                continue
            partner = sizes[at]
            if partner != rest and 2 * smallest <= rest:
                break
            n = left[size] // 2 if partner == size else min(left[size], left[partner])
            place(size, n, sequences, 1, 0)
            place(partner, n, sequences, 1, size)
            sequences += n
    # Best fit, largest first, over ranges of sequences with equal room.
    room: dict[int, list[tuple[int, int]]] = {}
    open_rooms: list[int] = []

    def leave(space: int, first: int, n: int) -> None:
        if n and space:
            if space not in room:
                room[space] = []
                bisect.insort(open_rooms, space)
            room[space].append((first, n))

    for size in reversed(sizes):
        while left[size]:
            at = bisect.bisect_left(open_rooms, size)
            if at < len(open_rooms):
                space = open_rooms[at]
                first, n = room[space].pop()
                if not room[space]:
                    del room[space], open_rooms[at]
            else:
                space, first = capacity, sequences
                n = -(-left[size] // (capacity // size))
                sequences += n
            each = space // size
            full = min(n, left[size] // each)
            if full:
                place(size, full * each, first, each, capacity - space)
                leave(space - each * size, first, full)
            if full < n and left[size]:
                some = left[size]
                place(size, some, first + full, some, capacity - space)
                leave(space - some * size, first + full, 1)
                full += 1
            leave(space, first + full, n - full)
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: few sequences, each filled from 0 without gaps.

    ``length`` must lie between 1 and ``capacity``.  Rows may repeat; each gets a place of its own.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stage_table(pieces.select(*names).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r.length: r.n for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    # The upper bits of a row number are its partition, so no task ranks more than one partition's pieces.
    ranked = ordinal_within(rows, ["length"], "_row", "_rank", bucket_bits=33)
    keys = plan[:, 0] << RANK_BITS | plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy() - 1
            at = np.searchsorted(keys, length << RANK_BITS | rank, "right") - 1
            _, first, sequence, each, offset = plan[at].T if len(plan) else np.zeros((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                names=names + ["sequence_id", "offset"])

    shown = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in names)
    return map_batches(ranked.select(*names, F.col("_rank").cast("bigint").alias("_rank")), run, f"{shown}, sequence_id bigint, offset bigint")
