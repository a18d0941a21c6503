"""Language identification with bit-sliced n-gram filters.

Every language has a Bloom filter of the four-byte n-grams that are usual in it.
The filters are stored bit-sliced: one table whose cell holds one bit for each
language, so two look-ups give the languages that contain an n-gram, whatever
their number.  A text's n-grams are counted per language, the counts are
corrected for the filters' false positives, and the highest one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tasks import map_batches
from quire.llm.words import WORD_BYTES, slices, text_bytes

UNDETERMINED = "und"
# Different labelled texts used for each language, chosen by a hash of the text.
TRAINING_TEXTS = 3000
# An n-gram belongs to a language if it makes up this share of the language's
# n-grams, and at least this part of the share it has in any other language.
LEAST_SHARE = 4e-5
LEAST_RATIO = 0.05
TABLE_BITS = 20
GRAM = 4
LANGUAGES_PER_PLANE = 64


class LanguageFilters(NamedTuple):
    """``planes``: tables of one bit per language, 64 languages each; ``false_rate``: by language."""

    languages: list[str]
    planes: list[np.ndarray]
    false_rate: np.ndarray


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows first to last, the n-gram at every byte position (0: none), and the rows' offsets."""
    data, offsets = text_bytes(column)
    letters = WORD_BYTES.copy()
    letters[48:58] = 0
    for first, last in slices(offsets):
        low = letters[data[offsets[first]:offsets[last]]].astype(np.uint32)
        at = offsets[first:last + 1] - offsets[first]
        grams = np.zeros(len(low), np.uint32)
        if len(low) >= GRAM:
            n = len(low) - GRAM + 1
            grams[:n] = low[:n] | low[1:n + 1] << 8 | low[2:n + 2] << 16 | low[3:n + 3] << 24
            grams[:n][low[1:n + 1] == 0] = 0
            for back in range(1, GRAM):
                over = at[1:] - back
                grams[over[over >= 0]] = 0
        yield first, last, grams, at


def _cells(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two table cells of each n-gram."""
    h = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64), (h >> np.uint64(20) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def _training_texts(rows: DataFrame, distinct: dict[str, int], texts: int) -> DataFrame:
    """At most ``texts`` different texts of each language, those of the lowest hashes; ``distinct`` has their numbers."""
    key = F.xxhash64("text")

    def up_to(highest: dict[str, int]) -> DataFrame:
        limits = F.create_map(*[F.lit(x).cast(kind) for lang, high in highest.items() for x, kind in ((lang, "string"), (high, "bigint"))])
        return rows.where(key <= limits[F.col("lang")])

    # A share somewhat larger than needed is drawn first, so that few hashes are put in order.
    wanted = texts + 6 * texts ** 0.5
    drawn = up_to({lang: int(min(1.0, wanted / n) * (2**64 - 1)) - 2**63 if n > wanted else 2**63 - 1 for lang, n in distinct.items()})
    keys = drawn.groupBy("lang").agg(F.array_sort(F.collect_set(key)).alias("keys"))
    last = keys.select("lang", F.coalesce(F.get("keys", F.lit(texts - 1)), F.array_max("keys")).alias("key"))
    return up_to({r.lang: r.key for r in last.collect()}).dropDuplicates(["lang", "text"])


def train_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  texts: int = TRAINING_TEXTS) -> LanguageFilters:
    """Filters from up to ``texts`` different labelled texts of each language, read whole.

    Copies of a text count once.  Rows with a null text or language teach nothing.
    What reaches the driver is bounded by the languages: at most ``1 / LEAST_SHARE``
    n-grams of each.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.xxhash64("text")).alias("distinct")).collect()
    languages = [r.lang for r in sorted(sizes, key=lambda r: (-r.n, r.lang))]
    if not languages:
        return LanguageFilters([], [], np.zeros(0))
    sample = _training_texts(rows, {r.lang: r.distinct for r in sizes}, texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).to_pylist()
            index = {name: i for i, name in enumerate(dict.fromkeys(names))}
            codes = np.array([index[n] for n in names], np.uint64)
            for first, last, grams, at in _grams(batch.column(0)):
                keys = np.repeat(codes[first:last], np.diff(at)) << np.uint64(32) | grams
                keys, n = np.unique(keys[grams != 0], return_counts=True)
                names_of = list(index)
                yield pa.RecordBatch.from_arrays([
                    pa.array([names_of[int(k)] for k in keys >> np.uint64(32)], pa.string()),
                    pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "gram", "n"])

    counts = map_batches(sample, count, "lang string, gram bigint, n bigint")
    counts = counts.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    total = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals.get(lang, 1)))])
    shares = counts.select("gram", "lang", (F.col("n") / total[F.col("lang")]).alias("share")).where(F.col("share") >= LEAST_SHARE)
    usual = shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("of"))
    usual = usual.select("gram", F.expr(f"transform(filter(of, x -> x.share >= {LEAST_RATIO} * most), x -> x.lang)").alias("langs"))
    return _build(languages, [(r.gram, r.langs) for r in usual.collect()])


def _build(languages: list[str], usual: list[tuple[int, list[str]]]) -> LanguageFilters:
    index = {lang: i for i, lang in enumerate(languages)}
    one, two = _cells(np.array([g for g, _ in usual], np.uint64))
    planes, rates = [], []
    for low in range(0, len(languages), LANGUAGES_PER_PLANE):
        masks = np.array([sum(1 << (index[x] - low) for x in langs if low <= index[x] < low + LANGUAGES_PER_PLANE)
                          for _, langs in usual], np.uint64)
        table = np.zeros(1 << TABLE_BITS, np.uint64)
        np.bitwise_or.at(table, one, masks)
        np.bitwise_or.at(table, two, masks)
        width = min(LANGUAGES_PER_PLANE, len(languages) - low)
        rates += [float(np.mean(table >> np.uint64(i) & np.uint64(1))) ** 2 for i in range(width)]
        planes.append(table.astype(next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if width <= 8 * t().itemsize)))
    return LanguageFilters(languages, planes, np.array(rates))


def known_shares(column: pa.Array, filters: LanguageFilters) -> np.ndarray:
    """For each text and language, the share of the text's n-grams that the language has."""
    out = np.zeros((len(column), len(filters.languages)))
    for first, last, grams, at in _grams(column):
        if len(grams) == 0:
            continue
        one, two = _cells(grams)
        there = grams != 0
        sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[at])
        n = np.maximum(sums(there), 1)
        for i, rate in enumerate(filters.false_rate):
            plane, bit = filters.planes[i // LANGUAGES_PER_PLANE], i % LANGUAGES_PER_PLANE
            if bit == 0:
                languages_of = plane[one] & plane[two] & np.where(there, ~plane.dtype.type(0), plane.dtype.type(0))
            hits = sums(languages_of >> plane.dtype.type(bit) & plane.dtype.type(1)) / n
            out[first:last, i] = np.clip((hits - rate) / (1 - rate), 0, 1)
    return out


def with_language(df: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``; only the text decides.

    ``score`` is the share of the text's n-grams that are usual in the predicted
    language.  A null text and one without any letter is ``und`` with score 0; a
    text whose n-grams are in no filter gets the most frequent language with score 0.
    Columns of those names are replaced.
    """
    keep = [f for f in df.schema.fields if f.name not in ("lang_pred", "score")]
    names = [f.name for f in keep]
    shown = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = known_shares(batch.column(len(names)), filters)
            lettered = batch.column(len(names) + 1).to_numpy(zero_copy_only=False).astype(bool)
            if not filters.languages:
                lettered[:] = False
                shares = np.zeros((len(lettered), 1))
            best = np.argmax(shares, axis=1)
            labels = [filters.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            score = np.where(lettered, shares[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(names))] + [pa.array(labels, pa.string()), pa.array(score)],
                                             names=names + ["lang_pred", "score"])

    text = F.col(f"`{text_col}`").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = df.select(*[F.col(f"`{c}`") for c in names], text.alias("_text"), lettered.alias("_lettered"))
    return map_batches(rows, run, f"{shown}, lang_pred string, score double".removeprefix(", "))
