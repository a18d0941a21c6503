"""Grouping spelling variants by finite-state composition.

Two words are near if one edit of one code point turns one into the other.  The
words of a partition become a minimised acceptor; composing it with the one-edit
transducer and with itself gives all near pairs: both sides follow one path to a
state, differ there by an edit, and continue through states that accept a common rest.

Words are partitioned by where the edit lies.  If it lies in the places ``low`` to
``high``, both words begin with the same ``low`` code points, which lead to the
initial state of their partition, and end alike after ``high``.  Partitions with
too many words or places are cut at a place in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tasks import map_batches
from quire.session import stage_table

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_CHARS, LEAST_COUNT = 7, 2
# A word's form is so many times as frequent.
FORM_RATIO = 10
# Partitions with more words, or more places for the edit, are cut.
PARTITION_WORDS, PARTITION_PLACES = 20_000, 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({LETTERS})"))


class Acceptor:
    """The minimised acceptor of sorted, distinct words: equal rests are one state."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._rests: dict[tuple[int, int], list[str]] = {}
        self._edits: dict[int, list[tuple[str, str]]] = {}
        self.start = self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], low: int, high: int, depth: int) -> int:
        final = len(words[low]) == depth
        arcs, at = [], low + final
        while at < high:
            letter, first = words[at][depth], at
            while at < high and words[at][depth] == letter:
                at += 1
            arcs.append((letter, self._state(words, first, at, depth + 1)))
        key = (final, *arcs)
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(dict(arcs))
            self.final.append(final)
        return self._known[key]

    def rests(self, a: int, b: int) -> list[str]:
        """What both states accept."""
        if (a, b) not in self._rests:
            found = [""] if self.final[a] and self.final[b] else []
            for letter, to in self.arcs[a].items():
                if letter in self.arcs[b]:
                    found += [letter + rest for rest in self.rests(to, self.arcs[b][letter])]
            self._rests[a, b] = found
        return self._rests[a, b]

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted rests that differ in their first code point and by one edit there; the longer first."""
        if state not in self._edits:
            found, arcs = [], self.arcs[state]
            for letter, to in arcs.items():
                for other, there in arcs.items():
                    if letter < other:
                        found += [(letter + rest, other + rest) for rest in self.rests(to, there)]
                found += [(letter + rest, rest) for rest in self.rests(to, state) if rest[:1] != letter]
            self._edits[state] = found
        return self._edits[state]

    def near_pairs(self, places: int) -> Iterator[tuple[str, str]]:
        """Near pairs of words whose first difference is among the first ``places`` code points."""
        waiting = [("", self.start)]
        while waiting:
            path, state = waiting.pop()
            for one, other in self.edits(state):
                yield path + one, path + other
            if len(path) + 1 < places:
                waiting += [(path + letter, to) for letter, to in self.arcs[state].items()]


def _partitions(words: DataFrame, most: int) -> DataFrame:
    """size (of the shorter words), low, high and the list ``words`` (word, n) of every partition with several words."""
    # A word meets words of its own length and of the next one.
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size")).where("size > 0")
    rows = rows.withColumns({"low": F.lit(0), "high": F.col("size") + 1})
    found = None
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        rows = rows.select("word", "n", "size", F.explode(halves).alias("cut")).select("word", "n", "size", "cut.*")
        ends = ["size", "low", "high", F.substring("word", F.lit(1), F.col("low")), F.expr("right(word, greatest(size - high, 0))")]
        rows = rows.withColumns({"key": F.xxhash64(*ends), "key2": F.hash(*ends)})
        counts = rows.groupBy("key", "key2").agg(F.count(F.lit(1)).alias("there")).where("there > 1")
        sized = rows.join(counts, ["key", "key2"])
        places = F.col("high") - F.col("low")
        whole = (places <= 1) | (F.col("there") <= most) & (places <= PARTITION_PLACES)
        part = sized.where(whole).groupBy("key", "key2", "size", "low", "high").agg(F.collect_list(F.struct("word", "n")).alias("words")).drop("key", "key2")
        found = part if found is None else found.unionByName(part)
        large = sized.where(~whole).select("word", "n", "size", "low", "high")
        if large.isEmpty():
            return found
        rows = stage_table(large, "large")


def near_words(words: DataFrame, most: int = PARTITION_WORDS) -> DataFrame:
    """All ordered pairs of near words: ``word``, ``near`` and ``near_n``, from distinct words and their counts ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for size, low, high, members in zip(*(column.to_pylist() for column in batch.columns)):
                count = {x["word"]: x["n"] for x in members}
                head, tail = members[0]["word"][:low], members[0]["word"][len(members[0]["word"]) - max(size - high, 0):]
                between = Acceptor(sorted(word[low:len(word) - len(tail)] for word in count))
                for one, other in between.near_pairs(high - low):
                    if min(len(one), len(other)) == size - low - len(tail):
                        one, other = head + one + tail, head + other + tail
                        pairs += [(one, other, count[other]), (other, one, count[one])]
                if len(pairs) > 1 << 16:
                    yield _pair_rows(pairs)
                    pairs = []
            yield _pair_rows(pairs)

    return map_batches(_partitions(words, most), run, "word string, near string, near_n bigint")


def _pair_rows(pairs: list[tuple[str, str, int]]) -> pa.RecordBatch:
    word, near, n = zip(*pairs) if pairs else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())], names=["word", "near", "near_n"])


def spelling_variants(words: DataFrame, word: str = "word", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The words of a table of occurrences, each with the more frequent word that it is a variant of.

    ``words`` has a row for each occurrence; nulls and words that are too short or
    too rare are left out.  Returned are ``word``, ``form`` (its near word with the
    most occurrences, the smallest of equal ones, if it has ``ratio`` times as many
    as the word; else null), ``root`` (the last of its form's forms, or itself),
    ``n``, ``n_near`` and ``form_n``.
    """
    counted = words.select(F.col(f"`{word}`").alias("word")).where(F.length("word") >= max(least_chars, 1))
    counted = stage_table(counted.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "words")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    known = stage_table(counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # Every form is much more frequent than its word, so paths are short; each step doubles their length.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
