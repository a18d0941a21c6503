"""Dropping lines that many documents share, with Spark functions only.

Each document's distinct line keys are hashed, counted per hash and document
group, range-partitioned by hash and sorted by document from the last to the
first; the first row of a hash names the document that keeps the line.  Every
document then gets the runs of lines it keeps, a compressed keep bitmap that
applies to its text without moving any line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
# Documents of one line hash are first counted in so many groups.
GROUPS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    # Lower-casing by Java is faster but also changes letters beyond ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _line_hashes(text: Column, least_chars: int) -> Column:
    """A 96-bit hash of every line's key; null for shorter keys."""
    def of(line: Column) -> Column:
        return F.transform(F.array(line_key(line)), lambda key: F.when(
            F.length(key) >= least_chars, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"))))[0]

    return F.transform(F.split(text, "\n", -1), of)


def kept_runs(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", least_chars: int = LEAST_CHARS,
              least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Documents that lose lines: ``id_col`` and the sorted positions ``dropped`` of those lines.

    A line whose key has ``least_chars`` code points or more and is found in
    ``least_documents`` rows or more stays only under the largest id that holds it.
    Rows that share an id keep and lose a line together; a null id sorts first.
    """
    lines = df.select(F.col(f"`{id_col}`").alias("id"), _line_hashes(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), least_chars).alias("keys"))
    present = lines.select("id", F.explode(F.filter(F.array_distinct("keys"), lambda k: k.isNotNull())).alias("key"))
    number = F.col("id").cast("bigint") if isinstance(df.schema[id_col].dataType, IntegralType) else F.xxhash64("id")
    group = F.pmod(F.coalesce(number, F.lit(0)), F.lit(GROUPS)).alias("part")
    counted = present.groupBy("key", group).agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    ordered = counted.repartitionByRange("key")
    by_hash = Window.partitionBy("key")
    first = F.row_number().over(by_hash.orderBy(F.col("id").desc_nulls_last()))
    repeated = (ordered.withColumns({"first": first, "n": F.sum("n").over(by_hash)})
                .where((F.col("first") == 1) & (F.col("n") >= least_documents)).select("key", F.col("id").alias("keeper")))
    every = lines.select("id", F.posexplode("keys").alias("at", "key")).where("key is not null")
    dropped = every.join(repeated, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
    return dropped.groupBy("id").agg(F.array_sort(F.collect_set("at")).alias("dropped")).withColumnRenamed("id", id_col)


def _runs(dropped: Column, lines: Column) -> Column:
    """The kept lines between dropped ones, as (first line, number of lines)."""
    stops = F.concat(dropped, F.array(lines))
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    runs = F.zip_with(starts, stops, lambda a, b: F.struct(a.alias("first"), (b - a).alias("n")))
    return F.filter(runs, lambda run: run["n"] > 0)


def without_shared_lines(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", least_chars: int = LEAST_CHARS,
                         least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``df`` with shared lines removed from its text, and ``n_lines``, ``n_dropped`` and ``kept_runs``.

    A null or empty text is one empty line.  A text that loses all lines is empty.
    Columns of the three names are replaced; all others stay as they are.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    runs = kept_runs(df, text_col, id_col, least_chars, least_documents).select(F.col(id_col).alias("id"), "dropped")
    joined = rows.join(runs, F.col("row")[id_col].eqNullSafe(F.col("id")), "left")
    lines = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n", -1)
    dropped = F.coalesce("dropped", F.expr("cast(array() as array<int>)"))
    joined = joined.select("row", lines.alias("lines"), dropped.alias("dropped"))
    joined = joined.withColumn("runs", _runs(F.col("dropped"), F.size("lines")))
    kept = F.array_join(F.flatten(F.transform("runs", lambda run: F.slice("lines", run["first"] + 1, run["n"]))), "\n")
    new = {text_col: kept, "n_lines": F.size("lines").cast("bigint"), "n_dropped": F.size("dropped").cast("bigint"), "kept_runs": F.col("runs")}
    old = [F.col("row")[c].alias(c) if c not in new else new[c].alias(c) for c in df.columns]
    return joined.select(*old, *[value.alias(c) for c, value in new.items() if c not in df.columns])
