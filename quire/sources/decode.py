"""Decoding raw feed lines.

A re-sent transaction file is UTF-8 unless any of its bytes is not, in which
case the whole file is read as Windows-1252.  Spark has no Windows-1252
decoder, so such lines are read as ISO-8859-1 (one character per byte) and the
32 positions where the two code pages differ are translated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes 0x80-0x9F as ISO-8859-1 reads them, and as Windows-1252 defines them;
# the five bytes Windows-1252 leaves undefined (81, 8D, 8F, 90, 9D) become U+FFFD.
LATIN1_C1 = "".join(chr(b) for b in range(0x80, 0xA0))
CP1252_C1 = "".join(bytes([b]).decode("cp1252", errors="replace") for b in range(0x80, 0xA0))

SCRUBBED_CHARS = "\"',"


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the very end of a line, if there is one."""
    return F.regexp_replace(text, r"\r\z", "")


def _valid_line():
    return F.is_valid_utf8(F.col("line").cast("string"))


def _decode(df: DataFrame, utf8: Column) -> DataFrame:
    cp1252 = F.translate(F.decode(F.col("line"), "ISO-8859-1"), LATIN1_C1, CP1252_C1)
    raw = F.when(utf8, F.col("line").cast("string")).otherwise(cp1252)
    return df.select("path", "line_no", drop_trailing_cr(raw).alias("text"),
                     F.when(utf8, F.lit("utf-8")).otherwise(F.lit("cp1252")).alias("encoding"))


def decode_feed_text(lines: DataFrame) -> DataFrame:
    """One decoded row per raw line: path, line_no, text, encoding ('utf-8' or 'cp1252').

    Validity is decided per file by an aggregate, partial per task, so a large file
    is never gathered in one place.  The flags, one row for each file, are joined
    back; Spark broadcasts them when it measures them small.
    """
    per_file = lines.groupBy("path").agg(F.bool_and(_valid_line()).alias("_utf8"))
    return _decode(lines.join(per_file, "path", "inner"), F.col("_utf8"))


def scrub_text(decoded: DataFrame) -> DataFrame:
    """Delete every double quote, apostrophe and comma; everything else stays in order."""
    return decoded.select("path", "line_no", F.translate(F.col("text"), SCRUBBED_CHARS, "").alias("text"))


def decode_replacing(lines: DataFrame) -> DataFrame:
    """Each raw line read as UTF-8 whatever its file holds: path, line_no, text.

    Every ill-formed part of a character becomes one U+FFFD.
    """
    return lines.select("path", "line_no", drop_trailing_cr(F.make_valid_utf8(F.col("line").cast("string"))).alias("text"))
