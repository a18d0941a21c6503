"""Parsing decoded movement and position lines into their 13 typed fields.

Fields are separated by commas.  A field that starts with a double quote runs to
the next quote that is not doubled, which must end the field; quotes elsewhere are
ordinary characters.  Lines that do not parse are set aside with the first reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.config import DEFAULT_SPAN, BatchSpan
from quire.operators.movements import MOVE_FIELDS
from quire.operators.stock import POSITION_FIELDS
from quire.sources.decode import decode_feed_text
from quire.sources.landing import match_feed_files

# Fields of each feed, and those of them that hold whole numbers; only an item number may be empty.
STOCK_FIELDS = {"movements": MOVE_FIELDS, "positions": POSITION_FIELDS}
QUANTITIES, ITEM_NUMBER = ("Qty", "QTY"), "EAN"

QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Both are applied to a line with a comma put before it, so that every field starts with one.
WELL_QUOTED_LINE = rf'\A(?:,(?:{QUOTED}|(?!")[^,]*+))*+\z'
EACH_FIELD = rf",({QUOTED}|[^,]*+)"
INTEGER = r"\A[+-]?[0-9]+\z"


def _unquoted(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _is_integer(text: Column) -> Column:
    return F.regexp_like(text, F.lit(INTEGER)) & text.try_cast("bigint").isNotNull()


def _split(lines: DataFrame, feed: str, span: BatchSpan) -> DataFrame:
    """Non-empty lines of a feed's files with batch_date, fields, field_count and the reason to reject them, if any."""
    files = lines.select("path").distinct().select("path", F.lit(None).cast("timestamp").alias("modification_time"), F.lit(None).cast("bigint").alias("length"))
    files = match_feed_files(files, span).where(F.col("feed") == feed).select("path", "batch_date")
    decoded = decode_feed_text(lines.join(files, "path", "left_semi")).where(F.col("text") != "").join(files, "path")
    # The fields come out of a one-element explode, so that a line is split once and not again for each use.
    found = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(EACH_FIELD), F.lit(1)), _unquoted)
    split = decoded.select("path", "line_no", "batch_date", "text", F.explode(F.array(found)).alias("fields")).withColumn("field_count", F.size("fields"))
    names = STOCK_FIELDS[feed]
    quantity = F.trim(F.get("fields", F.lit(next(i for i, name in enumerate(names) if name in QUANTITIES))))
    reason = (F.when(~F.regexp_like(F.concat(F.lit(","), "text"), F.lit(WELL_QUOTED_LINE)), F.lit("bad_quotes"))
              .when(F.col("field_count") != len(names), F.lit("field_count"))
              .when(~_is_integer(quantity), F.lit("bad_qty")))
    if ITEM_NUMBER in names:
        item = F.trim(F.get("fields", F.lit(names.index(ITEM_NUMBER))))
        reason = reason.when((item != "") & ~_is_integer(item), F.lit("bad_item"))
    return split.withColumn("reason", reason)


def parse_stock_lines(lines: DataFrame, feed: str, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Every non-empty raw line of the feed ('movements' or 'positions'), typed.

    Columns are path, line_no, batch_date, reason (null if accepted), field_count,
    text and the feed's 13 fields.  Empty fields are null, other texts stay as they are.
    """
    def typed(i: int, name: str) -> Column:
        text = F.get("fields", F.lit(i))
        if name in QUANTITIES or name == ITEM_NUMBER:
            return F.trim(text).try_cast("bigint").alias(name)
        return F.when(text != "", text).alias(name)

    return _split(lines, feed, span).select("path", "line_no", "batch_date", "reason", "field_count", "text", *[typed(i, name) for i, name in enumerate(STOCK_FIELDS[feed])])


def scan_stock_lines(lines: DataFrame, feed: str, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Accepted raw lines of the feed: path, line_no, batch_date and its 13 fields."""
    return parse_stock_lines(lines, feed, span).where("reason is null").drop("reason", "field_count", "text")


def rejected_stock_lines(lines: DataFrame, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Non-empty raw lines of both stock feeds that do not parse, with the first reason."""
    parts = [_split(lines, feed, span).where("reason is not null").select("path", "line_no", F.lit(feed).alias("feed"), "reason", "field_count", "text")
             for feed in STOCK_FIELDS]
    return parts[0].unionByName(parts[1])
