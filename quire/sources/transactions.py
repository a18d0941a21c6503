"""Parsing decoded transaction lines into the 22 typed order-line fields.

Fields are tab-separated and quotes are ordinary characters.  A line is
accepted only when it has exactly 22 fields, an integer quantity and plain
decimal amounts; other non-empty lines are set aside with the first reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.orders import ORDER_FIELDS

FIELD_COUNT = len(ORDER_FIELDS)
QTY_INDEX = ORDER_FIELDS.index("Qty")
AMOUNT_FIELDS = ("Ext", "Price", "Discount")
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
AMOUNT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _split(decoded: DataFrame) -> DataFrame:
    """Non-empty lines with their fields, split once.

    The split comes out of a one-element explode, so the optimizer cannot
    substitute it into the acceptance tests and split each line once per test.
    """
    split_once = F.explode(F.array(F.split(F.col("text"), "\t", -1))).alias("_fields")
    return (decoded.where(F.col("text") != "")
            .select("path", "line_no", "text", split_once)
            .withColumn("field_count", F.size(F.col("_fields"))))


def _reason() -> Column:
    qty = F.trim(_field(QTY_INDEX))
    qty_ok = F.regexp_like(qty, F.lit(INTEGER_PATTERN)) & qty.try_cast("bigint").isNotNull()
    amount_ok = F.lit(True)
    for name in AMOUNT_FIELDS:
        v = F.trim(_field(ORDER_FIELDS.index(name)))
        ok = (v == "") | (F.regexp_like(v, F.lit(AMOUNT_PATTERN)) & v.try_cast("decimal(18,4)").isNotNull())
        amount_ok = amount_ok & ok
    return (F.when(F.col("field_count") != FIELD_COUNT, F.lit("field_count"))
            .when(~qty_ok, F.lit("bad_qty"))
            .when(~amount_ok, F.lit("bad_amount")))


def feed_batch_date(path: Column) -> Column:
    """The batch day of a transaction file: the yyyyMMdd in its name, minus one day."""
    stamp = F.regexp_extract(path, r"(?i)transactionfile([0-9]{8})\.txt$", 1)
    return F.date_sub(F.try_to_date(stamp, "yyyyMMdd"), 1)


def parse_transactions(decoded: DataFrame) -> DataFrame:
    """Every non-empty line: path, line_no, batch_date, reason (null if accepted), field_count, text and the 22 typed fields."""
    cols = []
    for i, name in enumerate(ORDER_FIELDS):
        raw = _field(i)
        if name == "Qty":
            cols.append(F.trim(raw).try_cast("bigint").alias(name))
        elif name in AMOUNT_FIELDS:
            cols.append(F.trim(raw).try_cast("decimal(18,4)").alias(name))
        else:
            cols.append(F.when(raw != "", raw).alias(name))
    return _split(decoded).select("path", "line_no", feed_batch_date(F.col("path")).alias("batch_date"), _reason().alias("reason"), F.col("field_count").cast("int"), "text", *cols)


def scan_transactions(decoded: DataFrame) -> DataFrame:
    """Accepted lines as typed order-line rows: path, line_no, batch_date and the 22 fields."""
    return parse_transactions(decoded).where("reason is null").drop("reason", "field_count", "text")


def quarantine_bad_lines(decoded: DataFrame) -> DataFrame:
    """Non-empty lines the parser rejects, with the first reason that applies."""
    return parse_transactions(decoded).where("reason is not null").select("path", "line_no", "reason", "field_count", "text")
