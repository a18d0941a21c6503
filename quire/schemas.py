"""Schemas of the landed tables, as the positional feed readers type them.

File streams need their schema up front; batch reads check against these.
"""

from __future__ import annotations

from pyspark.sql import types as T

from quire.operators.movements import MOVE_FIELDS
from quire.operators.orders import ORDER_FIELDS
from quire.operators.stock import POSITION_FIELDS

_LONG = {"Qty", "QTY", "EAN", "line_no", "length"}
_MONEY = {"Ext", "Price", "Discount"}


def _field(name: str) -> T.StructField:
    if name in _LONG:
        return T.StructField(name, T.LongType())
    if name in _MONEY:
        return T.StructField(name, T.DecimalType(18, 4))
    return T.StructField(name, T.StringType())


def _feed(fields: list[str]) -> T.StructType:
    return T.StructType([_field("path"), _field("line_no")] + [_field(f) for f in fields])


FEED_FILES = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("modification_time", T.TimestampType()),
                           T.StructField("length", T.LongType())])
ORDER_LINES = _feed(ORDER_FIELDS)
STOCK_MOVES = _feed(MOVE_FIELDS)
STOCK_POSITIONS = _feed(POSITION_FIELDS)
FEED_LINES = T.StructType([_field("path"), _field("line_no"), T.StructField("line", T.BinaryType())])

SCHEMAS: dict[str, T.StructType] = {
    "feed_files": FEED_FILES,
    "order_lines": ORDER_LINES,
    "stock_moves": STOCK_MOVES,
    "stock_positions": STOCK_POSITIONS,
    "feed_lines": FEED_LINES,
}
