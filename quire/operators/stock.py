"""Stock: demand on the main warehouse, shortfalls, and the two position extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.config import RULES, Rules

POSITION_FIELDS = ["F1", "Fdate", "San", "ISBN10", "F5", "ISBN", "Invcode", "QTY",
                   "column9", "column10", "column11", "column12", "column13"]
LOCKED_FIELDS = POSITION_FIELDS[:8]


def warehouse_sales(routed: DataFrame) -> DataFrame:
    """Sales lines of a known title that ship from the main warehouse."""
    return routed.where((F.col("doc_type") == "SL") & (F.col("Whs") == "ING") & F.col("ISBN").isNotNull())


def units_on_hand(stock: DataFrame) -> DataFrame:
    """``ISBN`` and ``on_hand``: the smallest of a title's stock counts, cut to whole units."""
    return stock.where("INGOH is not null").groupBy("ISBN").agg(F.min(F.col("INGOH").cast("bigint")).alias("on_hand"))


def warehouse_demand(routed: DataFrame) -> DataFrame:
    """Sold quantity per batch and ISBN over sales lines shipping from the main warehouse.

    The sum is partial-aggregated before the shuffle, so a best-selling title
    costs one row per map task, not one per line.
    """
    return warehouse_sales(routed).groupBy("batch_date", "ISBN").agg(F.sum("Qty").cast("bigint").alias("IPS_Qty"))


def stock_shortfall(demand: DataFrame, on_hand: DataFrame | None) -> DataFrame:
    """Titles whose demand exceeds whole units on hand: ISBN and the (negative) balance.

    Each on-hand row of a title gives its own row.  Titles without stock rows,
    and rows with a null count, are not reported.  Without an on-hand table the
    result is empty.
    """
    if on_hand is None:
        return demand.sparkSession.createDataFrame([], "batch_date date, ISBN string, TOTAL_QTY_ING bigint")
    stock = on_hand.where(F.col("INGOH").isNotNull()).select(
        "ISBN", F.col("INGOH").cast("bigint").alias("_units"))
    joined = demand.join(stock, "ISBN", "inner")
    return (joined.withColumn("TOTAL_QTY_ING", F.col("_units") - F.col("IPS_Qty"))
            .where(F.col("TOTAL_QTY_ING") < 0)
            .select("batch_date", "ISBN", "TOTAL_QTY_ING"))


def locked_stock(positions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Quality-hold positions at the main site: the first eight fields."""
    return (positions.where((F.col("Invcode") == rules.locked_invcode) & (F.col("San") == rules.position_site))
            .select("batch_date", "path", "line_no", *LOCKED_FIELDS))


def in_process_stock(positions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Positions still in process at the main site: all thirteen fields."""
    return (positions.where((F.col("Invcode") == rules.in_process_invcode)
                            & (F.col("San") == rules.position_site))
            .select("batch_date", "path", "line_no", *POSITION_FIELDS))
