"""Planning transfers: which of the distributor's stock covers which order line that the main warehouse can't fill.

Short units and units in supply are numbered from 0 per batch and title, so an
order line and a stock position are intervals on one axis, and they share the units
where their intervals overlap.  An overlap begins where one of the two begins; at each
beginning the latest interval of either kind is looked up, so no two lists are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.config import RULES, Rules
from quire.operators.sequencing import BUCKET_BITS, carry_forward, running_total
from quire.operators.stock import units_on_hand, warehouse_sales

TITLE = ["batch_date", "ISBN"]


def short_lines(routed: DataFrame, stock: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Order lines with units that stock on hand can't fill, as intervals ``first`` to ``last`` (exclusive) of short units.

    Stock fills lines in file order.  Titles without a stock count are left out.
    """
    wanted = warehouse_sales(routed).where("Qty > 0").select(*TITLE, "line_no", "Qty")
    summed = running_total(wanted, TITLE, "line_no", "Qty", "total", bucket_bits).join(units_on_hand(stock), "ISBN")
    last = F.col("total") - F.greatest("on_hand", F.lit(0))
    return summed.select(*TITLE, "line_no", F.greatest(last - F.col("Qty"), F.lit(0)).alias("first"), last.alias("last")).where("last > 0")


def supply_lines(positions: DataFrame, rules: Rules = RULES, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Free stock positions at the distributor's main site as intervals of units, in file order."""
    blocked = F.coalesce(F.col("Invcode").isin(rules.locked_invcode, rules.in_process_invcode), F.lit(False))
    free = positions.where(F.col("San").startswith(rules.main_site_prefix) & (F.col("QTY") > 0) & ~blocked & F.col("ISBN").isNotNull())
    summed = running_total(free.select(*TITLE, "line_no", "QTY"), TITLE, "line_no", "QTY", "last", bucket_bits)
    return summed.select(*TITLE, "line_no", (F.col("last") - F.col("QTY")).alias("first"), "last")


def transfer_allocation(routed: DataFrame, stock: DataFrame, positions: DataFrame, rules: Rules = RULES,
                        bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One row per order line and stock position that share units, with their number; each unit is used once."""
    line = F.struct("line_no", "last")
    none = F.lit(None).cast("struct<line_no:bigint,last:bigint>")
    wanted = short_lines(routed, stock, bucket_bits).select(*TITLE, "first", line.alias("wanted"), none.alias("held"))
    held = supply_lines(positions, rules, bucket_bits).select(*TITLE, "first", none.alias("wanted"), line.alias("held"))
    # Intervals of one kind never begin together, so there is at most one of each at a point.
    points = wanted.unionByName(held).groupBy(*TITLE, "first").agg(F.max("wanted").alias("wanted"), F.max("held").alias("held"))
    current = carry_forward(points, TITLE, ["first"], F.shiftright("first", bucket_bits), ["wanted", "held"]).dropna(subset=["wanted", "held"])
    shared = F.least("wanted.last", "held.last") - F.col("first")
    return (current.select(*TITLE, F.col("wanted.line_no").alias("line_no"), F.col("held.line_no").alias("supply_line_no"), shared.alias("Qty"))
            .where("Qty > 0"))
