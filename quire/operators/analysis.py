"""Questions about a run of batches: late and repeated order lines, returns and credits by account, demand and stock over days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.orders import ORDER_FIELDS
from quire.operators.sequencing import BUCKET_BITS, carry_forward
from quire.operators.stock import units_on_hand


def late_order_lines(numbered: DataFrame) -> DataFrame:
    """Lines whose order number already came in an earlier batch, with that batch and the order's id there.

    Such lines become a second document of the same order.  Lines without an order
    number are never late.
    """
    orders = numbered.where("Ordnum is not null").groupBy("Ordnum").agg(F.min(F.struct("batch_date", "Order_id")).alias("first"))
    first = orders.select("Ordnum", F.col("first.batch_date").alias("first_batch_date"), F.col("first.Order_id").alias("first_order_id"))
    return (numbered.select("batch_date", "path", "line_no", "Ordnum", "ISBN", "Qty", "Order_id").join(first, "Ordnum")
            .where("batch_date > first_batch_date")
            .select("batch_date", "path", "line_no", "Ordnum", "ISBN", "Qty", "Order_id", "first_batch_date", "first_order_id"))


def repeated_order_lines(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Lines equal in all fields to an earlier one, with the first of their kind and the document they go to.

    They would be billed or credited twice.  ``doc_type`` is null if the rules drop the line.
    """
    fields = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    keyed = lines.select("batch_date", "path", "line_no", F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256).alias("content"))
    first = keyed.groupBy("content").agg(F.min(F.struct("batch_date", "line_no")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = keyed.join(first, "content").where(F.struct("batch_date", "line_no") > F.col("first"))
    return (later.join(routed.select("path", "line_no", "doc_type"), ["path", "line_no"], "left")
            .select("batch_date", "path", "line_no", F.col("first.batch_date").alias("first_batch_date"),
                    F.col("first.line_no").alias("first_line_no"), "doc_type"))


def return_rate_by_account(routed: DataFrame) -> DataFrame:
    """Returned against sold quantity per batch and billing account, and the credit value; review copies don't count."""
    credit, sale = F.col("doc_type") == "CR", F.col("doc_type") == "SL"
    sums = routed.where(credit | sale).groupBy("batch_date", "Billto").agg(
        F.sum(F.when(credit, F.abs("Qty")).otherwise(0)).cast("bigint").alias("returned_qty"),
        F.sum(F.when(credit, F.coalesce(F.abs("Ext"), F.lit(0))).otherwise(0)).cast("decimal(28,4)").alias("credit_value"),
        F.sum(F.when(sale, F.col("Qty")).otherwise(0)).cast("bigint").alias("sold_qty"))
    return sums.withColumn("return_rate", F.when(F.col("sold_qty") > 0, F.col("returned_qty") / F.col("sold_qty")))


def days_of_cover(demand: DataFrame, stock: DataFrame, days: int) -> DataFrame:
    """How many days each title's stock lasts at the demand of the last ``days`` delivered days.

    Of several stock counts for a title the smallest is used, cut to whole units.
    """
    sold = demand.groupBy("ISBN").agg(F.sum("IPS_Qty").cast("bigint").alias("sold")).where("sold > 0")
    cover = F.greatest("on_hand", F.lit(0)).cast("double") * days / F.col("sold")
    return sold.join(units_on_hand(stock), "ISBN").select("ISBN", "sold", "on_hand", cover.alias("days_of_cover"))


# Days of the recent window, the batch's own included, and of the window before it.
RECENT_DAYS, EARLIER_DAYS = 7, 28


def demand_trend(demand: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each title's daily demand in the week up to a batch against the four weeks before.

    ``deliveries`` holds the selected order file of each batch day, at most one a day.
    Days without a file or with an empty one don't count as days without sales.
    """
    day = F.unix_date("batch_date")
    spans = {"recent": (1 - RECENT_DAYS, 0), "earlier": (1 - RECENT_DAYS - EARLIER_DAYS, -RECENT_DAYS)}

    def windows(key: str) -> dict:
        return {name: Window.partitionBy(key).orderBy(day).rangeBetween(*span) for name, span in spans.items()}

    days = deliveries.select("batch_date", *[F.count_if(F.col("length") > 0).over(w).alias(f"{name}_days") for name, w in windows("feed").items()])
    sums = demand.select("batch_date", "ISBN", *[F.coalesce(F.sum("IPS_Qty").over(w), F.lit(0)).alias(f"{name}_qty") for name, w in windows("ISBN").items()])
    trend = F.when((F.col("earlier_qty") > 0) & (F.col("recent_days") > 0) & (F.col("earlier_days") > 0),
                   (F.col("recent_qty") / F.col("recent_days")) / (F.col("earlier_qty") / F.col("earlier_days")))
    return (sums.join(F.broadcast(days), "batch_date")
            .select("batch_date", "ISBN", "recent_qty", "recent_days", "earlier_qty", "earlier_days", trend.alias("trend")))


def stuck_stock(held: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stretches of successive file days on which a title stayed on hold or in process.

    ``held`` holds the position rows with such a code, ``deliveries`` the selected position
    file of each batch day, at most one a day.  Days without a file neither end a stretch nor count.
    """
    by_day = Window.partitionBy("feed").orderBy("batch_date")
    days = deliveries.where("length > 0").select("batch_date", F.row_number().over(by_day).alias("day"), F.count(F.lit(1)).over(Window.partitionBy("feed")).alias("days"))
    rows = (held.where("QTY > 0 and ISBN is not null").groupBy("ISBN", "Invcode", "batch_date").agg(F.sum("QTY").alias("qty"))
            .join(F.broadcast(days), "batch_date"))
    # Along a stretch the file day and the row's place grow together.
    place = F.row_number().over(Window.partitionBy("ISBN", "Invcode").orderBy("day"))
    return (rows.withColumn("stretch", F.col("day") - place).groupBy("ISBN", "Invcode", "stretch")
            .agg(F.min("batch_date").alias("first_date"), F.max("batch_date").alias("last_date"), F.count(F.lit(1)).alias("file_days"),
                 F.max_by("qty", "day").alias("last_qty"), (F.max("day") == F.max("days")).alias("still_held"))
            .drop("stretch"))


def overpaid_credits(routed: DataFrame) -> DataFrame:
    """Credit lines that refund more per copy than the account last paid for the title in the same currency.

    The sale compared is the latest one before the credit.  Lines are sorted by account, title
    and currency in parts of one batch and 2^16 line positions, so a busy account spreads over tasks.
    """
    keys, place = ["Billto", "ISBN", "Currenttyp"], ["batch_date", "line_no"]
    sale = F.when((F.col("doc_type") == "SL") & (F.col("Qty") > 0) & (F.col("Ext") > 0), F.struct(*place, "Qty", "Ext"))
    credit = F.col("doc_type") == "CR"
    lines = routed.dropna(subset=keys).withColumn("sale", sale).where(credit | F.col("sale").isNotNull())
    lines = lines.select(*keys, *place, "path", "doc_type", "Qty", "Ext", "sale")
    bucket = F.struct("batch_date", F.shiftright("line_no", BUCKET_BITS))
    found = carry_forward(lines, keys, place, bucket, ["sale"]).where(credit & F.col("sale").isNotNull())
    copies = F.col("sale.Qty").cast("decimal(15,0)")
    excess = F.abs("Ext") * copies - F.abs("Qty").cast("decimal(15,0)") * F.col("sale.Ext")
    # Whole cents, halves rounded up, from exact products: a rounded quotient could be rounded twice.
    cents = F.expr("(200 * excess + copies) div (2 * copies)").cast("decimal(16,0)")
    return (found.withColumns({"copies": copies, "excess": excess}).where("excess > 0").withColumn("cents", cents).where("cents > 0")
            .select(*place[:1], "path", "line_no", "Billto", "ISBN", F.col("sale.batch_date").alias("sale_batch_date"), F.col("sale.line_no").alias("sale_line_no"),
                    (F.col("cents") / 100).cast("decimal(18,2)").alias("overpaid")))
