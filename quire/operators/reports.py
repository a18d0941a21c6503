"""Daily inventory and adjustment reports, and the control table that switches them on.

Movement reports pick cleaned movements by activity code and warehouse and
attach titles from the item master; a title listed twice gives two rows, as
the import expects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import pad_right

ITEM_WIDTH = 24
NAME_WIDTH = 50


def attach_titles(moves: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join titles: trimmed ``ITEMNO`` equals the EAN digits; no match gives a null title."""
    titles = items.select(F.trim(F.col("ITEMNO")).alias("_item"), F.col("DESC").alias("TITLE"))
    keyed = moves.withColumn("_item", F.col("EAN").cast("string"))
    return keyed.join(titles, "_item", "left").drop("_item")


def _movement_report(cleaned: DataFrame, items: DataFrame, codes: tuple[str, ...], whs: str | None) -> DataFrame:
    cond = F.col("Acttype").isin(*codes)
    if whs is not None:
        cond = cond & (F.col("WHS") == whs)
    picked = cleaned.where(cond).select("batch_date", "path", "line_no", "Acttype", "WHS", "EAN", "Qty")
    return attach_titles(picked, items)


def _padded_ean():
    return pad_right(F.col("EAN").cast("string"), ITEM_WIDTH)


def adjustment_report(cleaned: DataFrame, items: DataFrame, codes: tuple[str, ...], whs: str | None,
                      item_column: str = "EAN") -> DataFrame:
    """REASONCODE, WHS, padded item, TITLE, QTY for the chosen activity codes and warehouse."""
    rep = _movement_report(cleaned, items, codes, whs)
    return rep.select("batch_date", "path", "line_no", F.col("Acttype").alias("REASONCODE"), "WHS",
                      _padded_ean().alias(item_column), "TITLE", F.col("Qty").alias("QTY"))


def report_cc_ips(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """Cycle-count adjustments at the distributor's main site."""
    return adjustment_report(cleaned, items, ("CC",), "IPS")


def report_cc_ing(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """Cycle-count adjustments at the main warehouse."""
    return adjustment_report(cleaned, items, ("CC",), "ING")


ON_HAND_CODES = ("OH", "KA", "KW")


def report_oh_ips(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """On-hand corrections at the distributor's main site."""
    return adjustment_report(cleaned, items, ON_HAND_CODES, "IPS")


def report_oh_ing(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """On-hand corrections at the main warehouse."""
    return adjustment_report(cleaned, items, ON_HAND_CODES, "ING")


def report_rr(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """RR movements at any warehouse, keyed by ISBN."""
    return adjustment_report(cleaned, items, ("RR",), None, item_column="ISBN")


def report_ti(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """TI movements at any warehouse, with the activity code last."""
    rep = _movement_report(cleaned, items, ("TI",), None)
    return rep.select("batch_date", "path", "line_no", "WHS", _padded_ean().alias("EAN"), "TITLE",
                      F.col("Qty").alias("QTY"), F.col("Acttype").alias("ACTTYPE"))


def movement_report_counts(cleaned: DataFrame, items: DataFrame) -> DataFrame:
    """Rows per batch of the six movement reports, from one pass over the cleaned movements.

    A movement contributes one row per item-master row with its EAN, or one
    row when there is none, exactly as the title join does; items are first
    counted per key, so the join never multiplies movements.
    """
    wanted = sorted({code for codes, _ in MOVEMENT_FILTERS.values() for code in codes})
    per_item = items.groupBy(F.trim(F.col("ITEMNO")).alias("_item")).agg(F.count(F.lit(1)).alias("_n"))
    weighted = (cleaned.where(F.col("Acttype").isin(*wanted)).select("batch_date", "Acttype", "WHS", F.col("EAN").cast("string").alias("_item"))
                .join(per_item, "_item", "left")
                .withColumn("_w", F.coalesce(F.col("_n"), F.lit(1))))
    aggs = []
    for name, spec in REPORTS.items():
        if spec.query == "report_adjustments":
            continue
        codes, whs = MOVEMENT_FILTERS[spec.query]
        cond = F.col("Acttype").isin(*codes)
        if whs is not None:
            cond = cond & (F.col("WHS") == whs)
        aggs.append(F.sum(F.when(cond, F.col("_w")).otherwise(F.lit(0))).alias(name))
    per_batch = weighted.groupBy("batch_date").agg(*aggs)
    cells = [F.struct(F.lit(n).alias("report_name"), F.col(n).cast("bigint").alias("rows"))
             for n, spec in REPORTS.items() if spec.query != "report_adjustments"]
    return (per_batch.select("batch_date", F.explode(F.array(*cells)).alias("c"))
            .select("batch_date", "c.report_name", "c.rows"))


def report_adjustments(numbered: DataFrame, items: DataFrame) -> DataFrame:
    """Sales and return adjustment lines as landed, before any rule, with item-master titles.

    Inner join on ISBN = ITEMNO with trailing spaces ignored on both sides;
    each matching item gives a row.
    """
    adj = numbered.where(F.substring(F.col("Otypesra"), 1, 1).isin("S", "R")).drop("Title")
    titles = items.select(F.rtrim(F.col("ITEMNO")).alias("_item"),
                          F.col("DESC").alias("TITLE"))
    joined = adj.withColumn("_item", F.rtrim(F.col("ISBN"))) \
        .join(titles, "_item", "inner")
    return joined.select(
        "batch_date", "path", "line_no", pad_right(F.col("ISBN"), ITEM_WIDTH).alias("ISBN"), "TITLE",
        "Ordnum", "Otype", "Ponumber", "Otypesra", "Billto", "Billtoname", F.col("Qty").alias("QTY"), "Price",
        F.round(F.col("Ext"), 2).cast("decimal(18,4)").alias("Ext"), "Discount")


@dataclass(frozen=True)
class ReportSpec:
    name: str
    query: str
    header_offset: int
    standard: tuple[str, ...] | None


STANDARD_COLUMNS = ("REASONCODE", "WHS", "EAN", "TITLE", "QTY")

# Activity codes and warehouse (None: any) each movement report selects.
MOVEMENT_FILTERS: dict[str, tuple[tuple[str, ...], str | None]] = {
    "report_cc_ips": (("CC",), "IPS"),
    "report_cc_ing": (("CC",), "ING"),
    "report_oh_ips": (ON_HAND_CODES, "IPS"),
    "report_oh_ing": (ON_HAND_CODES, "ING"),
    "report_rr": (("RR",), None),
    "report_ti": (("TI",), None),
}

# The reports the control table can switch on, with the header offset each
# written report carries.
REPORTS: dict[str, ReportSpec] = {
    "INV_ADJ_CC_IPS": ReportSpec("INV_ADJ_CC_IPS", "report_cc_ips", 0, STANDARD_COLUMNS),
    "INV_ADJ_CC_ING": ReportSpec("INV_ADJ_CC_ING", "report_cc_ing", 0, STANDARD_COLUMNS),
    "INV_ADJ_OH_IPS": ReportSpec("INV_ADJ_OH_IPS", "report_oh_ips", 1, STANDARD_COLUMNS),
    "INV_ADJ_OH_ING": ReportSpec("INV_ADJ_OH_ING", "report_oh_ing", 1, STANDARD_COLUMNS),
    "INV_RR": ReportSpec("INV_RR", "report_rr", 1, ("REASONCODE", "WHS", "ISBN", "TITLE", "QTY")),
    "INV_TI": ReportSpec("INV_TI", "report_ti", 1, None),
    "ADJ_S_R": ReportSpec("ADJ_S_R", "report_adjustments", 1, None),
}


def report_columns(df: DataFrame, spec: ReportSpec) -> list[str]:
    """Written columns: the standard five when the report has them, else its own, batch keys excluded."""
    own = [c for c in df.columns if c not in ("batch_date", "path", "line_no")]
    if spec.standard is not None and all(c in own for c in spec.standard):
        return list(spec.standard)
    return own


def enabled_reports(switches: DataFrame) -> DataFrame:
    """Report names whose control flag is exactly 'X': cut to 50 characters, trimmed, non-empty, distinct."""
    name = F.trim(F.substring(F.col("ReportName"), 1, NAME_WIDTH))
    return (switches.where(F.col("Data") == "X").select(name.alias("report_name"))
            .where(F.col("report_name").isNotNull() & (F.col("report_name") != "")).distinct())


def report_gate(batches: DataFrame, enabled: DataFrame, report_counts: DataFrame) -> DataFrame:
    """Status per batch and enabled report: ok, empty, unknown; 'none' when nothing is enabled.

    ``enabled`` lists the names that are switched on (``report_name``), and
    ``report_counts`` holds (batch_date, report_name, rows) for the known
    reports that have rows; ``batches`` has one row per day.
    """
    known = F.col("report_name").isin(*REPORTS.keys())
    # Every batch is checked for every enabled report: the result has exactly these rows.
    per_batch = (batches.select("batch_date", F.lit(1).alias("_all"))
                 .join(enabled.select("report_name", F.lit(1).alias("_all")), "_all", "left").drop("_all"))
    joined = per_batch.join(report_counts, ["batch_date", "report_name"], "left")
    status = (F.when(F.col("report_name").isNull(), F.lit("none"))
              .when(~known, F.lit("unknown"))
              .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    rows = F.when(F.col("report_name").isNotNull() & known, F.coalesce(F.col("rows"), F.lit(0)))
    return joined.select("batch_date", "report_name", status.alias("status"), rows.cast("bigint").alias("rows"))
