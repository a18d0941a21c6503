"""Stock movement rules: warehouse classes, ignored activity and transfer routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.config import RULES, Rules
from quire.functions.dates import mmddyy
from quire.functions.text import integer_text

MOVE_FIELDS = ["TutNum", "FileDate", "WHS", "ISBN10", "UPS", "EAN", "Transcode", "Qty", "Each", "Dispcode",
               "Linenum", "Acttype", "FromLoc"]

CLEAN_MOVE_COLUMNS = ["batch_date", "run_date", "path", "line_no"] + MOVE_FIELDS + ["ToLoc", "PONum", "Qtyreq"]


def classify_warehouse(whs, rules: Rules = RULES):
    """Main-site SANs become IPS, the damage SAN DAMAGE, anything else (null too) ING."""
    return (F.when(whs.startswith(rules.main_site_prefix), F.lit("IPS"))
            .when(whs == rules.damage_site, F.lit("DAMAGE"))
            .otherwise(F.lit("ING")))


def clean_movements(moves: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The staged movement table from a batch's selected movement rows.

    Needs ``batch_date`` and ``run_date``.  Routed rows (a non-empty source
    location) get a positive quantity, the requested quantity and a PO number
    stamped with the run date.
    """
    act = F.col("Acttype")
    classified = moves.withColumn("WHS", classify_warehouse(F.col("WHS"), rules)) \
        .where(~F.coalesce(act.isin(*rules.ignored_activity), F.lit(False)))
    whs = F.col("WHS")
    routed = classified.withColumns({
        "FromLoc": (F.when(act.isin(*rules.from_damage_activity), F.lit("DAMAGE"))
                    .when(act.isin(*rules.to_damage_activity), whs)
                    .when(act.isin(*rules.to_main_activity), whs)
                    .otherwise(F.col("FromLoc"))),
        "ToLoc": (F.when(act.isin(*rules.from_damage_activity), whs)
                  .when(act.isin(*rules.to_damage_activity), F.lit("DAMAGE"))
                  .when(act.isin(*rules.to_main_activity), F.lit("ING"))),
    })
    is_routed = F.col("FromLoc").isNotNull() & (F.col("FromLoc") != "")
    with_qty = routed.withColumn("Qty", F.when(is_routed, F.abs(F.col("Qty"))).otherwise(F.col("Qty")))
    stamped = with_qty.withColumns({
        "Qtyreq": F.when(is_routed, F.col("Qty")),
        "PONum": F.when(is_routed, F.concat(F.lit(rules.transfer_po_prefix), mmddyy(F.col("run_date")))),
    })
    return stamped.select(*CLEAN_MOVE_COLUMNS)


def transfer_extract(cleaned: DataFrame) -> DataFrame:
    """Transfers to post: cleaned movements whose source location starts with 'I'."""
    return cleaned.where(F.col("FromLoc").startswith("I")).select(
        "batch_date", "path", "line_no",
        F.col("Linenum").alias("linenum"), F.col("EAN").alias("Ean"), F.col("FromLoc").alias("Fromloc"),
        F.col("ToLoc").alias("Toloc"), "Qty", F.col("PONum").alias("Ponum"), "Qtyreq")


def transfer_upload(extract: DataFrame) -> DataFrame:
    """Sheet Transfer: the extract as text cells with upper-case names."""
    def text(c):
        return F.coalesce(F.col(c), F.lit(""))
    return extract.select(
        "batch_date", "path", "line_no",
        text("linenum").alias("LINENUM"), integer_text(F.col("Ean")).alias("EAN"),
        text("Fromloc").alias("FROMLOC"), text("Toloc").alias("TOLOC"),
        integer_text(F.col("Qty")).alias("QTY"), text("Ponum").alias("PONUM"),
        integer_text(F.col("Qtyreq")).alias("QTYREQ"))
