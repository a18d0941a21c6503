"""Checks between stock files: stock changes that movements don't explain, and transfers that a newer file corrects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.config import RULES, Rules
from quire.operators.movements import classify_warehouse, clean_movements, transfer_extract


def reconcilable_days(selection: DataFrame) -> DataFrame:
    """Batch days with non-empty position files for the day and the day before, and a non-empty movement file."""
    held = selection.where("length > 0")
    positions = held.where("feed = 'positions'").select("batch_date")
    before = positions.select(F.date_add("batch_date", 1).alias("batch_date"))
    moves = held.where("feed = 'movements'").select("batch_date")
    return positions.join(before, "batch_date", "left_semi").join(moves, "batch_date", "left_semi")


def stock_reconciliation(selection: DataFrame, moves: DataFrame, positions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Titles whose stock changed from one day's position file to the next by other than the day's movements.

    ``selection`` holds at most one file per day and feed, so its days are few and
    broadcast.  A position row closes its own day and opens the next one; rows without
    a numeric item number are left out.
    """
    none = F.lit(0).cast("bigint")
    isbn = F.trim("ISBN")
    opens = F.struct(F.date_add("batch_date", 1).alias("day"), F.col("QTY").alias("opening"), none.alias("closing"))
    closes = F.struct(F.col("batch_date").alias("day"), none.alias("opening"), F.col("QTY").alias("closing"))
    held = (positions.where(F.regexp_like(isbn, F.lit(r"\A[0-9]{1,18}\z")))
            .select(classify_warehouse(F.col("San"), rules).alias("warehouse"), isbn.try_cast("bigint").alias("EAN"), F.inline(F.array(opens, closes)))
            .select(F.col("day").alias("batch_date"), "warehouse", "EAN", "opening", none.alias("moved"), "closing"))
    moved = (moves.where("EAN is not null")
             .select("batch_date", classify_warehouse(F.col("WHS"), rules).alias("warehouse"), "EAN", none.alias("opening"), F.col("Qty").alias("moved"), none.alias("closing")))
    rows = held.unionByName(moved).join(F.broadcast(reconcilable_days(selection)), "batch_date", "left_semi")
    sums = rows.groupBy("batch_date", "warehouse", "EAN").agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("opening", "moved", "closing")])
    return sums.withColumn("unexplained", F.col("closing") - F.col("opening") - F.col("moved")).where("unexplained <> 0")


def replaced_movement_files(matched: DataFrame, selection: DataFrame) -> DataFrame:
    """The first and the selected movement file of each batch where they differ: two rows with ``is_first``."""
    moves = matched.where("feed = 'movements'")
    first = moves.groupBy("batch_date").agg(F.min(F.struct("modification_time", "path")).alias("first"))
    both = (selection.where("feed = 'movements'").join(first, "batch_date").where("path <> first.path")
            .select("batch_date", "run_date", F.inline(F.array(F.struct(F.col("first.path").alias("path"), F.lit(True).alias("is_first")),
                                                               F.struct(F.col("path"), F.lit(False).alias("is_first"))))))
    return both.select("path", "batch_date", "run_date", "is_first")


def transfer_corrections(files: DataFrame, moves: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Transfers to correct where a batch's first movement file was posted before a newer one replaced it.

    ``files`` comes from ``replaced_movement_files``: two rows per batch day at most, so it is broadcast.
    """
    rows = moves.join(F.broadcast(files.drop("is_first")), "path")
    transfers = transfer_extract(clean_movements(rows, rules)).join(F.broadcast(files.select("path", "is_first")), "path")
    none = F.lit(0).cast("bigint")
    sums = transfers.groupBy("batch_date", "Ean", "Fromloc", "Toloc").agg(
        F.sum(F.when(F.col("is_first"), F.col("Qty")).otherwise(none)).alias("first_qty"),
        F.sum(F.when(F.col("is_first"), none).otherwise(F.col("Qty"))).alias("selected_qty"))
    return sums.withColumn("correction", F.col("selected_qty") - F.col("first_qty")).where("correction <> 0")


DOCUMENT_LINE = ["batch_date", "doc_type", "Ordnum", "Billto", "ISBN", "Whs"]


def document_corrections(posted: DataFrame, corrected: DataFrame) -> DataFrame:
    """Quantities and values to correct where a day's documents were imported before its corrected file came.

    Both tables hold routed order lines.  They are summed by document type, order, account,
    title and warehouse, where null is a value of its own; a line that changes its type shows under both.
    """
    def side(routed: DataFrame, name: str, other: str) -> DataFrame:
        qty, ext = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(18,4)")
        return routed.select(*DOCUMENT_LINE, F.col("Qty").alias(f"{name}_qty"), qty.alias(f"{other}_qty"),
                             F.coalesce("Ext", ext).alias(f"{name}_ext"), ext.alias(f"{other}_ext"))

    rows = side(posted, "posted", "corrected").unionByName(side(corrected, "corrected", "posted"))
    sums = rows.groupBy(*DOCUMENT_LINE).agg(*[F.sum(c).alias(c) for c in ("posted_qty", "corrected_qty", "posted_ext", "corrected_ext")])
    return sums.where("posted_qty <> corrected_qty or posted_ext <> corrected_ext")
