"""Data-quality gates: completeness and freshness of the landed feeds, lookup keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT_SPAN, FEEDS, BatchSpan
from quire.sources.landing import batch_calendar


def feed_completeness(selection: DataFrame, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Findings per batch day and feed: 'missing' without a selected file, 'empty' when it has length 0."""
    spark = selection.sparkSession
    expected = batch_calendar(spark, span).select(
        "batch_date", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    joined = expected.join(selection.select("batch_date", "feed", "length"), ["batch_date", "feed"], "left")
    problem = (F.when(F.col("length").isNull(), F.lit("missing"))
               .when(F.col("length") == 0, F.lit("empty")))
    return joined.select("batch_date", "feed", problem.alias("problem")).where(F.col("problem").isNotNull())


def complete_batches(selection: DataFrame, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Batch days of the span with no completeness finding: one row per day."""
    findings = feed_completeness(selection, span).select("batch_date").distinct()
    return batch_calendar(selection.sparkSession, span).join(findings, "batch_date", "left_anti")


def arrival_delay(selection: DataFrame) -> DataFrame:
    """Hours from the start of each batch's run date (00:00 UTC) to the arrival of its last selected file; negative if all came before."""
    start = F.unix_date(F.date_add("batch_date", 1)).cast("bigint") * F.lit(86_400_000_000)
    last = selection.groupBy("batch_date").agg(F.max(F.unix_micros("modification_time")).alias("last"))
    return last.select("batch_date", ((F.col("last") - start) / F.lit(3_600_000_000)).cast("double").alias("hours"))


def feed_freshness(selection: DataFrame, moves: DataFrame, positions: DataFrame, lines: int = 10) -> DataFrame:
    """Stale-date check on the first ``lines`` rows of each selected non-empty stock file.

    A row is stale when its file-date field is not the run date as yyyyMMdd;
    null is stale.  The first rows per file come from a ranked window with a
    limit, which Spark applies inside each map task before the shuffle.
    """
    files = selection.where(F.col("feed").isin("movements", "positions") & (F.col("length") > 0)) \
        .select("batch_date", "feed", "path", "run_date")
    rows = (moves.select("path", "line_no", F.col("FileDate").alias("_date"))
            .unionByName(positions.select("path", "line_no", F.col("Fdate").alias("_date"))))
    picked = rows.join(F.broadcast(files.select("path", "feed", "run_date")), "path", "inner")
    first = Window.partitionBy("path").orderBy("line_no")
    head = picked.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= lines)
    stale = ~F.coalesce(F.col("_date") == F.date_format("run_date", "yyyyMMdd"), F.lit(False))
    counts = head.groupBy("path").agg(F.count(F.lit(1)).alias("lines_checked"),
                                      F.count_if(stale).alias("stale_lines"))
    out = files.join(counts, "path", "left").select(
        "batch_date", "feed", "path",
        F.coalesce(F.col("lines_checked"), F.lit(0)).cast("bigint").alias("lines_checked"),
        F.coalesce(F.col("stale_lines"), F.lit(0)).cast("bigint").alias("stale_lines"))
    return out.withColumn("stale", F.col("stale_lines") > 0)


def _conflicts(df: DataFrame, lookup: str, key, value: str) -> DataFrame:
    return (df.select(key.alias("key"), F.col(value).alias("_v"))
            .groupBy("key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.countDistinct("_v") + F.max(F.col("_v").isNull().cast("int"))).alias("values"))
            .where(F.col("rows") >= 2)
            .select(F.lit(lookup).alias("lookup"), "key", "rows", F.col("values").cast("bigint")))


def lookup_key_conflicts(account_map: DataFrame, item_master: DataFrame, warehouse_stock: DataFrame) -> DataFrame:
    """Lookup keys listed more than once, with how many distinct values they map to (null is one value)."""
    return (_conflicts(account_map, "account_map", F.col("Billto"), "Ssacct")
            .unionByName(_conflicts(item_master, "item_master", F.trim(F.col("ITEMNO")), "DESC"))
            .unionByName(_conflicts(warehouse_stock, "warehouse_stock", F.col("ISBN"), "INGOH")))


def order_date_forms(lines: DataFrame) -> DataFrame:
    """How each order file writes its slash dates: month first, day first, either or mixed.

    Each date has a bit for every order in which it is a calendar date, and a bitwise AND
    over a file leaves the orders that fit all its dates.  ``misread`` counts the dates of a
    day-first file that the rules, which read the month first, would take for another day.
    """
    pdate = F.trim("Pdate")
    month_first, day_first = F.try_to_date(pdate, "M/d/yyyy"), F.try_to_date(pdate, "d/M/yyyy")
    slashes = lines.where(F.regexp_like(pdate, F.lit(r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"))).select("batch_date", "path", month_first.alias("m"), day_first.alias("d"))
    fits = F.when(F.col("m").isNotNull(), 1).otherwise(0) + F.when(F.col("d").isNotNull(), 2).otherwise(0)
    found = slashes.withColumn("fits", fits).where("fits > 0").groupBy("batch_date", "path").agg(
        F.count(F.lit(1)).alias("slash_dates"), F.bit_and("fits").alias("fits"), F.count_if(F.col("m") != F.col("d")).alias("differ"))
    return found.select("batch_date", "path", "slash_dates",
                        F.element_at(F.array(*map(F.lit, ("mixed", "month_first", "day_first", "either"))), F.col("fits") + 1).alias("date_order"),
                        F.when(F.col("fits") == 2, F.col("differ")).otherwise(0).alias("misread"))
