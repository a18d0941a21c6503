"""The landing listing: which file belongs to which feed and batch.

For batch day d the files carry the run date f = d + 1:
``TransactionFile<yyyyMMdd(f)>.txt`` for order lines, ``<MMdd(f)>????.CDT`` for
stock movements and ``<MMdd(f)>????.CDP`` for stock positions, ASCII case
ignored.  The newest matching file of a batch and feed is the one every later
step reads.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT_SPAN, FEEDS, BatchSpan
from quire.functions.text import ascii_lower

STANDARD_NAMES = {
    "transactions": "IPS_DALY.txt",
    "movements": "IPS_INV.CDT",
    "positions": "Locked.CDP",
}


def batch_calendar(spark: SparkSession, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """One row per batch day of the span: batch_date, run_date and batch_label.

    Its size is the number of days in the span, never the data volume.
    """
    days = spark.range(span.days).select(
        F.date_add(F.lit(span.first), F.col("id").cast("int")).alias("batch_date"))
    return days.select(
        "batch_date",
        F.date_add("batch_date", 1).alias("run_date"),
        F.date_format("batch_date", "MMddyyyy").alias("batch_label"),
    )


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _name_keys(name: Column) -> tuple[Column, Column]:
    """The feed a name could belong to and the run-date text it carries."""
    low = ascii_lower(name)
    is_tx = (F.length(name) == 27) & low.startswith("transactionfile") & low.endswith(".txt")
    stock_ext = F.substring(low, 9, 4)
    is_stock = (F.length(name) == 12) & stock_ext.isin(".cdt", ".cdp")
    feed = (F.when(is_tx, F.lit("transactions"))
            .when(is_stock & (stock_ext == ".cdt"), F.lit("movements"))
            .when(is_stock & (stock_ext == ".cdp"), F.lit("positions")))
    key = (F.when(is_tx, F.substring(name, 16, 8))
           .when(is_stock, F.substring(name, 1, 4)))
    return feed, key


def _run_date(feed: Column, key: Column, span: BatchSpan) -> Column:
    """The run date a name's date text stands for, if it falls on a run date of the span.

    Transaction names carry yyyyMMdd.  Stock names carry only MMdd; a span is
    shorter than a year, so at most one of the (at most two) calendar years its
    run dates touch gives a run date inside it.
    """
    first_run, last_run = span.first + timedelta(days=1), span.last + timedelta(days=1)

    def in_span(d: Column) -> Column:
        return F.when((d >= F.lit(first_run)) & (d <= F.lit(last_run)), d)

    tx_date = F.when(F.regexp_like(key, F.lit("^[0-9]{8}$")), F.try_to_date(key, "yyyyMMdd"))
    stock_dates = [F.when(F.regexp_like(key, F.lit("^[0-9]{4}$")),
                          F.try_to_date(F.concat(F.lit(str(year)), key), "yyyyMMdd"))
                   for year in sorted({first_run.year, last_run.year})]
    stock_date = F.coalesce(*[in_span(d) for d in stock_dates])
    return F.when(feed == "transactions", in_span(tx_date)).otherwise(stock_date)


def match_feed_files(listing: DataFrame, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Tag each listed file with its feed and batch; unmatched files are left out.

    The run date is read from the name and kept when it is a run date of the span.
    Name parts and date come out of one-element explodes, so the optimizer does not
    copy their long expressions into every later use.
    """
    feed, key = _name_keys(file_name(F.col("path")))
    parts = F.explode(F.array(F.struct(feed.alias("feed"), key.alias("key")))).alias("name")
    tagged = listing.select("path", "modification_time", "length", parts).where(F.col("name.feed").isNotNull())
    run_date = F.explode(F.array(_run_date(F.col("name.feed"), F.col("name.key"), span))).alias("run_date")
    dated = tagged.select("path", "modification_time", "length", F.col("name.feed").alias("feed"), run_date) \
        .where(F.col("run_date").isNotNull())
    return dated.select("path", "feed", F.date_sub("run_date", 1).alias("batch_date"), "run_date",
                        F.date_format(F.date_sub("run_date", 1), "MMddyyyy").alias("batch_label"),
                        "modification_time", "length")


def latest_feed_file(matched: DataFrame) -> DataFrame:
    """The chosen file per batch and feed: newest modification time, ties to the smallest path.

    Zero-length files compete like any other.  ``candidates`` counts the matches.
    """
    order_key = F.struct((-F.unix_micros("modification_time")).alias("t"), F.col("path").alias("p"))
    chosen = F.min_by(F.struct("path", "modification_time", "length", "run_date"), order_key)
    return (matched.groupBy("batch_date", "feed")
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("candidates"))
            .select("batch_date", "feed", "c.path", "c.modification_time", "c.length", "c.run_date",
                    "candidates"))


def selected_files(listing: DataFrame, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """latest_feed_file straight from a listing."""
    return latest_feed_file(match_feed_files(listing, span))


def pin_selection(selection: DataFrame, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Read a selection once on the driver and rebuild it as a literal table.

    A selection has at most one row per batch day and feed, so it never holds
    more than three rows per day of the span, whatever the data volume.  As a
    literal it is planned once, broadcast for free, and its paths can be
    pushed into the feed scans.
    """
    limit = len(FEEDS) * span.days
    rows = selection.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("a selection has at most one file per batch day and feed")
    return selection.sparkSession.createDataFrame(rows, selection.schema)


def selected_rows(feed_rows: DataFrame, selection: DataFrame, feed: str,
                  paths: list[str] | None = None) -> DataFrame:
    """Rows of a feed table that belong to each batch's selected file, with the batch keys.

    The selection holds at most one row per batch day and feed, so its size is
    bounded by the span, not the data, and it is broadcast.  ``paths``, when
    given, is pushed into the scan so only the selected files are read.
    """
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    sel = selection.where(F.col("feed") == feed).select("path", "batch_date", "run_date")
    rows = feed_rows if paths is None else feed_rows.where(F.col("path").isin(paths))
    return rows.join(F.broadcast(sel), "path", "inner")


def listing_before(listing: DataFrame, cutoff: datetime) -> DataFrame:
    return listing.where(F.col("modification_time") <= F.lit(cutoff))


def batches_to_rerun(listing: DataFrame, cutoff: datetime, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Batch feeds whose chosen file differs once files listed after ``cutoff`` count.

    Every match before the cut-off is also a match after it, so the later
    choice is left-joined to the earlier one.
    """
    after = selected_files(listing, span).select("batch_date", "feed", F.col("path").alias("path_after"))
    before = selected_files(listing_before(listing, cutoff), span) \
        .select("batch_date", "feed", F.col("path").alias("path_before"))
    joined = after.join(before, ["batch_date", "feed"], "left")
    return (joined.where(F.col("path_before").isNull() | (F.col("path_before") != F.col("path_after")))
            .select("batch_date", "feed", "path_before", "path_after"))
