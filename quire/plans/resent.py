"""Rerunning days from the raw text of their re-sent feed files."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT_SPAN, BatchSpan
from quire.plans.daily import DailyRun
from quire.plans.publish import publish_batches
from quire.session import output_root, stage_table
from quire.sinks.datasets import write_batches
from quire.sources.decode import decode_feed_text
from quire.sources.stock_lines import parse_stock_lines
from quire.sources.tables import FeedStore
from quire.sources.transactions import parse_transactions


class ResentStore(FeedStore):
    """The feeds of a folder as its re-sent files give them; lookups as in any run.

    Each raw line is decoded and parsed once; lines that do not parse are kept with
    the reason instead of reaching a feed.
    """

    @cached_property
    def parsed(self) -> dict[str, DataFrame]:
        """All non-empty lines of each feed, accepted or not."""
        lines = self.stock_feed_lines
        found = {"transactions": parse_transactions(decode_feed_text(self.feed_lines)), **{feed: parse_stock_lines(lines, feed) for feed in ("movements", "positions")}}
        return {feed: stage_table(df, feed) for feed, df in found.items()}

    def _accepted(self, feed: str) -> DataFrame:
        return self.parsed[feed].where("reason is null").drop("reason", "field_count", "text", "batch_date")

    @property
    def order_lines(self) -> DataFrame:
        return self._accepted("transactions")

    @property
    def stock_moves(self) -> DataFrame:
        return self._accepted("movements")

    @property
    def stock_positions(self) -> DataFrame:
        return self._accepted("positions")

    @cached_property
    def feed_files(self) -> DataFrame:
        """Every re-sent file, also one without an accepted line.

        Nothing tells which of several files of a day is newer, so all carry one time
        and the smallest path is chosen.
        """
        paths = self.feed_lines.select("path").unionByName(self.stock_feed_lines.select("path")).distinct()
        return stage_table(paths.select("path", F.timestamp_seconds(F.lit(0)).alias("modification_time"), F.lit(1).cast("bigint").alias("length")), "resent_files")

    def rejected(self) -> DataFrame:
        """Lines that do not parse: batch_date, path, line_no, feed, reason, field_count and text."""
        parts = [df.where("reason is not null and batch_date is not null").select("batch_date", "path", "line_no", F.lit(feed).alias("feed"), "reason", "field_count", "text")
                 for feed, df in self.parsed.items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rerun_resent_files(spark: SparkSession, root: str, days: list[date] | None = None, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Rerun every day that has a re-sent file of each feed, or those of ``days``; rows per output.

    The re-sent files take the place of the landed ones, and the day's earlier
    outputs are replaced.  Rejected lines and, for days that lack a feed, the missing
    feeds are written for all re-sent days considered.
    """
    store = ResentStore(spark, root)
    run = DailyRun(store, span)
    sent = sorted(r.batch_date for r in run.all_selected.select("batch_date").distinct().collect())
    considered = [day for day in sent if days is None or day in days]
    out = output_root(spark) + "/nightly"
    mine = F.col("batch_date").isin(considered)
    write_batches(store.rejected().where(mine), f"{out}/rejected_lines", considered)
    write_batches(run.completeness.where(mine), f"{out}/missing_resent_feeds", considered)
    batches = spark.createDataFrame([(r.batch_date,) for r in run.complete.where(mine).select("batch_date").collect()], "batch_date date")
    return publish_batches(run.for_batches(batches), batches, out)
