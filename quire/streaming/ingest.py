"""Incremental processing of landing feeds with Structured Streaming.

The landing listing and the feed rows arrive as file streams.  They are read
as one stream of envelopes (kind and one typed struct per table) so one ``foreachBatch``
sees every arrival in order.  Each micro-batch

1. appends what arrived to the landed store, idempotently per epoch;
2. recomputes the selection (newest file per batch and feed) from everything
   landed so far and compares it with the selection before the epoch;
3. recomputes only the batches whose selected file changed or got new rows,
   and overwrites their output partitions.

Outputs are partitioned by batch and source file and read back through the
current selection, so rows of a superseded file drop out without anything
being deleted.  The streaming checkpoint makes a restart resume after the
last finished epoch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.config import DEFAULT_SPAN, BatchSpan
from quire.operators import movements as mv
from quire.operators import quality as qa
from quire.operators.sequencing import number_lines
from quire.plans.daily import DailyRun
from quire.plans.publish import publish_batches
from quire.schemas import SCHEMAS
from quire.session import checkpoint_dir, output_root
from quire.sinks.datasets import read_written
from quire.sources.landing import latest_feed_file, match_feed_files, pin_selection, selected_rows
from quire.sources.tables import FeedStore
from quire.streaming.landed import LandedStore

LISTING = "listing"


def _source_tag(sources: dict) -> str:
    """A short stable name for a set of stream sources, so different landings keep separate state."""
    text = "|".join(f"{k}={v[0]}:{v[1]}" for k, v in sorted(sources.items()))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A file stream of the Parquet files under ``folder``, or of those files and folders in it whose names match ``glob``."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(f"{folder.rstrip('/')}/{glob}" if glob else folder)


def envelope(df: DataFrame, kind: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """One stream's rows as envelopes: ``kind`` plus one typed struct column per kind, the others null.

    Streams of different tables can then be unioned into one query without
    serialising rows to text.
    """
    cols = [F.lit(kind).alias("kind")]
    for name, schema in schemas.items():
        if name == kind:
            cols.append(F.struct(*[F.col(f.name) for f in schema.fields]).alias(name))
        else:
            cols.append(F.lit(None).cast(schema).alias(name))
    return df.select(*cols)


def open_envelopes(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(f"{kind}.*")


def _selection_change(listing_now: DataFrame, listing_before: DataFrame, span: BatchSpan) -> DataFrame:
    """(batch_date, feed) whose selected path differs between the two listings."""
    now = latest_feed_file(match_feed_files(listing_now, span)).select("batch_date", "feed",
                                                                       F.col("path").alias("now"))
    before = latest_feed_file(match_feed_files(listing_before, span)).select("batch_date", "feed",
                                                                             F.col("path").alias("was"))
    joined = now.join(before, ["batch_date", "feed"], "full")
    return joined.where(~F.col("now").eqNullSafe(F.col("was"))).select("batch_date", "feed")


def _paths(selection: DataFrame, feed: str) -> list[str]:
    return [r.path for r in selection.where(F.col("feed") == feed).select("path").collect()]


class StreamJob:
    """Shared plumbing: envelopes in, landed store, selection before and after each epoch."""

    name = "stream"

    def __init__(self, spark: SparkSession, sources: dict[str, tuple[str, str | None, T.StructType]],
                 span: BatchSpan = DEFAULT_SPAN, state_dir: str | None = None, out_dir: str | None = None,
                 max_files: int | None = None):
        self.spark = spark
        self.max_files = max_files
        self.sources = sources
        self.span = span
        tag = _source_tag(sources)
        self.state = state_dir or f"{checkpoint_dir(spark)}/quire-streams/{self.name}-{tag}"
        self.out = out_dir or f"{output_root(spark)}/{self.name}-{tag}"
        self.landed = LandedStore(spark, f"{self.state}/landed")

    def schema(self, kind: str) -> T.StructType:
        return self.sources[kind][2]

    def stream(self) -> DataFrame:
        schemas = {kind: schema for kind, (_, _, schema) in self.sources.items()}
        parts = [envelope(table_stream(self.spark, folder, schema, glob, self.max_files), kind, schemas)
                 for kind, (folder, glob, schema) in self.sources.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(self) -> None:
        query = (self.stream().writeStream.foreachBatch(self._on_batch)
                 .option("checkpointLocation", f"{self.state}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def _on_batch(self, batch: DataFrame, epoch: int) -> None:
        for kind in self.sources:
            rows = open_envelopes(batch, kind)
            self.landed.append(rows, kind, epoch, ("path",) if kind != LISTING else ())
        listing_now = self.landed.read(LISTING, self.schema(LISTING), upto_epoch=epoch)
        listing_before = self.landed.read(LISTING, self.schema(LISTING), before_epoch=epoch)
        self.process(epoch, listing_now, listing_before)

    def touched_batches(self, epoch: int, listing_now: DataFrame, listing_before: DataFrame,
                        row_kinds: tuple[str, ...]) -> DataFrame:
        """Batches whose selection changed or whose selected file got rows in this epoch."""
        changed = _selection_change(listing_now, listing_before, self.span).select("batch_date")
        selection = latest_feed_file(match_feed_files(listing_now, self.span))
        fresh = []
        for kind in row_kinds:
            arrived = self.landed.read(kind, T.StructType([T.StructField("path", T.StringType()),
                                                           T.StructField("_epoch", T.LongType())]))
            paths = arrived.where(F.col("_epoch") == epoch).select("path").distinct()
            fresh.append(selection.join(paths, "path", "left_semi").select("batch_date"))
        out = changed
        for f in fresh:
            out = out.unionByName(f)
        values = [r.batch_date for r in out.distinct().collect()]
        return self.spark.createDataFrame([(d,) for d in sorted(values)], "batch_date date")

    def process(self, epoch: int, listing_now: DataFrame, listing_before: DataFrame) -> None:
        raise NotImplementedError


class TransferStream(StreamJob):
    """Transfers kept current as movement files and rows land."""

    name = "stream_transfer_extract"

    def process(self, epoch, listing_now, listing_before):
        touched = self.touched_batches(epoch, listing_now, listing_before, ("stock_moves",))
        if touched.isEmpty():
            return
        selection = latest_feed_file(match_feed_files(listing_now, self.span)) \
            .join(touched, "batch_date", "left_semi")
        selection = pin_selection(selection, self.span)
        moves = self.landed.read("stock_moves", self.schema("stock_moves"), upto_epoch=epoch)
        rows = selected_rows(moves, selection, "movements", _paths(selection, "movements"))
        extract = mv.transfer_extract(mv.clean_movements(rows))
        extract.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_date", "path").parquet(f"{self.out}/transfer_extract")

    def result(self) -> DataFrame:
        listing = self.landed.read(LISTING, self.schema(LISTING))
        current = latest_feed_file(match_feed_files(listing, self.span)).where(F.col("feed") == "movements")
        cols = ["batch_date", "path", "line_no", "linenum", "Ean", "Fromloc", "Toloc", "Qty", "Ponum", "Qtyreq"]
        written = read_written(self.spark, f"{self.out}/transfer_extract",
                               "batch_date date, path string, line_no bigint, linenum string, Ean bigint, "
                               "Fromloc string, Toloc string, Qty bigint, Ponum string, Qtyreq bigint")
        return written.join(F.broadcast(current.select("batch_date", "path")), ["batch_date", "path"],
                            "left_semi").select(*cols)


class NumberingStream(StreamJob):
    """Order-line numbers kept current as transaction files and lines land."""

    name = "stream_order_numbering"

    def process(self, epoch, listing_now, listing_before):
        touched = self.touched_batches(epoch, listing_now, listing_before, ("order_lines",))
        if touched.isEmpty():
            return
        selection = latest_feed_file(match_feed_files(listing_now, self.span)) \
            .join(touched, "batch_date", "left_semi")
        selection = pin_selection(selection, self.span)
        lines = self.landed.read("order_lines", self.schema("order_lines"), upto_epoch=epoch)
        rows = selected_rows(lines, selection, "transactions", _paths(selection, "transactions")).drop("run_date")
        numbered = number_lines(rows).select("batch_date", "path", "line_no", "Ordnum", "Line_num", "Order_id")
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_date", "path").parquet(f"{self.out}/number_order_lines")

    def result(self) -> DataFrame:
        listing = self.landed.read(LISTING, self.schema(LISTING))
        current = latest_feed_file(match_feed_files(listing, self.span)).where(F.col("feed") == "transactions")
        written = read_written(self.spark, f"{self.out}/number_order_lines",
                               "batch_date date, path string, line_no bigint, Ordnum string, Line_num int, Order_id bigint")
        return written.join(F.broadcast(current.select("batch_date", "path")), ["batch_date", "path"],
                            "left_semi").select("batch_date", "path", "line_no", "Ordnum", "Line_num", "Order_id")


class IngestStream(StreamJob):
    """The nightly outputs kept current as listing entries land.

    Feed rows are read from their tables; the listing decides which batches
    are complete and which selected files changed.
    """

    name = "incremental_ingest"

    def __init__(self, spark, sources, root: str, **kwargs):
        super().__init__(spark, sources, **kwargs)
        self.root = root

    def process(self, epoch, listing_now, listing_before):
        changed = _selection_change(listing_now, listing_before, self.span).select("batch_date").distinct()
        selection = latest_feed_file(match_feed_files(listing_now, self.span))
        complete = qa.complete_batches(selection, self.span)
        redo_values = [r.batch_date for r in complete.join(changed, "batch_date", "left_semi").collect()]
        gone_values = [r.batch_date for r in changed.join(complete, "batch_date", "left_anti").collect()]
        status = self.spark.createDataFrame([(d, True) for d in redo_values] + [(d, False) for d in gone_values],
                                            "batch_date date, published boolean")
        if redo_values or gone_values:
            redo = self.spark.createDataFrame([(d,) for d in sorted(redo_values)], "batch_date date")
            run = DailyRun(FeedStore(self.spark, self.root), self.span, feed_files=listing_now).for_batches(redo)
            publish_batches(run, redo, self.out, cleared=gone_values)
        self.landed.append(status, "batch_status", epoch)

    def result(self) -> DataFrame:
        """Rows per output of the batches whose latest status is published."""
        status = self.landed.read("batch_status", T.StructType([
            T.StructField("batch_date", T.DateType()), T.StructField("published", T.BooleanType()),
            T.StructField("_epoch", T.LongType())]))
        latest = (status.groupBy("batch_date")
                  .agg(F.max_by("published", "_epoch").alias("published"))
                  .where("published").select("batch_date"))
        if latest.isEmpty():
            return self.spark.createDataFrame([], "batch_date date, output string, rows bigint")
        counts = self.spark.read.parquet(f"{self.out}/run_counts")
        return counts.join(F.broadcast(latest), "batch_date", "left_semi").select("batch_date", "output", "rows")


def stream_sources(spark: SparkSession, root: str, kinds: tuple[str, ...]) -> dict:
    out = {LISTING: (root, "feed_files*.parquet", SCHEMAS["feed_files"])}
    for kind in kinds:
        out[kind] = (root, f"{kind}*.parquet", SCHEMAS[kind])
    return out


def stream_transfer_extract(spark: SparkSession, root: str) -> DataFrame:
    """Transfers produced continuously from the listing and movement-row streams under ``root``."""
    job = TransferStream(spark, stream_sources(spark, root, ("stock_moves",)))
    job.run()
    return job.result()


def stream_order_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Line numbers and order ids kept current from the listing and order-line streams under ``root``."""
    job = NumberingStream(spark, stream_sources(spark, root, ("order_lines",)))
    job.run()
    return job.result()


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The nightly outputs kept current from the listing stream under ``root``; rows per output."""
    job = IngestStream(spark, stream_sources(spark, root, ()), root=root)
    job.run()
    return job.result()


