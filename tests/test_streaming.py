"""Streams fed in several landings end where the batch queries over the whole input are."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from quire.plans import jobs
from quire.streaming.ingest import IngestStream, NumberingStream, TransferStream, stream_sources


def _land(src_root: str, dest: str, name: str, parts: list) -> None:
    """Copy a table into ``dest`` as several files, one per mask, landing in that order."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    for i, mask in enumerate(parts(table)):
        pq.write_table(table.filter(mask), os.path.join(dest, f"{name}-{i}.parquet"))


def _by_time(table):
    t = table.column("modification_time")
    cut1, cut2 = pc.quantile(pc.cast(t, "int64"), q=[0.33, 0.66]).to_pylist()
    ts = pc.cast(t, "int64")
    return [pc.less(ts, int(cut1)), pc.and_(pc.greater_equal(ts, int(cut1)), pc.less(ts, int(cut2))),
            pc.greater_equal(ts, int(cut2))]


def _by_line_desc(table):
    n = pc.cast(table.column("line_no"), "int64")
    mid = int(pc.quantile(n, q=[0.5]).to_pylist()[0])
    return [pc.greater_equal(n, mid), pc.less(n, mid)]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_transfer_stream_with_late_files_and_restart(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="quire-landing-")
    state = tempfile.mkdtemp(prefix="quire-stream-")
    _land(sf0001, landing, "stock_moves", _by_line_desc)
    table = pq.read_table(os.path.join(sf0001, "feed_files.parquet"))
    masks = _by_time(table)
    pq.write_table(table.filter(masks[0]), os.path.join(landing, "feed_files-0.parquet"))
    sources = stream_sources(spark, landing, ("stock_moves",))
    first = TransferStream(spark, sources, state_dir=f"{state}/s", out_dir=f"{state}/o", max_files=1)
    first.run()
    for i in (1, 2):
        pq.write_table(table.filter(masks[i]), os.path.join(landing, f"feed_files-{i}.parquet"))
    again = TransferStream(spark, sources, state_dir=f"{state}/s", out_dir=f"{state}/o", max_files=1)
    again.run()
    assert _rows(again.result()) == _rows(jobs.transfer_extract(spark, sf0001))


def test_numbering_stream_revises_numbers(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="quire-landing-")
    state = tempfile.mkdtemp(prefix="quire-stream-")
    _land(sf0001, landing, "order_lines", _by_line_desc)
    _land(sf0001, landing, "feed_files", _by_time)
    job = NumberingStream(spark, stream_sources(spark, landing, ("order_lines",)), state_dir=f"{state}/s",
                          out_dir=f"{state}/o", max_files=1)
    job.run()
    assert _rows(job.result()) == _rows(jobs.number_order_lines(spark, sf0001))


def test_incremental_ingest_equals_nightly(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="quire-landing-")
    state = tempfile.mkdtemp(prefix="quire-stream-")
    _land(sf0001, landing, "feed_files", _by_time)
    job = IngestStream(spark, stream_sources(spark, landing, ()), root=sf0001, state_dir=f"{state}/s",
                       out_dir=f"{state}/o", max_files=1)
    job.run()
    assert _rows(job.result()) == _rows(jobs.nightly_batch(spark, sf0001))


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    """A table may be one file or a folder of part files; both give the batch result."""
    landing = tempfile.mkdtemp(prefix="quire-folders-")
    for name in ("feed_files", "stock_moves"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    assert _rows(jobs.stream_transfer_extract(spark, landing)) == _rows(jobs.transfer_extract(spark, sf0001))
