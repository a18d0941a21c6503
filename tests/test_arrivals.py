"""Arrival of the last file of a batch, and values that end in a line break."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quire.functions.dates import parse_order_date
from quire.plans import jobs
from quire.sources.transactions import quarantine_bad_lines


def test_hours_to_the_last_file(spark, sf0001):
    last = {}
    for r in jobs.latest_feed_file(spark, sf0001).selectExpr("batch_date", "unix_seconds(modification_time) as at").collect():
        last[r.batch_date] = max(last.get(r.batch_date, r.at), r.at)
    epoch = dt.date(1970, 1, 1)
    want = {day: at / 3600 - ((day - epoch).days + 1) * 24 for day, at in last.items()}
    got = {r.batch_date: r.hours for r in jobs.scan_latency(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(abs(got[day] - want[day]) < 0.001 for day in want)


def test_line_breaks_are_no_part_of_numbers_and_dates(spark):
    line = "\t".join(["x"] * 12 + ["5\r", "1", "1", "1"] + ["x"] * 6)
    rows = spark.createDataFrame([("TransactionFile20260407.txt", 1, line)], "path string, line_no bigint, text string")
    assert [r.reason for r in quarantine_bad_lines(rows).collect()] == ["bad_qty"]
    assert spark.createDataFrame([("2026-04-06\n",)], "d string").select(parse_order_date(F.col("d"))).first()[0] is None
