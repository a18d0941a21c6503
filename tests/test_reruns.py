"""Reruns replace their batches, and written sheets match their manifest."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from quire.plans.publish import _sheet_task

DAYS = [dt.date(2026, 4, 6), dt.date(2026, 4, 7)]


def _rows(spark, path, fmt="parquet"):
    return sorted(tuple(r) for r in spark.read.format(fmt).load(path).collect())


def test_sheets_sort_by_number(spark):
    path = tempfile.mkdtemp(prefix="quire-sheet-") + "/Order_Details"
    rows = [(DAYS[0], order, line) for order in (9995, 10000, 9999) for line in (10, 9, 2)]
    df = spark.createDataFrame(rows, "batch_date date, ORDUNIQ bigint, LINENUM int")
    _sheet_task(df, "Order_Details", path, DAYS)()
    written = [(r.ORDUNIQ, r.LINENUM) for r in spark.read.parquet(path).collect()]
    assert written == [(str(a), str(b)) for _, a, b in sorted(rows)]
