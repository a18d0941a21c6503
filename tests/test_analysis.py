"""Worked examples of the questions asked about a run of batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quire.operators import analysis as an
from quire.plans import jobs

D = [dt.date(2026, 5, 4) + dt.timedelta(days=i) for i in range(3)]


def test_late_lines(spark):
    rows = [(D[0], "a", 1, "X", 7), (D[1], "b", 1, "X", 3), (D[2], "c", 1, "X", 5), (D[2], "c", 2, None, 6), (D[1], "b", 2, "x", 4)]
    df = spark.createDataFrame(rows, "batch_date date, path string, line_no bigint, Ordnum string, Order_id bigint").selectExpr("*", "'i' as ISBN", "1L as Qty")
    got = {(r.path, r.line_no): (r.first_batch_date, r.first_order_id) for r in an.late_order_lines(df).collect()}
    assert got == {("b", 1): (D[0], 7), ("c", 1): (D[0], 7)}


def test_return_rate(spark):
    rows = [(D[0], "A", "CR", -2, Decimal("-5.5")), (D[0], "A", "SL", 8, Decimal("1")), (D[0], "A", "RV", 9, None), (D[0], None, "CR", -1, None)]
    df = spark.createDataFrame(rows, "batch_date date, Billto string, doc_type string, Qty bigint, Ext decimal(18,4)")
    got = {r.Billto: (r.returned_qty, float(r.credit_value), r.sold_qty, r.return_rate) for r in an.return_rate_by_account(df).collect()}
    assert got == {"A": (2, 5.5, 8, 0.25), None: (1, 0.0, 0, None)}


def test_cover_uses_the_smallest_count(spark):
    demand = spark.createDataFrame([("A", 6), ("A", 4), ("B", 1), ("C", 0)], "ISBN string, IPS_Qty bigint")
    stock = spark.createDataFrame([("A", "7.9"), ("A", "20"), ("B", "-3"), ("C", "1"), ("B", None)], "ISBN string, n string").selectExpr("ISBN", "cast(n as decimal(18,4)) as INGOH")
    got = {r.ISBN: (r.sold, r.on_hand, r.days_of_cover) for r in an.days_of_cover(demand, stock, 20).collect()}
    assert got == {"A": (10, 7, 14.0), "B": (1, -3, 0.0)}


def test_repeated_lines_match_a_loop(spark, sf0001):
    lines = sorted(jobs._run(spark, sf0001).order_rows.collect(), key=lambda r: (r.batch_date, r.line_no))
    seen, want = {}, {}
    for r in lines:
        fields = tuple(v for k, v in r.asDict().items() if k not in ("path", "line_no", "batch_date"))
        if fields in seen:
            want[r.path, r.line_no] = seen[fields]
        seen.setdefault(fields, (r.batch_date, r.line_no))
    got = {(r.path, r.line_no): (r.first_batch_date, r.first_line_no) for r in jobs.repeated_order_lines(spark, sf0001).collect()}
    assert got == want


def test_jobs_run_and_companion_sheets_are_complete(spark, sf0001):
    assert {r.ISBN for r in jobs.days_of_cover(spark, sf0001).collect()}
    assert all(r.batch_date > r.first_batch_date for r in jobs.late_order_lines(spark, sf0001).collect())
    columns = jobs.credit_companion_sheets(spark, sf0001).groupBy("batch_date").count().collect()
    assert {r["count"] for r in columns} == {6 + 9 + 5 + 19 + 20}
