"""Hand-derived examples of the order-line and movement rules, end to end through the operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quire.operators import documents as docs
from quire.operators import movements as mv
from quire.operators import orders as od
from quire.operators import stock as st
from quire.operators.sequencing import number_lines

BATCH = dt.date(2025, 3, 11)
RUN = dt.date(2025, 3, 12)
ORDER_SCHEMA = ("batch_date date, path string, line_no bigint, Ordnum string, Otype string, Otypesra string, "
                "Ponumber string, Billto string, Billtoname string, Bcntry string, Shipto string, Shipname string, "
                "ISBN string, Title string, Client string, Qty bigint, Ext decimal(18,4), Price decimal(18,4), "
                "Discount decimal(18,4), Currenttyp string, RettyP string, Linekey string, Ingwhs string, "
                "St_name string, Pdate string")

# (line_no, Ordnum, Otype, Otypesra, Billto, ISBN, Qty, Ext, Price, Discount, RettyP, Ingwhs)
ORDER_ROWS = [
    (1, "B", "Sale", "NO", "000000001", "9780000000001", 2, 20, 10, 0, None, "LV"),
    (2, "A", "Sale", "NO", "000000002", "9780000000001", 0, 0, 10, 0, None, "LV"),
    (3, "B", "Sale", "NO", "000000001", "9780000000002", 1, 0, 10, 40, None, "HH"),
    (4, "A", "Sale", "NO", "000000002", "9780000000001", 5, 50, -10, 0, None, "LV"),
    (5, "C", "Sale", "NO", "000808073", "9780000000002", -1, -10, 10, 0, "3508", "HH"),
    (6, "D", "Sale", "NO", "000000003", "9780000000002", 1, 0, 0, 0, "20", "LV"),
    (7, "E", "Sale", "SA", "000000003", "9780000000002", 1, 10, 10, 0, None, "LV"),
    (8, "F", "Sale", "NO", "000799074", "9780000000002", 1, 10, 10, 0, None, "LV"),
    (9, "G", None, None, "000000004", None, 1, 5, 5, 0, None, "LV"),
    (10, "H", "Sale", "NO", "000000004", "9781462900001", 1, 5, 5, 0, None, "LV"),
]


def _orders(spark):
    rows = []
    for n, ordnum, otype, sra, billto, isbn, qty, ext, price, disc, ret, whs in ORDER_ROWS:
        pdate = "junk" if n == 9 else "2025-03-05"
        rows.append((BATCH, "TransactionFile20250312.txt", n, ordnum, otype, sra, f"PO{n}", billto, "name", "US",
                     "000000005", "ship", isbn, "title", "client", qty, Decimal(ext), Decimal(price), Decimal(disc),
                     "USD", ret, "k", whs, "st", pdate))
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _routed(spark):
    xref = spark.createDataFrame([("000000005", "X5")], "Billto string, Ssacct string")
    return od.route_lines(od.clean_lines(od.screen_lines(number_lines(_orders(spark)), xref)))


def test_order_lines_example(spark):
    routed = {r.line_no: r for r in _routed(spark).collect()}
    assert sorted(routed) == [1, 3, 4, 5, 6, 9]
    want = {
        1: (6300, 1, "SL", "000000001", "ING", "TRANSFILE_030525"),
        3: (6300, 2, "RV", "000000001", "IPS", "TRANSFILEREV_030525"),
        4: (6301, 2, "SL", "000000002", "ING", "TRANSFILE_030525"),
        5: (6302, 1, "CR", "X5", "IPS", None),
        6: (6303, 1, "RV", "000000003", "DAMAGE", "TRANSFILEREV_030525"),
        9: (6306, 1, "SL", "000000004", "ING", None),
    }
    for n, (oid, line, kind, billto, whs, tag) in want.items():
        r = routed[n]
        assert (r.Order_id, r.Line_num, r.doc_type, r.Billto, r.Whs, r.Traninfo) == (oid, line, kind, billto, whs, tag)
    assert routed[4].Price == Decimal(10)
    assert routed[5].Crossref == "X"


def test_order_documents_example(spark):
    routed = _routed(spark)
    sales = {r.ORDUNIQ: r for r in docs.sales_header(routed).collect()}
    assert sorted(sales) == [6300, 6306]
    assert sales[6300].ORDNUMBER == "BI" and sales[6300].ORDDATE == "3/5/2025"
    assert sales[6306].ORDDATE is None
    assert docs.review_header(routed).select("ORDUNIQ").collect()[0].ORDUNIQ == 6303
    credit = docs.credit_detail(routed).collect()
    assert [(r.CRDUNIQ, r.LOCATION, r.QTYRETURN) for r in credit] == [(6302, "DAMAGE", -1)]
    headerless = {(r.doc_type, r.Order_id) for r in docs.headerless_documents(routed).collect()}
    assert headerless == {("RV", 6300), ("SL", 6301)}


def test_shortfall_example(spark):
    on_hand = spark.createDataFrame([("9780000000001", Decimal("4.7"))], "ISBN string, INGOH decimal(18,4)")
    rows = st.stock_shortfall(st.warehouse_demand(_routed(spark)), on_hand).collect()
    assert [(r.ISBN, r.TOTAL_QTY_ING) for r in rows] == [("9780000000001", -3)]


# (WHS, Acttype, Qty, FromLoc) in; (WHS, FromLoc, ToLoc, Qty, in extract) out.
MOVES = [
    (("631760X", "TC", -4, None), ("IPS", "IPS", "ING", 4, True)),
    (("1697978", "TD", 3, None), ("ING", "ING", "ING", 3, True)),
    (("6317601", "DT", -2, None), ("IPS", "IPS", "DAMAGE", 2, True)),
    (("631760X", "HS", -1, None), ("IPS", "DAMAGE", "IPS", 1, False)),
    (("6318681", "TC", 5, None), ("DAMAGE", "DAMAGE", "ING", 5, False)),
    (("631760X", "CC", -7, None), ("IPS", None, None, -7, False)),
    (("1697978", "ZZ", -6, "IXX"), ("ING", "IXX", None, 6, True)),
    (("1697978", "SS", 1, None), None),
    (("1697978", None, 2, ""), ("ING", "", None, 2, False)),
]


def test_movements_example(spark):
    rows = [(BATCH, RUN, "0312A.CDT", i, "t", "20250312", whs, "i10", "u", 9780000000001, "tc", qty, "e", "d",
             str(i), act, loc) for i, ((whs, act, qty, loc), _) in enumerate(MOVES)]
    df = spark.createDataFrame(rows, "batch_date date, run_date date, path string, line_no bigint, TutNum string, "
                                     "FileDate string, WHS string, ISBN10 string, UPS string, EAN bigint, "
                                     "Transcode string, Qty bigint, Each string, Dispcode string, Linenum string, "
                                     "Acttype string, FromLoc string")
    cleaned = {r.line_no: r for r in mv.clean_movements(df).collect()}
    extract = {r.line_no for r in mv.transfer_extract(mv.clean_movements(df)).collect()}
    for i, (_, out) in enumerate(MOVES):
        if out is None:
            assert i not in cleaned
            continue
        whs, src, dst, qty, posted = out
        r = cleaned[i]
        assert (r.WHS, r.FromLoc, r.ToLoc, r.Qty) == (whs, src, dst, qty)
        routed = src not in (None, "")
        assert (r.PONum == "IPS_TRANS_031225") == routed and (r.Qtyreq == qty if routed else r.Qtyreq is None)
        assert (i in extract) == posted
    upload = mv.transfer_upload(mv.transfer_extract(mv.clean_movements(df)))
    assert {r.QTY for r in upload.collect()} == {"4", "3", "2", "6"}
    assert upload.where(F.col("TOLOC") == "").count() == 1
