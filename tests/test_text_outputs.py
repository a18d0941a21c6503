"""Text outputs rebuilt in plain Python from the rows they render."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from decimal import Decimal

from quire.operators.orders import ORDER_FIELDS
from quire.plans import jobs
from quire.sources.tables import FeedStore


def _plain(v) -> str:
    if v is None:
        return ""
    if isinstance(v, Decimal):
        text = format(v, "f")
        return text.rstrip("0").rstrip(".") if "." in text else text
    return str(v)


def test_numbered_feed_text(spark, odd_dir):
    numbered = jobs.number_order_lines(spark, odd_dir)
    lines = FeedStore(spark, odd_dir).order_lines
    joined = numbered.select("path", "line_no", "Line_num", "Order_id").join(lines, ["path", "line_no"])
    want = {(r.path, r.line_no): "\t".join(_plain(r[f]) for f in ORDER_FIELDS + ["Line_num", "Order_id"])
            for r in joined.collect()}
    got = {(r.path, r.line_no): r.text for r in jobs.numbered_feed_text(spark, odd_dir).collect()}
    assert got == want


def test_render_sheet_text(spark, sf001):
    detail = {(r.batch_date, r.ORDUNIQ, r.LINENUM): r for r in jobs.sales_detail(spark, sf001).collect()}
    rendered = jobs.render_sheet_text(spark, sf001).collect()
    assert len(rendered) == len(detail)
    for r in rendered:
        d = detail[(r.batch_date, int(r.ORDUNIQ), int(r.LINENUM))]
        assert r.PRIUNTPRC == ("" if d.PRIUNTPRC is None else repr(float(d.PRIUNTPRC)))
        assert r.DISCPER == ("" if d.DISCPER is None else repr(float(d.DISCPER)))
        assert r.QTYORDERED == _plain(d.QTYORDERED) and r.ITEM == (d.ITEM or "")


def _csv_lines(rows, columns, header):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    lines = []
    if header:
        lines.append(",".join(columns))
    for r in rows:
        out.seek(0)
        out.truncate()
        writer.writerow([_plain(r[c]) for c in columns])
        lines.append(out.getvalue()[:-1])
    return lines


def test_delimited_extract_text(spark, odd_dir):
    selected = jobs.latest_feed_file(spark, odd_dir).collect()
    batches = defaultdict(set)
    for r in selected:
        batches[r.feed].add(r.batch_date)
    specs = [
        ("Transfer.csv", jobs.transfer_extract, ["linenum", "Ean", "Fromloc", "Toloc", "Qty", "Ponum", "Qtyreq"],
         True, "movements", ("line_no",)),
        ("ING_Transfers.csv", jobs.stock_shortfall, ["ISBN", "TOTAL_QTY_ING"], True, "transactions",
         ("ISBN", "TOTAL_QTY_ING")),
        ("LOCKEDT.TXT", jobs.locked_stock, ["F1", "Fdate", "San", "ISBN10", "F5", "ISBN", "Invcode", "QTY"], False,
         "positions", ("line_no",)),
        ("INPRO.TXT", jobs.in_process_stock, ["F1", "Fdate", "San", "ISBN10", "F5", "ISBN", "Invcode", "QTY",
                                              "column9", "column10", "column11", "column12", "column13"],
         True, "positions", ("line_no",)),
    ]
    want = {}
    for name, query, columns, header, feed, order in specs:
        per_batch = defaultdict(list)
        for r in query(spark, odd_dir).collect():
            per_batch[r.batch_date].append(r)
        for batch in batches[feed]:
            rows = sorted(per_batch.get(batch, []), key=lambda r: tuple(r[c] for c in order))
            for i, text in enumerate(_csv_lines(rows, columns, header)):
                want[(batch, name, i + 1)] = text
    got = {(r.batch_date, r.file, r.line): r.text for r in jobs.delimited_extract_text(spark, odd_dir).collect()}
    assert got == want
