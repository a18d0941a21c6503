"""Transfers, trends, held stock, credits and raw numbering against plain Python over the smallest tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from quire.operators import allocation
from quire.operators.items import near_item_numbers
from quire.operators.quality import order_date_forms
from quire.operators.reconciliation import document_corrections
from quire.plans import jobs
from quire.plans.daily import DailyRun
from quire.sources.decode import decode_replacing

DAY = dt.timedelta(days=1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _deliveries(run, feed):
    return sorted(r.batch_date for r in run.all_selected.collect() if r.feed == feed and r.length > 0)


def _on_hand(run):
    counts = defaultdict(list)
    for r in run.store.warehouse_stock.collect():
        if r.INGOH is not None:
            counts[r.ISBN].append(int(r.INGOH))
    return {isbn: min(found) for isbn, found in counts.items()}


def test_each_short_unit_takes_the_next_unit_in_supply(spark, sf001):
    run = DailyRun.open(spark, sf001)
    on_hand, wanted, held = _on_hand(run), defaultdict(list), defaultdict(list)
    for r in sorted(run.routed_unnumbered.where("doc_type = 'SL' and Whs = 'ING' and Qty > 0").collect(), key=lambda r: r.line_no):
        wanted[r.batch_date, r.ISBN] += [r.line_no] * r.Qty
    for r in sorted(run.position_rows.where("QTY > 0").collect(), key=lambda r: r.line_no):
        if (r.San or "").startswith("631760") and r.Invcode not in ("QH", "OP"):
            held[r.batch_date, r.ISBN] += [r.line_no] * r.QTY
    want = defaultdict(int)
    for (day, isbn), lines in wanted.items():
        if isbn in on_hand:
            for line, supply in zip(lines[max(on_hand[isbn], 0):], held[day, isbn]):
                want[day, isbn, line, supply] += 1
    expected = sorted(((*k, n) for k, n in want.items()), key=repr)
    assert expected
    assert _rows(jobs.transfer_allocation(spark, sf001)) == expected
    narrow = allocation.transfer_allocation(run.routed_unnumbered, run.store.warehouse_stock, run.position_rows, bucket_bits=1)
    assert _rows(narrow) == expected


def test_demand_trend_counts_days_with_a_file(spark, sf0001):
    run = DailyRun.open(spark, sf0001)
    sold = {(r.batch_date, r.ISBN): r.IPS_Qty for r in run.warehouse_demand().collect()}
    files = _deliveries(run, "transactions")
    want = []
    for day, isbn in sold:
        spans = [[day - i * DAY for i in range(7)], [day - i * DAY for i in range(7, 35)]]
        (rq, rd), (eq, ed) = [(sum(sold.get((d, isbn), 0) for d in span), sum(d in span for d in files)) for span in spans]
        want.append((day, isbn, rq, rd, eq, ed, (rq / rd) / (eq / ed) if eq > 0 and rd and ed else None))
    assert any(r[-1] for r in want)
    assert _rows(jobs.demand_trend(spark, sf0001)) == sorted(want, key=repr)


def test_stuck_stock_skips_days_without_a_file(spark, sf001):
    run = DailyRun.open(spark, sf001)
    files = _deliveries(run, "positions")
    held = defaultdict(int)
    for r in run.position_rows.where("San = '631760X' and Invcode in ('QH', 'OP') and QTY > 0 and ISBN is not null").collect():
        held[r.ISBN, r.Invcode, r.batch_date] += r.QTY
    want = []
    for isbn, code in {k[:2] for k in held}:
        stretch = []
        for day in [*files, None]:
            if (isbn, code, day) in held:
                stretch.append(day)
            elif stretch:
                want.append((isbn, code, stretch[0], stretch[-1], len(stretch), held[isbn, code, stretch[-1]], stretch[-1] == files[-1]))
                stretch = []
    assert any(r[4] > 1 for r in want)
    assert _rows(jobs.stuck_stock(spark, sf001)) == sorted(want, key=repr)


def test_credits_are_compared_with_the_last_sale(spark, sf001):
    lines = sorted(DailyRun.open(spark, sf001).routed_unnumbered.collect(), key=lambda r: (r.batch_date, r.line_no))
    last, want = {}, []
    for r in lines:
        key = (r.Billto, r.ISBN, r.Currenttyp)
        if None in key:
            continue
        if r.doc_type == "SL" and r.Qty > 0 and (r.Ext or 0) > 0:
            last[key] = r
        elif r.doc_type == "CR" and r.Ext is not None and key in last:
            sale = last[key]
            excess = abs(Fraction(r.Ext)) - abs(r.Qty) * Fraction(sale.Ext) / sale.Qty
            cents = (200 * excess + 1) // 2
            if cents > 0:
                want.append((r.batch_date, r.path, r.line_no, r.Billto, r.ISBN, sale.batch_date, sale.line_no, (Decimal(cents) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)))
    assert want
    assert _rows(jobs.overpaid_credits(spark, sf001)) == sorted(want, key=repr)


def test_bad_bytes_are_replaced_one_part_at_a_time(spark):
    cases = [b"plain\r", b"caf\xe9", b"\xe2\x82", b"\xe2\x82x", b"\xf0\x9f\x98\x80", b"\xf0\x9f\x98", b"\xf0\x80\x80", b"\xed\xa0\x80", b"\xc0\xaf", b"\xff\xfe\r\r", b"\xf4\x90\x80\x80",
             *[bytes([a, b, 0x80, 0x41]) for a in range(0x7F, 0x100) for b in (0x20, 0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC2)]]
    df = spark.createDataFrame([("f", i, bytearray(line)) for i, line in enumerate(cases)], "path string, line_no bigint, line binary")
    got = {r.line_no: r.text for r in decode_replacing(df).collect()}
    assert got == {i: line.decode("utf-8", "replace").removesuffix("\r") for i, line in enumerate(cases)}


def test_raw_files_are_numbered_and_written_in_order(spark, sf0001):
    files, want = defaultdict(list), []
    for r in DailyRun.open(spark, sf0001).store.feed_lines.collect():
        files[r.path].append((r.line_no, bytes(r.line).decode("utf-8", "replace").removesuffix("\r")))
    texts = {}
    for path, lines in files.items():
        orders, seen = {}, defaultdict(int)
        for line_no, text in sorted(lines):
            if text:
                order = text.split("\t")[0]
                seen[order] += 1
                want.append((path, line_no, f"{text}\t{seen[order]}\t{orders.setdefault(order, 6300 + len(orders))}"))
                texts.setdefault(path, []).append(want[-1][2])
    assert _rows(jobs.number_raw_feed(spark, sf0001)) == sorted(want, key=repr)
    out = spark.conf.get("quire.output.dir") + "/raw_numbered/files"
    path = min(texts)
    day = dt.datetime.strptime(path[-12:-4], "%Y%m%d").date() - DAY
    written = spark.read.text(f"{out}/batch_date={day}/file=IPS_DAILY.TXT").selectExpr("value", "_metadata.file_name as f", "monotonically_increasing_id() as i")
    assert [r.value for r in sorted(written.collect(), key=lambda r: (r.f, r.i))] == texts[path]


def test_items_one_digit_away(spark):
    lines = spark.createDataFrame([("9780000000011", " A "), ("9780000000011", None), ("9780000000002", "B"), ("978000000001", "A"), (None, "A"), ("9780000000099", "x")], "ISBN string, Title string")
    items = spark.createDataFrame([("9780000000012   ", "A"), ("9780000000012", None), (" 9780000000001", "a"), ("9780000000002", "B"), ("1780000000011", None), ("9780000000110", "A"), ("MUG", "A")], "ITEMNO string, DESC string")
    assert _rows(near_item_numbers(lines, items)) == [("9780000000011", "1780000000011", False), ("9780000000011", "9780000000001", False), ("9780000000011", "9780000000012", True)]


def test_files_that_write_the_day_first(spark):
    dates = {"either": ["5/6/2026", "07/07/2026", None, "2026-05-06", "13/13/2026", "1/1/0000"], "month_first": ["5/6/2026", "5/31/2026"],
             "day_first": ["5/6/2026", " 31/5/2026 ", "7/7/2026", "29/2/2024", "6/5/2026"], "mixed": ["5/31/2026", "31/5/2026", "4/31/2026"], "none": ["soon", "5/6/2026\n"]}
    df = spark.createDataFrame([(dt.date(2026, 5, 6), path, text) for path, texts in dates.items() for text in texts], "batch_date date, path string, Pdate string")
    assert {r.path: (r.slash_dates, r.date_order, r.misread) for r in order_date_forms(df).collect()} == {
        "either": (2, "either", 0), "month_first": (2, "month_first", 0), "day_first": (5, "day_first", 2), "mixed": (2, "mixed", 0)}


def test_corrections_hold_what_differs(spark, sf0001):
    routed = DailyRun.open(spark, sf0001).routed_unnumbered
    assert document_corrections(routed, routed).isEmpty()
    schema = "batch_date date, doc_type string, Ordnum string, Billto string, ISBN string, Whs string, Qty bigint, Ext decimal(18,4)"
    day, one = dt.date(2026, 5, 6), Decimal(1)
    before = spark.createDataFrame([(day, "SL", "1I", None, "A", "ING", 2, one), (day, "SL", "1I", None, "A", "ING", 1, None), (day, "SL", "2I", "x", "A", "ING", 5, one)], schema)
    after = spark.createDataFrame([(day, "SL", "1I", None, "A", "ING", 3, one), (day, "RV", "2I", "x", "A", "ING", 5, None)], schema)
    got = {(r.doc_type, r.Ordnum): (r.posted_qty, r.corrected_qty, r.posted_ext, r.corrected_ext) for r in document_corrections(before, after).collect()}
    assert got == {("SL", "2I"): (5, 0, one, 0), ("RV", "2I"): (0, 5, 0, 0)}


def test_items_near_a_number_are_not_sent_through_the_driver(spark, tmp_path, capsys):
    lines = spark.createDataFrame([("9780001021641", "A"), ("9780001021648", "A"), ("978000102164", "A")], "ISBN string, Title string")
    items = spark.createDataFrame([("9780001021648 ", " A"), ("0780001021641", None), ("9780001021650", "A")], "ITEMNO string, DESC string")
    # A file's size is known and small, which invites a broadcast.
    items.write.parquet(f"{tmp_path}/items")
    near = near_item_numbers(lines, spark.read.parquet(f"{tmp_path}/items"))
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [gap" in plan and "BroadcastHashJoin [gap" not in plan
    assert _rows(near) == [("9780001021641", "0780001021641", False), ("9780001021641", "9780001021648", True)]
