"""Manifests, report publishing and the lookup profile, checked against the queries they summarise."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq

from quire import schemas
from quire.operators import reports as rp
from quire.operators.orders import ORDER_FIELDS
from quire.plans import jobs


def test_sheet_manifest_ranges(spark, sf0001):
    rows = jobs.sheet_manifest(spark, sf0001).collect()
    sales = Counter(r.batch_date for r in jobs.sales_detail(spark, sf0001).select("batch_date").collect())
    by_sheet = {}
    for r in rows:
        by_sheet.setdefault((r.workbook, r.sheet), []).append(r)
        assert r.named_range.startswith(f"'{r.sheet}'!$A$1:$") and r.named_range.endswith(f"${r.rows + 1}")
    assert {r.position for r in by_sheet[("CR_SAGE_UPLOAD", "Credit_Debit_Detail_Opt_Fields")]} == {7}
    assert all(r.columns == 20 and r.rows == 0 and r.named_range.endswith("$T$1")
               for r in by_sheet[("CR_SAGE_UPLOAD", "Credit_Debit_Detail_Opt_Fields")])
    for r in by_sheet[("SL_SAGE_UPLOAD", "Order_Details")]:
        assert r.rows == sales.get(r.batch_date, 0) and r.columns == 8


def test_run_reports_writes_only_passing_batches(spark, sf0001):
    written = jobs.run_reports(spark, sf0001).collect()
    gate = jobs.report_gate(spark, sf0001).collect()
    failing = {g.batch_date for g in gate if g.status in ("empty", "none")}
    ok = {(g.batch_date, g.report_name): g.rows for g in gate if g.status == "ok" and g.batch_date not in failing}
    assert {(w.batch_date, w.report): w.rows for w in written} == ok
    for w in written:
        spec = rp.REPORTS[w.report]
        assert w.header_offset == spec.header_offset
        if spec.standard is not None:
            assert w.columns == ",".join(spec.standard)


def test_lookup_profile(spark, odd_dir):
    got = {r.lookup: (r.rows, r.keys, r.null_values) for r in jobs.read_lookup_tables(spark, odd_dir).collect()}
    for name, key, value, strip in (("account_map", "Billto", "Ssacct", False),
                                    ("item_master", "ITEMNO", "DESC", True),
                                    ("warehouse_stock", "ISBN", "INGOH", False)):
        table = pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        keys = {(r[key].strip(" ") if strip and r[key] is not None else r[key]) for r in table} - {None}
        assert got[name] == (len(table), len(keys), sum(r[value] is None for r in table))


def test_staged_feeds_are_archived_unchanged_and_numbered(spark, tmp_path):
    day = dt.date(2026, 4, 6)
    names = {"order_lines": "in/TransactionFile20260407.txt", "stock_moves": "in/04070001.CDT", "stock_positions": "in/04070001.CDP"}
    # Invented lines; one text holds a control character.
    orders = [{"line_no": n, "Ordnum": o, "Title": t, "Qty": n, "Ext": Decimal("12.5000"), "Pdate": ""} for n, o, t in
              [(3, "B", "three"), (1, "A", None), (2, "B", "t\x1fwo"), (4, None, ""), (5, "A", "five")]]
    tables = {"order_lines": orders, "stock_moves": [{"line_no": 1, "Qty": 2, "FileDate": "20260407"}], "stock_positions": [{"line_no": 1, "QTY": 3, "Fdate": "20260406"}]}
    landed = {}
    for table, rows in tables.items():
        schema = schemas.SCHEMAS[table]
        landed[table] = [tuple(({"path": names[table]} | row).get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(landed[table], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    spark.createDataFrame([(name, dt.datetime(2026, 4, 7), 9) for name in names.values()], schemas.FEED_FILES).write.parquet(f"{tmp_path}/feed_files.parquet")
    staged = {r.feed: (r.batch_date, r.path, r.rows, r.stale) for r in jobs.stage_batch(spark, str(tmp_path)).collect()}
    assert staged == {"transactions": (day, names["order_lines"], 5, None), "movements": (day, names["stock_moves"], 1, False),
                      "positions": (day, names["stock_positions"], 1, True)}
    out = spark.conf.get("quire.output.dir") + "/staging"
    for table, standard in (("order_lines", "IPS_DALY.txt"), ("stock_moves", "IPS_INV.CDT"), ("stock_positions", "Locked.CDP")):
        archived = spark.read.parquet(f"{out}/archive/{standard}/batch_date={day}").select(schemas.SCHEMAS[table].names)
        assert sorted(map(tuple, archived.collect()), key=repr) == sorted(landed[table], key=repr)
    numbers = {1: (1, 6300), 2: (1, 6301), 3: (2, 6301), 4: (1, 6302), 5: (2, 6300)}
    want = []
    for row in sorted(orders, key=lambda r: r["line_no"]):
        texts = {c: "" if row.get(c) is None else str(row[c]) for c in ORDER_FIELDS} | {"Ext": "12.5"}
        want.append("\t".join([*texts.values(), *map(str, numbers[row["line_no"]])]))
    written = spark.read.text(f"{out}/files/batch_date={day}/file=IPS_DAILY.TXT").selectExpr("value", "_metadata.file_name as f", "monotonically_increasing_id() as i")
    assert [r.value for r in sorted(written.collect(), key=lambda r: (r.f, r.i))] == want
