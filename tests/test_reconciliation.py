"""Worked examples and plain loops for the checks between stock files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from quire.operators import reconciliation as rc
from quire.plans import jobs

D = [dt.date(2026, 5, 4) + dt.timedelta(days=i) for i in range(3)]
DAY = dt.timedelta(days=1)


def warehouse(san: str | None) -> str:
    return "IPS" if (san or "").startswith("631760") else "DAMAGE" if san == "6318681" else "ING"


def test_only_unexplained_changes_on_complete_days(spark):
    files = [(D[0], "positions", 9), (D[1], "positions", 9), (D[2], "positions", 9), (D[1], "movements", 9), (D[2], "movements", 0)]
    selection = spark.createDataFrame(files, "batch_date date, feed string, length bigint")
    positions = spark.createDataFrame([(D[0], "631760X", " 11 ", 5), (D[1], "631760X", "11", 8), (D[0], None, "12", 4), (D[1], None, "1X", 7), (D[2], None, "12", 9)],
                                      "batch_date date, San string, ISBN string, QTY bigint")
    moves = spark.createDataFrame([(D[1], "631760X", 11, 3), (D[1], "6318681", 13, -2), (D[1], None, None, 1)], "batch_date date, WHS string, EAN bigint, Qty bigint")
    got = {tuple(r) for r in rc.stock_reconciliation(selection, moves, positions).collect()}
    assert got == {(D[1], "ING", 12, 4, 0, 0, -4), (D[1], "DAMAGE", 13, 0, -2, 0, 2)}


def test_reconciliation_matches_a_loop(spark, sf0001):
    chosen = {(r.batch_date, r.feed): r.path for r in jobs.latest_feed_file(spark, sf0001).collect() if r.length > 0}
    held, moved = {}, {}
    for r in spark.read.parquet(f"{sf0001}/stock_positions.parquet").collect():
        isbn = (r.ISBN or "").strip(" ")
        if isbn.isascii() and isbn.isdigit() and len(isbn) <= 18:
            held.setdefault(r.path, Counter())[warehouse(r.San), int(isbn)] += r.QTY
    for r in spark.read.parquet(f"{sf0001}/stock_moves.parquet").collect():
        if r.EAN is not None:
            moved.setdefault(r.path, Counter())[warehouse(r.WHS), r.EAN] += r.Qty
    want = set()
    for day, feed in chosen:
        if feed == "movements" and (day, "positions") in chosen and (day - DAY, "positions") in chosen:
            before, after = (held.get(chosen[d, "positions"], Counter()) for d in (day - DAY, day))
            change = moved.get(chosen[day, "movements"], Counter())
            for key in {*before, *after, *change}:
                rest = after[key] - before[key] - change[key]
                if rest:
                    want.add((day, *key, before[key], change[key], after[key], rest))
    assert want and {tuple(r) for r in jobs.stock_reconciliation(spark, sf0001).collect()} == want


def test_corrections_are_the_difference_of_both_files(spark, sf0001):
    matched = [r for r in jobs.match_feed_files(spark, sf0001).collect() if r.feed == "movements"]
    chosen = {r.batch_date: r.path for r in jobs.latest_feed_file(spark, sf0001).where("feed = 'movements'").collect()}
    rows: dict[str, list] = {}
    for r in spark.read.parquet(f"{sf0001}/stock_moves.parquet").collect():
        rows.setdefault(r.path, []).append(r)

    def transfers(path: str) -> Counter:
        sums = Counter()
        for r in rows.get(path, []):
            site, to = warehouse(r.WHS), None
            source = r.FromLoc
            if r.Acttype in ("??", "HS", "HD"):
                source, to = "DAMAGE", site
            elif r.Acttype == "DT":
                source, to = site, "DAMAGE"
            elif r.Acttype in ("TC", "TD", "TE", "TN", "TH"):
                source, to = site, "ING"
            if r.Acttype not in ("SS", "IM", "RT") and (source or "").startswith("I"):
                sums[r.EAN, source, to] += abs(r.Qty)
        return sums

    want = set()
    for day, path in chosen.items():
        first = min((r.modification_time, r.path) for r in matched if r.batch_date == day)[1]
        a, b = transfers(first), transfers(path)
        want |= {(day, *key, a[key], b[key], b[key] - a[key]) for key in {*a, *b} if a[key] != b[key]}
    assert want and {tuple(r) for r in jobs.transfer_corrections(spark, sf0001).collect()} == want
