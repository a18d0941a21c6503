"""Numbering in file order, checked against a direct loop over the lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.operators.sequencing import number_in_file_order, number_lines, ordinal_within, sorted_ordinal


def brute_numbering(rows):
    """Line_num and Order_id by walking each batch's lines in line_no order."""
    out = {}
    for batch in sorted({r[0] for r in rows}):
        lines = sorted((r for r in rows if r[0] == batch), key=lambda r: r[1])
        seen, ids, next_id = {}, {}, 6300
        for _, line_no, ordnum in lines:
            seen[ordnum] = seen.get(ordnum, 0) + 1
            if ordnum not in ids:
                ids[ordnum] = next_id
                next_id += 1
            out[(batch, line_no)] = (seen[ordnum], ids[ordnum])
    return out


ORDNUMS = st.sampled_from(["A", "B", "b", "A ", "", None, "C"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400), ORDNUMS), min_size=1, max_size=80,
                unique_by=lambda t: (t[0], t[1])),
       st.integers(0, 3), st.integers(1, 5))
def test_number_lines_matches_loop(spark, rows, bits, parts):
    data = [(dt.date(2026, 4, 6) + dt.timedelta(days=b), n, o) for b, n, o in rows]
    df = spark.createDataFrame(data, "batch_date date, line_no bigint, Ordnum string").repartition(parts)
    got = {(r.batch_date, r.line_no): (r.Line_num, r.Order_id)
           for r in number_lines(df, bucket_bits=bits).collect()}
    assert got == brute_numbering(data)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-50, 5000)), min_size=1, max_size=60,
                unique_by=lambda t: t))
def test_ordinals_match_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, k bigint")
    want = {}
    for g in {r[0] for r in rows}:
        for i, k in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            want[(g, k)] = i + 1
    by_bucket = {(r.g, r.k): r.n for r in ordinal_within(df, ["g"], "k", "n", bucket_bits=2).collect()}
    by_range = {(r.g, r.k): r.n for r in sorted_ordinal(df, ["g"], ["k"], "n", partitions=3).collect()}
    assert by_bucket == want
    assert by_range == want


def test_sorted_ordinal_has_no_gaps_on_many_text_rows(spark):
    n = 120_000
    df = spark.range(n).selectExpr("id % 3 as g", "sha1(string(id)) as k", "repeat('x', int(id % 40)) as unused")
    numbered = sorted_ordinal(df.select("g", "k", "unused"), ["g"], ["k"], "n").select("g", "k", "n")
    per_group = numbered.groupBy("g").agg({"n": "max", "k": "count"}).collect()
    assert numbered.select("g", "n").distinct().count() == n
    assert {(r["max(n)"], r["count(k)"]) for r in per_group} == {(n // 3, n // 3)}


def test_lines_are_placed_before_their_offsets_are_joined(spark):
    """A window above the join would sort every line a second time in the same task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(10).selectExpr("date'2026-04-06' as batch_date", "id as line_no", "string(id % 3) as Ordnum", "id as g")
        for numbered in (number_lines(df), ordinal_within(df, ["g"], "line_no", "n")):
            plan = numbered._jdf.queryExecution().executedPlan().toString()
            assert 0 < plan.index("SortMergeJoin") < plan.index("Window")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_numbering_in_file_order_moves_other_columns_once(spark):
    day, other = dt.date(2026, 4, 6), dt.date(2026, 4, 7)
    # One line comes twice; null and blank order numbers are two orders.
    rows = [(day, 3, "B", "c"), (day, 1, "A", "a"), (day, 2, "B", "b"), (day, 2, "B", "b"), (day, 9, None, "d"), (day, 70_000, "B", "e"), (day, 8, "", "f"), (other, 5, "B", None)]
    lines = spark.createDataFrame(rows, "batch_date date, line_no bigint, Ordnum string, words string")
    placed = number_in_file_order(lines)
    got = [(r.batch_date, r.line_no, r.Ordnum, r.words, r.Line_num, r.Order_id) for r in placed.collect()]
    want = [(r.batch_date, r.line_no, r.Ordnum, r.words, r.Line_num, r.Order_id) for r in number_lines(lines).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert [r[:2] for r in got] == sorted(r[:2] for r in rows)
    plan = placed._jdf.queryExecution().executedPlan().toString().splitlines()
    moves = [(step, below) for step, below in zip(plan, plan[1:]) if "Exchange " in step and "Broadcast" not in step]
    assert len(moves) > 2
    assert all("words" not in below for step, below in moves if "hashpartitioning" in step)
