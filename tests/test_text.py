"""Decoding, scrubbing, parsing and rendering, checked against plain Python on built rows."""

from __future__ import annotations

import csv
import io
from decimal import Decimal

from pyspark.sql import functions as F

from quire.functions.text import column_letter, csv_field, decimal_trimmed_text, double_repr_text
from quire.sources.decode import decode_feed_text, scrub_text
from quire.sources.transactions import quarantine_bad_lines, scan_transactions

FIELDS = 22


def _line(**overrides) -> str:
    values = [f"f{i}" for i in range(FIELDS)]
    values[12], values[13], values[14], values[15] = "3", "10.50", "3.5", "0"
    for index, value in overrides.items():
        values[int(index[1:])] = value
    return "\t".join(values)


def _feed_lines(spark, files: dict[str, list[bytes]]):
    rows = [(path, i * 10, bytearray(b)) for path, lines in files.items() for i, b in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line binary")


def test_decode_switches_whole_file_and_strips_one_cr(spark):
    # Made-up byte strings for the test: one clean UTF-8 file and one Windows-1252 file.
    utf8 = ["Café\tx\r".encode("utf-8"), b"plain", "naïve\r\r".encode("utf-8")]
    cp = ["Caf\xe9 \x93quoted\x94".encode("latin-1"), b"ok\r", b"odd \x81 byte"]
    df = decode_feed_text(_feed_lines(spark, {"resend/a.txt": utf8, "resend/b.txt": cp}))
    got = {(r.path, r.line_no): (r.text, r.encoding) for r in df.collect()}
    for i, raw in enumerate(utf8):
        text = raw.decode("utf-8")
        text = text[:-1] if text.endswith("\r") else text
        assert got[("resend/a.txt", i * 10)] == (text, "utf-8")
        assert (text.encode("utf-8") + (b"\r" if raw.endswith(b"\r") else b"")) == raw
    for i, raw in enumerate(cp):
        text = raw.decode("cp1252", errors="replace")
        text = text[:-1] if text.endswith("\r") else text
        assert got[("resend/b.txt", i * 10)] == (text, "cp1252")


def test_scrub_removes_exactly_three_characters(spark):
    # Made-up text with straight and typographic quotes.
    lines = ["a,b\t\"c\"", "it's “fine”", "no change"]
    df = _feed_lines(spark, {"resend/s.txt": [s.encode("utf-8") for s in lines]})
    got = sorted(r.text for r in scrub_text(decode_feed_text(df)).collect())
    want = sorted(s.translate({ord('"'): None, ord("'"): None, ord(","): None}) for s in lines)
    assert got == want
    assert not any(c in t for t in got for c in "\"',")


def test_scan_and_quarantine_partition_non_empty_lines(spark):
    lines = [
        _line(),
        _line(f13="12.345678", f14="-4.99995"),
        "\t".join(["x"] * 21),
        _line(f12="1.5"),
        _line(f12=" 7 "),
        _line(f13="N/A"),
        _line(f14="1,204.50"),
        _line(f0="", f1='"quoted'),
        "",
        _line(f15=""),
    ]
    df = decode_feed_text(_feed_lines(spark, {"resend/TransactionFile20260412.txt": [s.encode() for s in lines]}))
    ok = {r.line_no: r for r in scan_transactions(df).collect()}
    bad = {r.line_no: r.reason for r in quarantine_bad_lines(df).collect()}
    assert set(ok) | set(bad) == {i * 10 for i, s in enumerate(lines) if s}
    assert not set(ok) & set(bad)
    assert bad == {20: "field_count", 30: "bad_qty", 50: "bad_amount", 60: "bad_amount"}
    assert ok[10].Ext == Decimal("12.3457") and ok[10].Price == Decimal("-5.0000")
    assert ok[40].Qty == 7
    assert ok[70].Ordnum is None and ok[70].Otype == '"quoted'
    assert ok[90].Discount is None
    assert str(ok[0].batch_date) == "2026-04-11"


def test_decimal_texts_match_python(spark):
    values = ["12.5000", "100.0000", "4.9500", "-3.0000", "0.0000", "0.0001", "99999999999.9999",
              "123456789012.3456", "-98765432109876.5432", "10000000.0000"]
    df = spark.createDataFrame([(Decimal(v),) for v in values] + [(None,)], "d decimal(18,4)")
    rows = df.select("d", double_repr_text(F.col("d")).alias("r"), decimal_trimmed_text(F.col("d")).alias("t")).collect()
    for r in rows:
        if r.d is None:
            assert r.r == "" and r.t == ""
            continue
        assert r.r == repr(float(r.d)), (r.d, r.r)
        plain = format(r.d, "f")
        plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
        assert r.t == plain


def test_csv_fields_round_trip(spark):
    # Made-up values with commas, quotes and line breaks.
    values = ["plain", "a,b", 'say "hi"', "two\nlines", "cr\rhere", "", None, " padded "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    texts = [r.t for r in df.select(csv_field(F.col("v")).alias("t")).collect()]
    parsed = [next(csv.reader(io.StringIO(t), lineterminator="\n"), [""])[0] if t else "" for t in texts]
    assert parsed == [v if v is not None else "" for v in values]


def test_column_letters():
    assert [column_letter(n) for n in (1, 7, 20, 26, 27, 52, 53)] == ["A", "G", "T", "Z", "AA", "AZ", "BA"]
