"""Movement and position lines: worked lines, and every line of a table against a character-by-character parser."""

from __future__ import annotations

import re

import pytest

from quire.operators.movements import MOVE_FIELDS
from quire.operators.stock import POSITION_FIELDS
from quire.plans import jobs
from quire.sources.stock_lines import rejected_stock_lines, scan_stock_lines

MOVES = "resend/0421abcd.CDT"


def split_line(text: str) -> list[str] | None:
    """The fields of a line, or None if a quoted field does not end where it should."""
    fields, at = [], 0
    while True:
        if text[at:at + 1] == '"':
            value, at = "", at + 1
            while True:
                end = text.find('"', at)
                if end < 0:
                    return None
                value += text[at:end]
                at = end + 1
                if text[at:at + 1] != '"':
                    break
                value, at = value + '"', at + 1
            if at < len(text) and text[at] != ",":
                return None
        else:
            end = text.find(",", at)
            end = len(text) if end < 0 else end
            value, at = text[at:end], end
        fields.append(value)
        if at >= len(text):
            return fields
        at += 1


def whole_number(text: str) -> int | None:
    text = text.strip(" ")
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63 else None


def parsed(text: str, names: list[str]) -> tuple | None:
    fields = split_line(text)
    if fields is None or len(fields) != 13 or whole_number(fields[7]) is None:
        return None
    if "EAN" in names and fields[5].strip(" ") and whole_number(fields[5]) is None:
        return None
    return tuple(whole_number(f) if name in ("Qty", "QTY", "EAN") else f or None for name, f in zip(names, fields))


def test_quotes_and_numbers(spark):
    # Lines made up for the test.
    lines = {
        1: 'a,,w,"x, ""y""",u"v,978,t, +5 ,e,d,,"",f',
        2: 'a,b,w,"x"y,u,978,t,5,e,d,l,a,f',
        3: 'a,b,w,"x,u,978,t,5,e,d,l,a,f',
        4: "a,b,w,x,u,978,t,5.0,e,d,l,a,f",
        5: "a,b,w,x,u,97X,t,5,e,d,l,a,f",
        6: "a,b,w,x,u, ,t,-5,e,d,l,a,",
        7: "",
        8: ",,,,,,,1,,,,,,",
        9: ",,,,,,,99999999999999999999,,,,,",
        10: ",,,,,,,1,,,,,\r",
    }
    raw = spark.createDataFrame([(MOVES, n, bytearray(text.encode())) for n, text in lines.items()], "path string, line_no bigint, line binary")
    got = {r.line_no: tuple(r)[3:] for r in scan_stock_lines(raw, "movements").collect()}
    nothing = (None,) * 7 + (1,) + (None,) * 5
    assert got == {1: ("a", None, "w", 'x, "y"', 'u"v', 978, "t", 5, "e", "d", None, None, "f"),
                   6: ("a", "b", "w", "x", "u", None, "t", -5, "e", "d", "l", "a", None), 10: nothing}
    reasons = {r.line_no: r.reason for r in rejected_stock_lines(raw).collect()}
    assert reasons == {2: "bad_quotes", 3: "bad_quotes", 4: "bad_qty", 5: "bad_item", 8: "field_count", 9: "bad_qty"}


@pytest.mark.parametrize("job, ending, names", [(jobs.scan_movements, ".cdt", MOVE_FIELDS), (jobs.scan_positions, ".cdp", POSITION_FIELDS)])
def test_all_lines_match_a_plain_parser(spark, sf0001, job, ending, names):
    files: dict[str, list] = {}
    for r in spark.read.parquet(f"{sf0001}/stock_feed_lines.parquet").collect():
        files.setdefault(r.path, []).append((r.line_no, bytes(r.line)))
    want = {}
    for path, lines in files.items():
        try:
            b"".join(line for _, line in lines).decode()
            code = "utf-8"
        except UnicodeDecodeError:
            code = "cp1252"
        for n, line in lines:
            fields = parsed(line.decode(code, errors="replace").removesuffix("\r"), names)
            if path.lower().endswith(ending) and fields:
                want[path, n] = fields
    got = {(r.path, r.line_no): tuple(r)[3:] for r in job(spark, sf0001).collect()}
    assert want and got == want
