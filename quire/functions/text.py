"""Rendering values as text in the forms the downstream imports read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def blank_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def integer_text(col: Column) -> Column:
    """An integer as plain digits with a leading '-' when negative; null as ''."""
    return blank_if_null(col.cast("string"))


def decimal_trimmed_text(col: Column) -> Column:
    """A decimal in plain notation without trailing fractional zeros or a bare point.

    12.5000 gives 12.5 and 100.0000 gives 100; null gives ''.
    """
    plain = col.cast("string")
    trimmed = F.rtrim(F.rtrim(plain, F.lit("0")), F.lit("."))
    return blank_if_null(F.when(F.instr(plain, ".") > 0, trimmed).otherwise(plain))


def _normalised_decimal(col: Column) -> Column:
    """Decimal text with trailing zeros removed but at least one fractional digit."""
    plain = col.cast("string")
    with_point = F.when(F.instr(plain, ".") > 0, plain).otherwise(F.concat(plain, F.lit(".0")))
    trimmed = F.rtrim(with_point, F.lit("0"))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def _expand_scientific(text: Column) -> Column:
    """Java's d.dddE<n> form of a double (n >= 1) as plain digits with a fractional part."""
    body = F.regexp_replace(text, "^-", "")
    lead = F.regexp_extract(body, r"^([0-9])\.([0-9]+)E([0-9]+)$", 1)
    rest = F.regexp_extract(body, r"^([0-9])\.([0-9]+)E([0-9]+)$", 2)
    exp = F.regexp_extract(body, r"^([0-9])\.([0-9]+)E([0-9]+)$", 3).cast("int")
    digits = F.concat(lead, rest)
    int_part = F.rpad(digits, exp + 1, "0")
    frac = F.substring(digits, exp + 2, F.length(digits))
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    plain = F.concat(sign, int_part, F.lit("."), frac)
    return F.when(F.instr(text, "E") > 0, plain).otherwise(text)


def double_repr_text(col: Column) -> Column:
    """A decimal(18,4) as the shortest text that reads back as the same double.

    Always with a fractional part and never an exponent: 12.5, 100.0, 4.95, -3.0.
    Below 10**11 the value has at most 15 significant digits, and such a decimal
    is itself the shortest round-trip text of its double.  Larger values take
    the JVM's shortest text of the double, written out without the exponent.
    """
    large = _expand_scientific(col.cast("double").cast("string"))
    text = F.when(F.abs(col) < F.lit(10 ** 11), _normalised_decimal(col)).otherwise(large)
    return blank_if_null(text)


def pad_right(col: Column, width: int) -> Column:
    """Right-pad with spaces to ``width`` characters; longer text is kept whole."""
    return F.when(F.length(col) < width, F.rpad(col, width, " ")).otherwise(col)


def csv_field(col: Column) -> Column:
    """One comma-separated field: quoted, with doubled quotes, when it holds , " CR or LF."""
    text = blank_if_null(col)
    needs_quotes = F.regexp_like(text, F.lit("[,\"\r\n]"))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def column_letter(n: int) -> str:
    """Spreadsheet column name of the n-th column (1 gives A, 27 gives AA)."""
    if n < 1:
        raise ValueError("column numbers start at 1")
    letters = ""
    while n:
        n, rem = divmod(n - 1, 26)
        letters = chr(ord("A") + rem) + letters
    return letters
