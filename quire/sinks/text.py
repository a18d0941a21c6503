"""Exact text lines of the delimited extracts and of the numbered transaction feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import blank_if_null, csv_field, decimal_trimmed_text, integer_text
from quire.operators.orders import ORDER_FIELDS
from quire.operators.sequencing import number_in_file_order, ordinal_within, sorted_ordinal
from quire.sinks.datasets import write_batches


def _value_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return integer_text(c)
    if isinstance(field.dataType, T.DecimalType):
        return decimal_trimmed_text(c)
    return blank_if_null(c.cast("string"))


def csv_line(df: DataFrame, columns: list[str]):
    """The comma-joined, quoted-as-needed text of the given columns."""
    fields = {f.name: f for f in df.schema.fields}
    return F.concat_ws(",", *[csv_field(_value_text(fields[c])) for c in columns])


@dataclass(frozen=True)
class ExtractFile:
    name: str
    columns: tuple[str, ...]
    header: bool
    # Sort keys of the data lines; line_no when the rows come from one feed file.
    order: tuple[str, ...] = ("line_no",)


TRANSFER_CSV = ExtractFile("Transfer.csv", ("linenum", "Ean", "Fromloc", "Toloc", "Qty", "Ponum", "Qtyreq"), True)
ING_TRANSFERS_CSV = ExtractFile("ING_Transfers.csv", ("ISBN", "TOTAL_QTY_ING"), True, ("ISBN", "TOTAL_QTY_ING"))
LOCKEDT_TXT = ExtractFile("LOCKEDT.TXT", ("F1", "Fdate", "San", "ISBN10", "F5", "ISBN", "Invcode", "QTY"), False)
INPRO_TXT = ExtractFile("INPRO.TXT", ("F1", "Fdate", "San", "ISBN10", "F5", "ISBN", "Invcode", "QTY",
                                      "column9", "column10", "column11", "column12", "column13"), True)


def extract_lines(rows: DataFrame, spec: ExtractFile, batches: DataFrame) -> DataFrame:
    """Lines of one extract file per batch: batch_date, file, line (from 1), text.

    ``batches`` lists the batches that get the file, so a batch without rows
    still gets its header line.
    """
    text = csv_line(rows, list(spec.columns))
    data = rows.select("batch_date", *spec.order, text.alias("text"))
    if spec.order == ("line_no",):
        numbered = ordinal_within(data, ["batch_date"], "line_no", "_pos")
    else:
        numbered = sorted_ordinal(data, ["batch_date"], list(spec.order), "_pos")
    shift = 1 if spec.header else 0
    lines = numbered.select("batch_date", F.lit(spec.name).alias("file"),
                            (F.col("_pos") + F.lit(shift)).cast("bigint").alias("line"), "text")
    if not spec.header:
        return lines
    header = batches.select("batch_date", F.lit(spec.name).alias("file"), F.lit(1).cast("bigint").alias("line"),
                            F.lit(",".join(spec.columns)).alias("text"))
    return header.unionByName(lines)


def _tabbed(df: DataFrame, columns: list[str]):
    """The texts of the given columns joined by tabs."""
    fields = {f.name: f for f in df.schema.fields}
    return F.concat_ws("\t", *[_value_text(fields[c]) for c in columns]).alias("text")


def numbered_feed_text(numbered: DataFrame) -> DataFrame:
    """The numbered transaction feed: 22 fields, Line_num and Order_id joined by tabs."""
    return numbered.select("batch_date", "path", "line_no", _tabbed(numbered, ORDER_FIELDS + ["Line_num", "Order_id"]))


def write_numbered_feed(lines: DataFrame, path: str, days: list[date], order_id_start: int) -> dict[date, int]:
    """Number order lines and write each batch's as IPS_DAILY.TXT, in line order, with the texts of ``numbered_feed_text``.

    Fields are joined before lines are moved, as one text takes less room than 22 columns.
    """
    first, *others = ORDER_FIELDS  # the order number, which numbering reads
    # The file name moves along: Spark leaves a constant out of the sort, and the writer would then sort again, without line numbers.
    named = lines.select("batch_date", "line_no", first, F.lit("IPS_DAILY.TXT").alias("file"), _tabbed(lines, others))
    numbered = number_in_file_order(named, order_id_start)
    out = numbered.select("batch_date", "file", "line_no", _tabbed(numbered, [first, "text", "Line_num", "Order_id"]))
    return write_batches(out, path, days, ("batch_date", "file"), ("line_no",), hidden=("line_no",), fmt="text", gathered=True)


# Sorts the lines of an extract: its header, then by a text and a number.
FILE_ORDER = ("_body", "_word", "_number")


def extract_file(rows: DataFrame, spec: ExtractFile, batches: DataFrame) -> DataFrame:
    """The lines of one extract file per batch, with what sorts them instead of line numbers."""
    word, number = (F.lit(""), F.col("line_no")) if spec.order == ("line_no",) else (F.col(c) for c in spec.order)
    line = lambda body, word, number, text: [F.lit(spec.name).alias("file"), *[c.alias(n) for c, n in zip((F.lit(body), word, number.cast("bigint")), FILE_ORDER)], text.alias("text")]
    lines = rows.select("batch_date", *line(True, word, number, csv_line(rows, list(spec.columns))))
    if not spec.header:
        return lines
    return batches.select("batch_date", *line(False, F.lit(""), F.lit(0), F.lit(",".join(spec.columns)))).unionByName(lines)


def write_text_lines(lines: DataFrame, path: str, days: list[date], *order: str) -> dict[date, int]:
    """Write lines as text files, one folder per batch and file; part files in name order hold the lines in order."""
    return write_batches(lines.select("batch_date", "file", *order, "text"), path, days, ("batch_date", "file"), order, hidden=order, fmt="text")
