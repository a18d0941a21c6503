"""Upload documents for the accounting system: review copies, credit notes, sales orders.

A document's header is its line 1 only.  Numbering happens before any line is
dropped or routed, so an order whose line 1 went elsewhere has detail lines
and no header, exactly as the accounting import receives it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.dates import month_day_year, parse_order_date
from quire.functions.text import column_letter, double_repr_text, integer_text
from quire.operators.orders import hundred

def orddate():
    """The order date as month/day/year without zero padding; null when it cannot be read."""
    return month_day_year(parse_order_date(F.col("Pdate")))


def _header(routed: DataFrame, kind: str) -> DataFrame:
    return routed.where((F.col("doc_type") == kind) & (F.col("Line_num") == 1))


def _detail(routed: DataFrame, kind: str) -> DataFrame:
    return routed.where(F.col("doc_type") == kind)


def order_header_columns(id_name: str) -> list:
    return [
        "batch_date",
        F.col("Order_id").alias(id_name),
        F.col("Ordnum").alias("ORDNUMBER"),
        F.col("Billto").alias("CUSTOMER"),
        F.col("Ponumber").alias("PONUMBER"),
        orddate().alias("ORDDATE"),
    ]


def review_header(routed: DataFrame) -> DataFrame:
    """Sheet RV_Header: one row per review order whose line 1 is a review copy."""
    return _header(routed, "RV").select(
        *order_header_columns("ORDUNIQ"),
        F.col("Rep_inv").alias("DESC"), F.col("Traninfo").alias("COMMENT"), F.col("Post").alias("POSTINV"))


def review_detail(routed: DataFrame) -> DataFrame:
    """Sheet RV_Detail: every review-copy line."""
    return _detail(routed, "RV").select(
        "batch_date", F.col("Order_id").alias("ORDUNIQ"), F.col("Line_num").alias("LINENUM"),
        F.col("ISBN").alias("ITEM"), F.col("Review").alias("REVIEW"), F.col("Whs").alias("LOCATION"),
        F.col("Qty").alias("QTYORDERED"), F.col("Price").alias("PRIUNTPRC"),
        F.col("Discount").alias("DISCPER"), F.col("Repqty").alias("QTYSHIPPED"))


def credit_header(routed: DataFrame) -> DataFrame:
    """Sheet Credit_Debit_Notes: one row per returned order whose line 1 is a credit."""
    return _header(routed, "CR").select(*order_header_columns("CRDUNIQ"))


def credit_detail_from(lines: DataFrame, location) -> DataFrame:
    return lines.select(
        "batch_date", F.col("Order_id").alias("CRDUNIQ"), F.col("Line_num").alias("LINENUM"),
        F.col("ISBN").alias("ITEM"), location.alias("LOCATION"), F.col("Qty").alias("QTYRETURN"),
        F.col("Price").alias("PRIUNTPRC"), F.col("Discount").alias("DISCPER"))


def credit_detail(routed: DataFrame) -> DataFrame:
    """Sheet Credit_Debit_Details: every credit line, received into DAMAGE; quantity keeps its sign."""
    return credit_detail_from(_detail(routed, "CR"), F.lit("DAMAGE"))


def sales_header(routed: DataFrame) -> DataFrame:
    """Sheet Orders: one row per order whose line 1 is a sale."""
    return _header(routed, "SL").select(
        *order_header_columns("ORDUNIQ"),
        F.col("Rep_inv").alias("DESC"), F.col("Traninfo").alias("COMMENT"), F.col("Post").alias("POSTINV"))


def sales_detail_from(lines: DataFrame) -> DataFrame:
    return lines.select(
        "batch_date", F.col("Order_id").alias("ORDUNIQ"), F.col("Line_num").alias("LINENUM"),
        F.col("ISBN").alias("ITEM"), F.col("Whs").alias("LOCATION"), F.col("Qty").alias("QTYORDERED"),
        F.col("Price").alias("PRIUNTPRC"), F.col("Discount").alias("DISCPER"),
        F.col("Repqty").alias("QTYSHIPPED"))


def sales_detail(routed: DataFrame) -> DataFrame:
    """Sheet Order_Details: every sales line."""
    return sales_detail_from(_detail(routed, "SL"))


def headerless_documents(routed: DataFrame) -> DataFrame:
    """Orders whose upload has detail lines but no line 1, per batch and document type."""
    return (routed.groupBy("batch_date", "doc_type", "Order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.max((F.col("Line_num") == 1).cast("int")).alias("_h"))
            .where(F.col("_h") == 0)
            .select("batch_date", "doc_type", "Order_id", "lines"))


# ---- the staged export: SQL null logic over the staged daily table ----------

def staged_lines(routed: DataFrame) -> DataFrame:
    """The staged daily table: cleaned lines without review copies."""
    return routed.where(F.col("doc_type") != "RV")


def _sql_true(cond) -> F.Column:
    return F.coalesce(cond, F.lit(False))


def staged_sales_lines(staged: DataFrame) -> DataFrame:
    return staged.where(_sql_true((F.col("Otype") != "Return") & (F.col("Discount") != hundred())))


def staged_credit_lines(staged: DataFrame) -> DataFrame:
    return staged.where(_sql_true(F.col("Otype") == "Return"))


def staged_sales_header(staged: DataFrame) -> DataFrame:
    """Sales headers as the staged export selects them; a null type or discount drops the line."""
    lines = staged_sales_lines(staged).where(F.col("Line_num") == 1)
    return lines.select(
        *order_header_columns("ORDUNIQ"),
        F.col("Rep_inv").alias("DESC"), F.col("Traninfo").alias("COMMENT"), F.col("Post").alias("POSTINV"))


def staged_sales_detail(staged: DataFrame) -> DataFrame:
    return sales_detail_from(staged_sales_lines(staged))


def staged_credit_header(staged: DataFrame) -> DataFrame:
    """Credit headers as the staged export selects them; there is no discount filter."""
    return staged_credit_lines(staged).where(F.col("Line_num") == 1).select(*order_header_columns("CRDUNIQ"))


def staged_credit_detail(staged: DataFrame) -> DataFrame:
    """Credit lines as the staged export selects them, each keeping its own warehouse."""
    return credit_detail_from(staged_credit_lines(staged), F.col("Whs"))


# ---- workbooks --------------------------------------------------------------

def _string_fields(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


OPT_FIELD_COLUMNS = ("OPTFIELD", "VALUE", "TYPE", "LENGTH", "DECIMALS", "ALLOWNULL", "VALIDATE", "SWSET",
                     "VALINDEX", "VALIFTEXT", "VALIFMONEY", "VALIFNUM", "VALIFLONG", "VALIFBOOL",
                     "VALIFDATE", "VALIFTIME", "FDESC", "VDESC")

# Header-only sheets the credit import requires after the notes and details,
# in workbook order, with their column names.
CREDIT_COMPANION_SHEETS: dict[str, tuple[str, ...]] = {
    "Credit_Debit_Detail_Serial_Nos": ("CRDUNIQ", "LINENUM", "SERIALNUMF", "DETAILNUM", "COST", "QTY"),
    "Credit_Debit_Detail_Lot_Numbers": ("CRDUNIQ", "LINENUM", "LOTNUMF", "DETAILNUM", "EXPIRYDATE", "STKQTY",
                                        "QTY", "INVSTKQTY", "COST"),
    "Crd_Dbn_Comments_Instructions": ("CRDUNIQ", "UNIQUIFIER", "DETAILNUM", "COINTYPE", "COIN"),
    "Credit_Debit_Note_Opt_Fields": ("CRDUNIQ",) + OPT_FIELD_COLUMNS,
    "Credit_Debit_Detail_Opt_Fields": ("CRDUNIQ", "LINENUM") + OPT_FIELD_COLUMNS,
}


def credit_companion_sheets(spark: SparkSession) -> dict[str, DataFrame]:
    """The five empty companion sheets of the credit workbook."""
    return {name: spark.createDataFrame([], _string_fields(*cols)) for name, cols in CREDIT_COMPANION_SHEETS.items()}


@dataclass(frozen=True)
class Sheet:
    workbook: str
    name: str
    position: int
    columns: tuple[str, ...]


TRANSFER_COLUMNS = ("LINENUM", "EAN", "FROMLOC", "TOLOC", "QTY", "PONUM", "QTYREQ")
RV_HEADER_COLUMNS = ("ORDUNIQ", "ORDNUMBER", "CUSTOMER", "PONUMBER", "ORDDATE", "DESC", "COMMENT", "POSTINV")
RV_DETAIL_COLUMNS = ("ORDUNIQ", "LINENUM", "ITEM", "REVIEW", "LOCATION", "QTYORDERED", "PRIUNTPRC", "DISCPER",
                     "QTYSHIPPED")
CR_HEADER_COLUMNS = ("CRDUNIQ", "ORDNUMBER", "CUSTOMER", "PONUMBER", "ORDDATE")
CR_DETAIL_COLUMNS = ("CRDUNIQ", "LINENUM", "ITEM", "LOCATION", "QTYRETURN", "PRIUNTPRC", "DISCPER")
SL_HEADER_COLUMNS = RV_HEADER_COLUMNS
SL_DETAIL_COLUMNS = ("ORDUNIQ", "LINENUM", "ITEM", "LOCATION", "QTYORDERED", "PRIUNTPRC", "DISCPER", "QTYSHIPPED")


def _workbook(name: str, sheets: list[tuple[str, tuple[str, ...]]]) -> list[Sheet]:
    return [Sheet(name, sheet, i + 1, cols) for i, (sheet, cols) in enumerate(sheets)]


CREDIT_SHEETS = [("Credit_Debit_Notes", CR_HEADER_COLUMNS), ("Credit_Debit_Details", CR_DETAIL_COLUMNS)] + \
    list(CREDIT_COMPANION_SHEETS.items())

WORKBOOKS: list[Sheet] = (
    _workbook("TRANSFER_SAGE_UPLOAD", [("Transfer", TRANSFER_COLUMNS)])
    + _workbook("RV_SAGE_UPLOAD", [("RV_Header", RV_HEADER_COLUMNS), ("RV_Detail", RV_DETAIL_COLUMNS)])
    + _workbook("CR_SAGE_UPLOAD", CREDIT_SHEETS)
    + _workbook("SL_SAGE_UPLOAD", [("Orders", SL_HEADER_COLUMNS), ("Order_Details", SL_DETAIL_COLUMNS)])
)

STAGED_WORKBOOKS: list[Sheet] = (
    _workbook("SL_SAGE_UPLOAD", [("Orders", SL_HEADER_COLUMNS), ("Order_Details", SL_DETAIL_COLUMNS)])
    + _workbook("CR_SAGE_UPLOAD", CREDIT_SHEETS)
)


def sheet_catalog(spark: SparkSession, sheets: list[Sheet]) -> DataFrame:
    """The fixed description of each sheet: workbook, name, position, width and last column letter."""
    rows = [(s.workbook, s.name, s.position, len(s.columns), column_letter(len(s.columns))) for s in sheets]
    return spark.createDataFrame(rows, "workbook string, sheet string, position int, columns int, last string")


def sheet_manifest(batches: DataFrame, sheet_rows: DataFrame, sheets: list[Sheet]) -> DataFrame:
    """Every sheet of every batch, empty ones included, with its named range.

    ``sheet_rows`` holds (batch_date, workbook, sheet, rows) for sheets that
    have rows; the catalogue is a fixed handful of rows and is broadcast, and
    the batches are one row per day.
    """
    spark = batches.sparkSession
    catalog = sheet_catalog(spark, sheets)
    per_batch = batches.select("batch_date").distinct().select(
        "batch_date",
        F.explode(F.array(*[F.struct(F.lit(s.workbook).alias("workbook"), F.lit(s.name).alias("sheet"))
                            for s in sheets])).alias("s"),
    ).select("batch_date", "s.workbook", "s.sheet")
    joined = (per_batch.join(F.broadcast(catalog), ["workbook", "sheet"], "inner")
              .join(sheet_rows, ["batch_date", "workbook", "sheet"], "left")
              .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")))
    named = F.format_string("'%s'!$A$1:$%s$%d", F.col("sheet"), F.col("last"), F.col("rows") + 1)
    return joined.select("batch_date", "workbook", "sheet", "position", "columns", "rows",
                         named.alias("named_range"))


DOCUMENT_SHEETS = (
    ("RV_SAGE_UPLOAD", "RV_Header", "RV", True), ("RV_SAGE_UPLOAD", "RV_Detail", "RV", False),
    ("CR_SAGE_UPLOAD", "Credit_Debit_Notes", "CR", True), ("CR_SAGE_UPLOAD", "Credit_Debit_Details", "CR", False),
    ("SL_SAGE_UPLOAD", "Orders", "SL", True), ("SL_SAGE_UPLOAD", "Order_Details", "SL", False),
)


def document_sheet_counts(routed: DataFrame) -> DataFrame:
    """Rows per batch of the six document sheets, from one pass over the routed lines."""
    aggs = []
    for _, sheet, kind, header in DOCUMENT_SHEETS:
        cond = F.col("doc_type") == kind
        if header:
            cond = cond & (F.col("Line_num") == 1)
        aggs.append(F.count_if(cond).alias(sheet))
    per_batch = routed.groupBy("batch_date").agg(*aggs)
    cells = [F.struct(F.lit(wb).alias("workbook"), F.lit(sheet).alias("sheet"), F.col(sheet).alias("rows"))
             for wb, sheet, _, _ in DOCUMENT_SHEETS]
    return per_batch.select("batch_date", F.explode(F.array(*cells)).alias("c")).select(
        "batch_date", "c.workbook", "c.sheet", "c.rows")


def sheet_counts(workbook: str, sheet: str, df: DataFrame) -> DataFrame:
    """Rows per batch of one sheet, in the shape ``sheet_manifest`` takes."""
    return (df.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows"))
            .select("batch_date", F.lit(workbook).alias("workbook"), F.lit(sheet).alias("sheet"), "rows"))


def render_sales_detail_text(detail: DataFrame) -> DataFrame:
    """The sales detail sheet as all-text cells, as the accounting import reads them."""
    return detail.select(
        "batch_date",
        integer_text(F.col("ORDUNIQ")).alias("ORDUNIQ"),
        integer_text(F.col("LINENUM")).alias("LINENUM"),
        F.coalesce(F.col("ITEM"), F.lit("")).alias("ITEM"),
        F.coalesce(F.col("LOCATION"), F.lit("")).alias("LOCATION"),
        integer_text(F.col("QTYORDERED")).alias("QTYORDERED"),
        double_repr_text(F.col("PRIUNTPRC")).alias("PRIUNTPRC"),
        double_repr_text(F.col("DISCPER")).alias("DISCPER"),
        integer_text(F.col("QTYSHIPPED")).alias("QTYSHIPPED"),
    )


def sheet_as_text(df: DataFrame, keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """Every column but ``keep`` as text: integers plain, decimals as their double text, null blank."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in keep:
            cols.append(c)
        elif isinstance(field.dataType, T.DecimalType):
            cols.append(double_repr_text(c).alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            cols.append(integer_text(c).alias(field.name))
        else:
            cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(field.name))
    return df.select(*cols)
