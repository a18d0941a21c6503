"""Order-line rules: screening, account remapping, cleaning and routing.

A rule that drops lines never drops a line because a value is null: every
test is made null-safe, so missing data flows through to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.config import RULES, Rules
from quire.functions.dates import mmddyy, parse_order_date

ORDER_FIELDS = [
    "Ordnum", "Otype", "Otypesra", "Ponumber", "Billto", "Billtoname", "Bcntry", "Shipto", "Shipname",
    "ISBN", "Title", "Client", "Qty", "Ext", "Price", "Discount", "Currenttyp", "RettyP", "Linekey",
    "Ingwhs", "St_name", "Pdate",
]

CLEAN_COLUMNS = (["batch_date", "path", "line_no", "Line_num", "Order_id"] + ORDER_FIELDS
                 + ["Crossref", "Whs", "Rep_inv", "Repqty", "Review", "Post", "Traninfo"])

def hundred() -> Column:
    """100 as a decimal(18,4), the discount of a free review copy."""
    return F.lit(100).cast("decimal(18,4)")


def _true(cond: Column) -> Column:
    """A condition that counts as false where it is null."""
    return F.coalesce(cond, F.lit(False))


def account_crossref(account_map: DataFrame) -> DataFrame:
    """One row per mapped account: the greatest non-null ``Ssacct`` wins.

    Keys are exact text; the result has one row per distinct ``Billto``, so
    joining it never multiplies lines.
    """
    return (account_map.groupBy("Billto")
            .agg(F.max("Ssacct").alias("_ssacct"))
            .withColumn("_mapped", F.lit(True)))


def screen_lines(numbered: DataFrame, account_map: DataFrame | None, rules: Rules = RULES) -> DataFrame:
    """Drop unbillable lines, bill one account to its ship-to, then remap accounts.

    Dropped: zero quantity, placeholder ISBNs, excluded accounts (tested before
    any remap) and the excluded ISBN prefix.  The cross-reference is one hop.
    Without a cross-reference every line keeps its account.
    """
    drop = (_true(F.col("Qty") == 0)
            | _true(F.col("ISBN").isin(*rules.placeholder_isbns))
            | _true(F.col("Billto").isin(*rules.excluded_accounts))
            | _true(F.col("ISBN").startswith(rules.excluded_isbn_prefix)))
    kept = numbered.where(~drop).withColumn(
        "Billto",
        F.when(F.col("Billto") == rules.ship_to_billed_account, F.col("Shipto")).otherwise(F.col("Billto")))
    if account_map is None:
        return kept.withColumn("Crossref", F.lit(None).cast("string"))
    mapped = kept.join(account_crossref(account_map), "Billto", "left")
    hit = _true(F.col("_mapped"))
    return (mapped.withColumns({
        "Billto": F.when(hit, F.col("_ssacct")).otherwise(F.col("Billto")),
        "Crossref": F.when(hit, F.lit("X")),
    }).drop("_ssacct", "_mapped"))


def clean_lines(screened: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return, price, discount, warehouse and tagging rules, in that order.

    Adjustment lines (``Otypesra`` starting with S or R) are dropped after the
    order number gets its ``I`` suffix.
    """
    is_return_code = F.col("RettyP").isin(*rules.return_codes)
    step1 = screened.withColumn(
        "Otype",
        F.when(is_return_code | (F.col("Price") == 0) | (F.col("Ext") < 0), F.lit("Return"))
        .otherwise(F.col("Otype")))
    step2 = step1.withColumns({
        "Price": F.abs(F.col("Price")).cast("decimal(18,4)"),
        "Discount": F.when(F.col("Ext") == 0, hundred()).otherwise(F.col("Discount")).cast("decimal(18,4)"),
        "Whs": (F.when(F.col("RettyP").isin(*rules.damage_codes), F.lit("DAMAGE"))
                .when(F.col("Ingwhs") == "HH", F.lit("IPS"))
                .otherwise(F.lit("ING"))),
        "Ordnum": F.concat(F.col("Ordnum"), F.lit("I")),
    })
    step3 = step2.where(~_true(F.substring(F.col("Otypesra"), 1, 1).isin("S", "R")))
    tag = mmddyy(parse_order_date(F.col("Pdate")))
    not_return = ~_true(F.col("Otype") == "Return")
    return step3.withColumns({
        "Rep_inv": F.col("Ordnum"),
        "Repqty": F.col("Qty"),
        "Review": F.lit("REVIEW"),
        "Post": F.lit("FALSE"),
        "Traninfo": (F.when(F.col("Discount") == hundred(), F.concat(F.lit("TRANSFILEREV_"), tag))
                     .when(not_return, F.concat(F.lit("TRANSFILE_"), tag))),
    })


def doc_type() -> Column:
    """Review copy if the discount is 100, else credit if a return, else sale.

    Review beats return; a null type or discount is a sale.
    """
    return (F.when(F.col("Discount") == hundred(), F.lit("RV"))
            .when(F.col("Otype") == "Return", F.lit("CR"))
            .otherwise(F.lit("SL")))


def route_lines(cleaned: DataFrame) -> DataFrame:
    """Add ``doc_type``; the three types partition the cleaned lines."""
    return cleaned.withColumn("doc_type", doc_type())


def pdate_failures(routed: DataFrame) -> DataFrame:
    """Routed lines whose order date cannot be read."""
    return (routed.where(parse_order_date(F.col("Pdate")).isNull())
            .select("batch_date", "path", "line_no", "Ordnum", "Pdate", "doc_type"))
