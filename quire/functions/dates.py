"""Dates in the feeds: lenient order dates and the fixed text forms of run dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_order_date(col: Column) -> Column:
    """Read an order date written as yyyy-MM-dd, M/d/yyyy or yyyyMMdd.

    Surrounding spaces are ignored.  Anything else, an impossible calendar date
    included, gives null.
    """
    text = F.trim(col)
    us = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    compact = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
    # All forms become yyyy-M-d, which a cast reads much faster than a date pattern does.
    return (F.when(F.regexp_like(text, F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), text)
            .when(F.regexp_like(text, F.lit(us)), F.regexp_replace(text, us, "$3-$1-$2"))
            .when(F.regexp_like(text, F.lit(compact)), F.regexp_replace(text, compact, "$1-$2-$3"))
            .try_cast("date"))


def month_day_year(col: Column) -> Column:
    """A date as month/day/year without zero padding, e.g. 4/7/2026."""
    return F.date_format(col, "M/d/yyyy")


def mmddyy(col: Column) -> Column:
    return F.date_format(col, "MMddyy")
