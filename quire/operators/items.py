"""Finding the listed item meant by an item number that no item has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = 13


def _with_gaps(df: DataFrame, number: str) -> DataFrame:
    """Each number once for every digit, with that digit left open: ``gap`` and ``rest``."""
    value = F.col(number).cast("bigint")
    places = F.array(*[F.lit(10**at).cast("bigint") for at in range(DIGITS)])
    rest = lambda place: value - value % (place * 10) + value % place
    gaps = F.transform(places, lambda place, at: F.struct(at.alias("gap"), rest(place).alias("rest")))
    return df.select(number, F.inline(gaps))


def near_item_numbers(lines: DataFrame, items: DataFrame) -> DataFrame:
    """For each ordered number that no item has, the items that differ from it in one digit.

    Only numbers of 13 digits are compared.  Two of them differ in exactly one digit if
    they agree with that digit left open, and at most ten numbers do so, which bounds every
    group of the join.  ``same_title`` tells whether a title ordered under the number is one of the item's.
    Both sides are sorted: a size estimate does not know that each item becomes a row per digit,
    and would have all of them sent through the driver.
    """
    number = F.lit(rf"\A[0-9]{{{DIGITS}}}\z")
    titles = items.select(F.trim("ITEMNO").alias("item"), F.trim("DESC").alias("title")).where(F.regexp_like("item", number)).distinct()
    listed = titles.select("item").distinct()
    # An anti join would move below the distinct and shuffle every line.
    ordered = (lines.where(F.regexp_like("ISBN", number)).select(F.col("ISBN").alias("typed"), F.trim("Title").alias("title")).distinct()
               .join(listed.hint("merge"), F.col("typed") == F.col("item"), "left").where("item is null").drop("item"))
    near = _with_gaps(ordered.select("typed").distinct(), "typed").join(_with_gaps(listed, "item").hint("merge"), ["gap", "rest"]).select("typed", "item")
    confirmed = near.join(ordered, "typed").join(titles, ["item", "title"], "left_semi").select("typed", "item").distinct().withColumn("same", F.lit(True))
    return near.join(confirmed, ["typed", "item"], "left").select("typed", "item", F.coalesce("same", F.lit(False)).alias("same_title"))
