"""Positions in file order: line numbers within orders and dense order ids.

A window over a whole order, or over a whole batch, runs in one task, and one
order (all blank order numbers of a day, say) or one day can hold a large share
of the rows.  Both numberings are therefore built from bounded pieces: rows are
cut into buckets of consecutive ``line_no`` values, each bucket is counted, the
small table of counts gets running offsets, and a row's position is its offset
plus its position inside its bucket.  No task sees more than one bucket of one
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import RULES
from quire.session import stage_table

# Width of a bucket of line numbers: 2**16 consecutive positions.
BUCKET_BITS = 16


def ordinal_within(df: DataFrame, group: list[str], order_col: str, out: str,
                   bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``group`` by ``order_col``.

    ``order_col`` must be a non-null integer, distinct within a group.
    """
    tagged = df.withColumn("_ob", F.shiftright(F.col(order_col), bucket_bits))
    counts = tagged.groupBy(*group, "_ob").agg(F.count(F.lit(1)).alias("_on"))
    before = Window.partitionBy(*group).orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_ob", F.coalesce(F.sum("_on").over(before), F.lit(0)).alias("_oo"))
    inside = Window.partitionBy(*group, "_ob").orderBy(order_col)
    # Rows are placed before the join, which then uses the window's sort.
    placed = tagged.withColumn("_op", F.row_number().over(inside))
    return (placed.join(offsets, [*group, "_ob"], "inner")
            .withColumn(out, F.col("_op") + F.col("_oo")).drop("_ob", "_op", "_oo"))


def number_lines(lines: DataFrame, order_id_start: int = RULES.order_id_start,
                 bucket_bits: int = BUCKET_BITS, batch: str = "batch_date") -> DataFrame:
    """Add ``Line_num`` and ``Order_id`` to a batch's order lines, before any filter.

    ``Line_num`` is the line's position among the batch's lines with the same
    ``Ordnum`` (exact text; all null order numbers of a batch form one order) in
    ``line_no`` order.  ``Order_id`` numbers orders by their first line, from
    ``order_id_start``, with no gaps; it restarts every batch.  ``batch`` is the
    column that tells batches apart.
    """
    keys = [batch, "_kn", "_kv"]
    tagged = lines.withColumns({
        "_kn": F.col("Ordnum").isNull(),
        "_kv": F.coalesce(F.col("Ordnum"), F.lit("")),
        "_bucket": F.shiftright(F.col("line_no"), bucket_bits),
    })
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"))
    in_order = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.select(
        *keys, "_bucket", "_first",
        F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        (F.row_number().over(in_order) == 1).alias("_leading"),
    )
    orders = per_bucket.where("_leading").select(*keys, F.col("_first").alias("_first_line"))
    ranked = ordinal_within(orders, [batch], "_first_line", "_rank", bucket_bits)
    order_ids = ranked.select(*keys, (F.col("_rank") + F.lit(order_id_start - 1)).alias("Order_id"))
    bucket_info = per_bucket.select(*keys, "_bucket", "_offset").join(order_ids, keys, "inner")
    inside = Window.partitionBy(*keys, "_bucket").orderBy("line_no")
    # Lines are placed before the join, which then uses the window's sort, and carry their order number once, as key.
    placed = tagged.drop("Ordnum").withColumn("_place", F.row_number().over(inside))
    kept = [F.when(~F.col("_kn"), F.col("_kv")).alias(c) if c == "Ordnum" else c for c in lines.columns if c != batch]
    return (placed.join(bucket_info, [*keys, "_bucket"], "inner")
            .select(batch, *kept, "Order_id", (F.col("_place") + F.col("_offset")).cast("int").alias("Line_num")))


def number_in_file_order(lines: DataFrame, order_id_start: int = RULES.order_id_start,
                         bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """``number_lines``, with the result range-partitioned by batch and ``line_no`` and sorted by them.

    Only the order numbers are moved to be numbered.  The other columns move once, to
    their place in file order, where each line meets its numbers.
    """
    key = ["batch_date", "line_no", "Ordnum"]
    numbers = number_lines(lines.select(*key), order_id_start, bucket_bits)
    rest = [c for c in lines.columns if c not in key]
    both = lines.select(*key, F.struct(*rest).alias("_line")).unionByName(numbers, allowMissingColumns=True)
    # Copies of a line have consecutive numbers, so they count on from the smallest; lines sort before numbers.
    copies = Window.partitionBy(*key).orderBy(F.col("_line").isNull())
    every = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = both.repartitionByRange("batch_date", "line_no").withColumns({
        "Order_id": F.max("Order_id").over(every),
        "Line_num": (F.min("Line_num").over(every) + F.row_number().over(copies) - 1).cast("int"),
    })
    return (met.where("_line is not null").sortWithinPartitions("batch_date", "line_no")
            .select(*key, *[F.col(f"_line.`{c}`") for c in rest], "Order_id", "Line_num"))


def sorted_ordinal(df: DataFrame, group: list[str], order_cols: list[str], out: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position within ``group`` when rows are sorted by ``order_cols``.

    Works for any sortable keys.  Rows are range-partitioned on the group and
    sort keys, so a large group spreads over many tasks, and written with their
    partition once: sampled boundaries differ between two evaluations of one plan.
    Each partition counts its rows per group, the small table of counts (tasks times groups that cross a
    task boundary) gets running offsets, and each row adds its position inside
    its task.  ``order_cols`` must make rows distinct within a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage_table(df.repartitionByRange(n, *group, *order_cols).withColumn("_pid", F.spark_partition_id()), "ordered")
    counts = ranged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_pn"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_pid", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_po"))
    joined = ranged.join(offsets, [*group, "_pid"], "inner")
    inside = Window.partitionBy(*group, "_pid").orderBy(*order_cols)
    return joined.withColumn(out, F.row_number().over(inside) + F.col("_po")).drop("_pid", "_po")


def running_total(df: DataFrame, group: list[str], order_col: str, value: str, out: str,
                  bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the row and all before it within ``group`` by ``order_col``.

    ``order_col`` must be a non-null integer, distinct within a group.
    """
    tagged = df.withColumn("_tb", F.shiftright(F.col(order_col), bucket_bits))
    before = Window.partitionBy(*group).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy(*group, "_tb").agg(F.sum(value).alias("_ts"))
    offsets = sums.select(*group, "_tb", F.coalesce(F.sum("_ts").over(before), F.lit(0)).alias("_to"))
    inside = Window.partitionBy(*group, "_tb").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.join(offsets, [*group, "_tb"], "inner")
            .withColumn(out, F.sum(value).over(inside) + F.col("_to")).drop("_tb", "_to"))


def carry_forward(df: DataFrame, group: list[str], order_cols: list[str], bucket: Column, values: list[str]) -> DataFrame:
    """Replace every null in the columns ``values`` by the latest value before it within ``group``.

    ``bucket`` never falls along ``order_cols`` and cuts a group into pieces that fit a task;
    rows must be distinct by ``order_cols``, and the group's columns not null.
    """
    tagged = df.withColumn("_cb", bucket)
    place = F.struct(*order_cols)
    latest = tagged.groupBy(*group, "_cb").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    before = Window.partitionBy(*group).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(*group, "_cb", *[F.last(v, True).over(before).alias(f"_before_{v}") for v in values])
    inside = Window.partitionBy(*group, "_cb").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    filled = {v: F.coalesce(F.last(v, True).over(inside), F.col(f"_before_{v}")) for v in values}
    return tagged.join(carried, [*group, "_cb"], "inner").withColumns(filled).select(*df.columns)
