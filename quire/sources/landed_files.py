"""Reading landed text files of any size as numbered raw lines.

Large files are read in splits, so a line's number is not known where it is read.
Each split counts its lines first; running totals over the splits of a file then say
at which line a split begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def read_landed_lines(spark: SparkSession, *locations: str) -> DataFrame:
    """``file``, ``line_no`` (from 1, without gaps), ``line`` (binary) and the partition columns of uncompressed text files.

    A line ends at a line feed only; carriage returns and any other bytes stay as
    they are, also a byte order mark at the start of a file.  Empty lines count, and
    nothing after the last line feed is no line.
    """
    # The text reader decodes nothing, so bytes that are not UTF-8 pass unchanged.
    raw = spark.read.option("lineSep", "\n").text(list(locations))
    folders = [c for c in raw.columns if c != "value"]
    # Numbers that rise along a split without a gap; the same in both passes, which read the same splits.
    lines = raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"),
                       F.col("value").cast("binary").alias("line"), F.col("_metadata.file_size").alias("_bytes"), *folders)
    splits = lines.groupBy("file", "_split").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_read"), F.first("_bytes").alias("_bytes"))
    of_file = Window.partitionBy("file")
    before = of_file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte order mark; the file is then longer than its lines.
    splits = splits.select("file", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_start") + 1).alias("_shift"),
                           (F.col("_bytes") - F.sum("_read").over(of_file)).isin(2, 3).alias("_marked"))
    numbered = lines.drop("_bytes").join(splits, ["file", "_split"]).withColumn("line_no", F.col("_at") + F.col("_shift"))
    marked = F.col("_marked") & (F.col("line_no") == 1)
    line = F.when(marked, F.concat(F.encode(F.lit(BYTE_ORDER_MARK), "UTF-8"), "line")).otherwise(F.col("line"))
    return numbered.select("file", "line_no", line.alias("line"), *folders)
