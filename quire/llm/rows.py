"""Telling the rows of a table apart when ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import stage_table


def with_row_ids(df: DataFrame, id_col: str = "doc_id", name: str = "_row") -> DataFrame:
    """``df`` with a unique, non-null bigint ``name`` that sorts as ``id_col`` does.

    Unique integer ids serve as they are.  Otherwise rows are numbered in the order
    of their id (nulls first) and content, and written once, so that every later
    read sees the same numbers.
    """
    if df.schema[id_col].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint"):
        repeated = df.groupBy(F.col(f"`{id_col}`").alias("id")).count().where("count > 1 or id is null")
        if repeated.isEmpty():
            return df.withColumn(name, F.col(f"`{id_col}`").cast("bigint"))
    keys = [F.col(f"`{id_col}`").asc_nulls_first(), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    return stage_table(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(name, F.monotonically_increasing_id()), "rows")


def with_places(df: DataFrame, key: str, order: list[Column], name: str = "place") -> DataFrame:
    """``df`` with each row's place among the rows of its ``key``, from 1, in the given order.

    Rows are range-partitioned by key and order, so a key with very many rows is
    numbered by many tasks, each of which starts after the rows of the tasks before it.
    """
    part = f"_part_of_{name}"
    placed = stage_table(df.repartitionByRange(F.col(key), *order).withColumn(part, F.spark_partition_id()), "placed")
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(key, part).agg(F.count(F.lit(1)).alias(name))
    starts = counts.select(F.col(key).alias(f"_key_of_{name}"), F.col(part).alias(f"_{part}"), F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_before_{name}"))
    own = placed.withColumn(name, F.row_number().over(Window.partitionBy(key, part).orderBy(*order)).cast("bigint"))
    joined = own.join(starts, F.col(key).eqNullSafe(F.col(f"_key_of_{name}")) & (F.col(part) == F.col(f"_{part}")))
    return joined.withColumn(name, F.col(name) + F.col(f"_before_{name}")).select(*df.columns, name)
