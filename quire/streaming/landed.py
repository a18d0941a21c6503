"""Landed rows kept per micro-batch, so every epoch can be recomputed from what has arrived.

A micro-batch writes its rows into partitions tagged with its epoch id.
Rewriting the same epoch after a failure replaces exactly those partitions,
so a replayed epoch never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.sinks.datasets import read_written


class LandedStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def append(self, df: DataFrame, name: str, epoch: int, partition_cols: tuple[str, ...] = ()) -> None:
        """Write one epoch's rows, replacing whatever an earlier attempt of the same epoch wrote.

        Rows are gathered by partition, so a task writes into few folders; a large
        partition is split by size.
        """
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        (df.withColumn("_epoch", F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols, "_epoch").parquet(self.path(name)))

    def read(self, name: str, schema: T.StructType, upto_epoch: int | None = None,
             before_epoch: int | None = None) -> DataFrame:
        df = read_written(self.spark, self.path(name))
        if df is None:
            return self.spark.createDataFrame([], schema)
        if upto_epoch is not None:
            df = df.where(F.col("_epoch") <= upto_epoch)
        if before_epoch is not None:
            df = df.where(F.col("_epoch") < before_epoch)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
