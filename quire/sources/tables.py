"""Reading the feed and lookup tables.

Feed tables hold one row per landed file line with the file ``path`` and the
``line_no`` that gives file order.  Lookups come from Parquet, a catalog table
or a JDBC query, whichever the deployment uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("feed_files", "order_lines", "stock_moves", "stock_positions", "feed_lines", "stock_feed_lines")
LOOKUP_TABLES = ("account_map", "item_master", "warehouse_stock", "report_switches")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class FeedStore:
    """Lazy handles on every table under one folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def stock_moves(self) -> DataFrame:
        return self.table("stock_moves")

    @property
    def stock_positions(self) -> DataFrame:
        return self.table("stock_positions")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def stock_feed_lines(self) -> DataFrame:
        return self.table("stock_feed_lines")

    @property
    def account_map(self) -> DataFrame:
        return self.table("account_map")

    @property
    def item_master(self) -> DataFrame:
        return self.table("item_master")

    @property
    def warehouse_stock(self) -> DataFrame:
        return self.table("warehouse_stock")

    @property
    def report_switches(self) -> DataFrame:
        return self.table("report_switches")


def read_jdbc_lookup(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A lookup read from the accounting database.

    With a numeric ``partition_column`` and bounds the read is split over
    ``num_partitions`` parallel queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        # Spark refuses partitionColumn together with query, so wrap it as a table.
        reader = (spark.read.format("jdbc").option("url", url)
                  .option("dbtable", f"({query}) lookup_src")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
    return reader.load()
