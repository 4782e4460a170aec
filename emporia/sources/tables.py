"""The shop's input tables, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` under the folder. Reads are lazy and
typed by the files, so filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "app_log", "log_lines", "db_changes", "canal_changes", "table_process",
    "order_info", "order_detail", "payment_info", "refund_info",
    "comment_info", "cart_info", "favor_info", "keyword_dictionary",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).order_info`` reads that table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
