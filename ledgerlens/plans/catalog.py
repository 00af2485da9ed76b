"""Reading and publishing layer tables through the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans._common import Layers
from ledgerlens.sources.bronze import BronzeSource, attach_raw_tables
from ledgerlens.sources.tables import TableStore


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A layer table by bare (current database) or qualified name."""
    return spark.table(name)


def table_scan(spark: SparkSession, bronze_dir: str, table: str = "bronze_accounts",
               database: str | None = None) -> DataFrame:
    """Attach the raw files as catalog tables and scan one of them by qualified name."""
    database = attach_raw_tables(spark, BronzeSource(bronze_dir), database)
    return read_table(spark, f"{database}.{table}")


def table_publish(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                  table: str = "silver_accounts") -> DataFrame:
    """Replace ``table`` with the typed accounts and return the table as read back."""
    store = store or TableStore(spark)
    return store.publish(Layers(spark, bronze_dir).accounts, table)
