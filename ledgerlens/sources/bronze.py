"""The raw ("bronze") CRM extracts and their declared schemas.

Every raw column is nullable text, apart from the two list columns, exactly
as delivered.  Reading with a declared schema (never inference) keeps a
malformed file from silently changing a column type, and lets the Parquet
scan prune columns and push filters.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TEXT = T.StringType()
_TEXT_LIST = T.ArrayType(T.StringType(), True)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS_SCHEMA = _schema(
    ("branchNumber", _TEXT), ("type", _TEXT), ("openDate", _TEXT), ("id", _TEXT),
    ("iban", _TEXT), ("balance", _TEXT), ("currency", _TEXT), ("cust_id", _TEXT))

CUSTOMERS_SCHEMA = _schema(
    ("id", _TEXT), ("type", _TEXT), ("gender", _TEXT), ("birthDate", _TEXT),
    ("workActivity", _TEXT), ("occupationIndustry", _TEXT), ("totalIncome", _TEXT),
    ("relationshipStatus", _TEXT), ("habitationStatus", _TEXT),
    ("addresses_principalResidence_province", _TEXT), ("schoolAttendance", _TEXT),
    ("schools", _TEXT_LIST))

TRANSACTIONS_SCHEMA = _schema(
    ("description", _TEXT), ("currencyAmount", _TEXT), ("accountId", _TEXT),
    ("originationDateTime", _TEXT), ("categoryTags", _TEXT_LIST),
    ("locationRegion", _TEXT), ("locationCity", _TEXT), ("merchantId", _TEXT))

# Short entity name -> (raw table name, schema).
RAW_TABLES = {
    "accounts": ("bronze_accounts", ACCOUNTS_SCHEMA),
    "customers": ("bronze_customers", CUSTOMERS_SCHEMA),
    "transactions": ("bronze_transactions", TRANSACTIONS_SCHEMA),
}


@dataclass(frozen=True)
class BronzeSource:
    """A folder holding one Parquet file or folder per raw table.

    ``root`` is any Hadoop-compatible path; a table lives at
    ``{root}/{table}{suffix}``.
    """

    root: str
    suffix: str = ".parquet"

    def path(self, entity: str) -> str:
        table, _ = RAW_TABLES[entity]
        return f"{self.root.rstrip('/')}/{table}{self.suffix}"

    def read(self, spark: SparkSession, entity: str) -> DataFrame:
        _, schema = RAW_TABLES[entity]
        return spark.read.schema(schema).parquet(self.path(entity))

    def accounts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "accounts")

    def customers(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "customers")

    def transactions(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "transactions")


def attach_raw_tables(spark: SparkSession, source: BronzeSource, database: str | None = None) -> str:
    """Register the raw files as external catalog tables ``bronze_*`` and return their database.

    Nothing is copied: each table points at the delivered files and carries the declared schema.
    A table that exists is used as it is, never dropped.  The default database is named after
    the source folder, so tables of different deliveries do not meet.
    """
    database = database or f"ledgerlens_raw_{hashlib.sha1(source.root.rstrip('/').encode()).hexdigest()[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for entity, (table, schema) in RAW_TABLES.items():
        if not spark.catalog.tableExists(f"{database}.{table}"):
            spark.catalog.createTable(f"{database}.{table}", path=source.path(entity), source="parquet", schema=schema)
    return database
