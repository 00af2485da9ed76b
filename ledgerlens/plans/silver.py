"""Typed (silver) tables as queries, and the age rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.conform import customer_age as _customer_age
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers


def silver_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Typed accounts, one row per raw row; iban dropped."""
    return Layers(spark, bronze_dir).accounts


def silver_customers(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Typed customers, one row per raw row, with plausible age at ``as_of``."""
    return Layers(spark, bronze_dir, as_of).customers


def silver_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Typed transactions, one row per raw row: amount double, txn_time UTC instant."""
    return Layers(spark, bronze_dir).transactions


def customer_age(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """id, birthDate and age in 365-day years (NULL outside 18..100)."""
    return _customer_age(Layers(spark, bronze_dir, as_of).bronze_customers, as_of)


def table_preview(spark: SparkSession, bronze_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of silver_accounts, for inspection."""
    return Layers(spark, bronze_dir).accounts.limit(n)


# Reference SQL (DuckDB dialect) for the typed tables.

SILVER_ACCOUNTS_SQL = _sql.with_ctes(_sql.SILVER_ACCOUNTS) + "SELECT * FROM silver_accounts"
SILVER_CUSTOMERS_SQL = _sql.with_ctes(_sql.SILVER_CUSTOMERS) + "SELECT * FROM silver_customers"
SILVER_TRANSACTIONS_SQL = _sql.with_ctes(_sql.SILVER_TRANSACTIONS) + "SELECT * FROM silver_transactions"
CUSTOMER_AGE_SQL = _sql.with_ctes(_sql.SILVER_CUSTOMERS) + "SELECT id, birthDate, age FROM silver_customers"
