"""Small raw tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from ledgerlens.sources.bronze import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA


def _pad(row: tuple, width: int) -> tuple:
    return tuple(row) + (None,) * (width - len(row))


def write_bronze(spark: SparkSession, customers=(), accounts=(), transactions=()) -> str:
    """Write raw tables as Parquet into a new folder and return it.

    Rows are positional in the raw column order; missing trailing values are NULL.
    """
    folder = tempfile.mkdtemp(prefix="ledgerlens-bronze-")
    for name, schema, rows in (("bronze_customers", CUSTOMERS_SCHEMA, customers),
                               ("bronze_accounts", ACCOUNTS_SCHEMA, accounts),
                               ("bronze_transactions", TRANSACTIONS_SCHEMA, transactions)):
        width = len(schema.fields)
        df = spark.createDataFrame([_pad(r, width) for r in rows], schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def customer(cid, birth=None, income=None):
    """A raw customer row: id, type, gender, birthDate, ..., totalIncome."""
    return (cid, "personal", "F", birth, None, None, income)


def account(aid, cust, branch=None, balance=None, open_date=None, acct_type="chequing"):
    """A raw account row in column order branchNumber, type, openDate, id, iban, balance, currency, cust_id."""
    return (branch, acct_type, open_date, aid, None, balance, "CAD", cust)


def txn(account_id, amount, when, merchant=None):
    """A raw transaction row: description, currencyAmount, accountId, originationDateTime, ..."""
    return ("TEST", amount, account_id, when, None, None, None, merchant)
