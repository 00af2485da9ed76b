"""Data-quality audits of the raw and the typed layer.

Single-table checks are aggregates over one scan; orphan checks are anti
joins with hot keys salted.  Long-form reports (``bronze_audit``,
``silver_audit``) are written as tables so each run replaces the last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.parse import parse_instant, parse_mdy_date, parse_number
from ledgerlens.operators.conform import account_columns, customer_columns, raw_age, transaction_columns
from ledgerlens.operators.quality import (audit_rows, duplicate_keys, null_count, null_profile,
                                          orphans, range_profile, row_counts, union_all)
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.sources.bronze import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerlens.sources.tables import TableStore


def bronze_row_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows of each raw table, labelled accounts, customers, transactions."""
    layers = Layers(spark, bronze_dir)
    return row_counts({"accounts": layers.bronze_accounts, "customers": layers.bronze_customers,
                       "transactions": layers.bronze_transactions})


def bronze_nulls_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """SQL NULLs per raw account column."""
    return null_profile(Layers(spark, bronze_dir).bronze_accounts)


def bronze_nulls_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """SQL NULLs per raw customer column; the province count is null_province."""
    cols = {c: c for c in CUSTOMERS_SCHEMA.fieldNames()}
    cols = {("province" if c == "addresses_principalResidence_province" else c): c for c in cols}
    return null_profile(Layers(spark, bronze_dir).bronze_customers, cols)


def bronze_nulls_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """SQL NULLs per raw transaction column."""
    return null_profile(Layers(spark, bronze_dir).bronze_transactions)


def bronze_dup_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw account ids held by more than one row (NULL ids one group)."""
    return duplicate_keys(Layers(spark, bronze_dir).bronze_accounts.select("id"), "id")


def bronze_dup_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw customer ids held by more than one row (NULL ids one group)."""
    return duplicate_keys(Layers(spark, bronze_dir).bronze_customers.select("id"), "id")


def bronze_range_balance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Extremes of the raw balance read as a number, unrounded."""
    bal = parse_number("balance")
    return range_profile(Layers(spark, bronze_dir).bronze_accounts,
                         {"min_balance": F.min(bal), "max_balance": F.max(bal)})


def bronze_range_age_income(spark: SparkSession, bronze_dir: str,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Extremes of raw age (no plausibility filter) and of income at 2 decimals."""
    age = raw_age(parse_mdy_date("birthDate"), as_of)
    income = parse_number("totalIncome")
    return range_profile(Layers(spark, bronze_dir).bronze_customers, {
        "min_age_years": F.min(age).cast("bigint"), "max_age_years": F.max(age).cast("bigint"),
        "min_totalIncome": F.round(F.min(income), 2), "max_totalIncome": F.round(F.max(income), 2)})


def bronze_range_txn(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """First and last UTC transaction date; extremes of amount at 2 decimals."""
    ts = parse_instant("originationDateTime")
    amount = parse_number("currencyAmount")
    return range_profile(Layers(spark, bronze_dir).bronze_transactions, {
        "min_txn_date": utc_date(F.min(ts)), "max_txn_date": utc_date(F.max(ts)),
        "min_amount": F.round(F.min(amount), 2), "max_amount": F.round(F.max(amount), 2)})


def bronze_orphan_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw accounts whose cust_id names no raw customer (NULL included)."""
    layers = Layers(spark, bronze_dir)
    return orphans(layers.bronze_accounts, layers.bronze_customers, "cust_id", "id")


def bronze_orphan_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw transactions whose accountId names no raw account (NULL included)."""
    layers = Layers(spark, bronze_dir)
    return orphans(layers.bronze_transactions, layers.bronze_accounts, "accountId", "id")


def bronze_audit(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                 table: str = "audit_bronze") -> DataFrame:
    """All raw checks as one long table (table_name, check, column_name, value); saved."""
    layers = Layers(spark, bronze_dir)
    acc, cus, tx = layers.bronze_accounts, layers.bronze_customers, layers.bronze_transactions
    report = union_all([
        audit_rows("accounts", acc, null_columns=ACCOUNTS_SCHEMA.fieldNames(), duplicate_key="id",
                   orphan_of=(cus, "cust_id", "id")),
        audit_rows("customers", cus, null_columns=CUSTOMERS_SCHEMA.fieldNames(), duplicate_key="id"),
        audit_rows("transactions", tx, null_columns=TRANSACTIONS_SCHEMA.fieldNames(),
                   orphan_of=(acc, "accountId", "id")),
    ])
    return (store or TableStore(spark)).publish(report, table)


def layer_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw and typed row counts of each entity, side by side."""
    layers = Layers(spark, bronze_dir)
    return row_counts({
        "accounts_bronze": layers.bronze_accounts, "accounts_silver": layers.accounts,
        "customers_bronze": layers.bronze_customers, "customers_silver": layers.customers,
        "transactions_bronze": layers.bronze_transactions, "transactions_silver": layers.transactions})


def silver_nulls_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """NULLs in typed account id, cust_id, balance and openDate."""
    return null_profile(Layers(spark, bronze_dir).accounts, {
        "accountId": "id", "customerId": "cust_id", "balance": "balance", "openDate": "openDate"})


def silver_nulls_customers(spark: SparkSession, bronze_dir: str,
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """NULLs in typed customer id, age (missing, bad or implausible) and income."""
    return null_profile(Layers(spark, bronze_dir, as_of).customers, {
        "customerId": "id", "age": "age", "totalIncome": "totalIncome"})


def silver_nulls_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """NULLs in typed transaction account, amount and time."""
    return null_profile(Layers(spark, bronze_dir).transactions, {
        "accountId": "accountId", "amount": "amount", "txn_time": "txn_time"})


def silver_range_balance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Extremes of typed balance."""
    return range_profile(Layers(spark, bronze_dir).accounts,
                         {"min_balance": F.min("balance"), "max_balance": F.max("balance")})


def silver_range_age_income(spark: SparkSession, bronze_dir: str,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Extremes of plausible age and of income, unrounded."""
    return range_profile(Layers(spark, bronze_dir, as_of).customers, {
        "min_age": F.min("age"), "max_age": F.max("age"),
        "min_income": F.min("totalIncome"), "max_income": F.max("totalIncome")})


def silver_range_txn(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """UTC date span and amount extremes of typed transactions, unrounded."""
    return range_profile(Layers(spark, bronze_dir).transactions, {
        "min_txn_date": utc_date(F.min("txn_time")), "max_txn_date": utc_date(F.max("txn_time")),
        "min_amount": F.min("amount"), "max_amount": F.max("amount")})


def silver_orphan_accounts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Typed accounts whose cust_id names no typed customer."""
    layers = Layers(spark, bronze_dir)
    return orphans(layers.accounts, layers.bronze_customers.select("id"), "cust_id", "id")


def silver_orphan_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Typed transactions whose accountId names no typed account."""
    layers = Layers(spark, bronze_dir)
    return orphans(layers.transactions, layers.bronze_accounts.select("id"), "accountId", "id")


def silver_audit(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                 store: TableStore | None = None, table: str = "audit_silver") -> DataFrame:
    """Typed-layer checks as one long table: row counts, key/measure NULLs, orphans; saved."""
    layers = Layers(spark, bronze_dir, as_of)
    acc, cus, tx = layers.accounts, layers.customers, layers.transactions
    report = union_all([
        audit_rows("accounts", acc, null_columns=["id", "cust_id", "balance", "openDate"],
                   orphan_of=(cus.select("id"), "cust_id", "id")),
        audit_rows("customers", cus, null_columns=["id", "age", "totalIncome"]),
        audit_rows("transactions", tx, null_columns=["accountId", "amount", "txn_time"],
                   orphan_of=(acc.select("id"), "accountId", "id")),
    ])
    return (store or TableStore(spark)).publish(report, table)


# Checked columns: (table label, reported column, raw column, typed column).
SCORECARD_COLUMNS = [
    ("accounts", "balance", "balance", "balance"),
    ("accounts", "branchNumber", "branchNumber", "branchNumber"),
    ("accounts", "openDate", "openDate", "openDate"),
    ("customers", "birthDate", "birthDate", "birthDate"),
    ("customers", "totalIncome", "totalIncome", "totalIncome"),
    ("customers", "age", "birthDate", "age"),
    ("transactions", "currencyAmount", "currencyAmount", "amount"),
    ("transactions", "originationDateTime", "originationDateTime", "txn_time"),
]


def data_quality_scorecard(spark: SparkSession, bronze_dir: str,
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per checked column: raw NULLs, typed NULLs and values lost in typing.

    Each table is scanned once; raw and typed NULLs are counted in one
    aggregate using the same typed-column expressions as the silver layer.
    """
    layers = Layers(spark, bronze_dir, as_of)
    typed = {"accounts": (layers.bronze_accounts, account_columns()),
             "customers": (layers.bronze_customers, customer_columns(as_of)),
             "transactions": (layers.bronze_transactions, transaction_columns())}
    parts = []
    for table, (raw, exprs) in typed.items():
        checks = [(name, r, t) for (tb, name, r, t) in SCORECARD_COLUMNS if tb == table]
        agg = raw.agg(F.count(F.lit(1)).alias("row_count"),
                      *[null_count(r).alias(f"b{i}") for i, (_, r, _) in enumerate(checks)],
                      *[F.count_if(exprs[t].isNull()).cast("bigint").alias(f"s{i}")
                        for i, (_, _, t) in enumerate(checks)])
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                         F.col("row_count"), F.col(f"b{i}").alias("bronze_nulls"),
                         F.col(f"s{i}").alias("silver_nulls"))
                for i, (name, _, _) in enumerate(checks)]
        parts.append(agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return union_all(parts).select(
        "table_name", "column_name", "row_count", "bronze_nulls", "silver_nulls",
        (F.col("silver_nulls") - F.col("bronze_nulls")).alias("lost_in_typing"))


# Reference SQL (DuckDB dialect) restating each audit over the raw views.

BRONZE_ROW_COUNTS_SQL = """
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_accounts
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM bronze_customers
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM bronze_transactions
"""


def _nulls_sql(table: str, columns: dict[str, str]) -> str:
    parts = ", ".join(f"CAST(count_if({src} IS NULL) AS BIGINT) AS null_{name}" for name, src in columns.items())
    return f"SELECT {parts} FROM {table}"


BRONZE_NULLS_ACCOUNTS_SQL = _nulls_sql("bronze_accounts", {c: c for c in ACCOUNTS_SCHEMA.fieldNames()})
BRONZE_NULLS_CUSTOMERS_SQL = _nulls_sql("bronze_customers", {
    ("province" if c == "addresses_principalResidence_province" else c): c for c in CUSTOMERS_SCHEMA.fieldNames()})
BRONZE_NULLS_TRANSACTIONS_SQL = _nulls_sql("bronze_transactions", {c: c for c in TRANSACTIONS_SCHEMA.fieldNames()})
BRONZE_DUP_ACCOUNTS_SQL = "SELECT id, CAST(count(*) AS BIGINT) AS cnt FROM bronze_accounts GROUP BY id HAVING count(*) > 1"
BRONZE_DUP_CUSTOMERS_SQL = "SELECT id, CAST(count(*) AS BIGINT) AS cnt FROM bronze_customers GROUP BY id HAVING count(*) > 1"
BRONZE_RANGE_BALANCE_SQL = f"""
SELECT min({_sql.number('balance')}) AS min_balance, max({_sql.number('balance')}) AS max_balance
FROM bronze_accounts"""
BRONZE_RANGE_AGE_INCOME_SQL = f"""
SELECT min({_sql.age(_sql.mdy_date('birthDate'))}) AS min_age_years,
       max({_sql.age(_sql.mdy_date('birthDate'))}) AS max_age_years,
       {_sql.cents('min(' + _sql.number('totalIncome') + ')')} AS min_totalIncome,
       {_sql.cents('max(' + _sql.number('totalIncome') + ')')} AS max_totalIncome
FROM bronze_customers"""
BRONZE_RANGE_TXN_SQL = f"""
SELECT CAST(min({_sql.instant('originationDateTime')}) AS DATE) AS min_txn_date,
       CAST(max({_sql.instant('originationDateTime')}) AS DATE) AS max_txn_date,
       {_sql.cents('min(' + _sql.number('currencyAmount') + ')')} AS min_amount,
       {_sql.cents('max(' + _sql.number('currencyAmount') + ')')} AS max_amount
FROM bronze_transactions"""
BRONZE_ORPHAN_ACCOUNTS_SQL = """
SELECT a.* FROM bronze_accounts a
WHERE NOT EXISTS (SELECT 1 FROM bronze_customers c WHERE c.id = a.cust_id)"""
BRONZE_ORPHAN_TRANSACTIONS_SQL = """
SELECT t.* FROM bronze_transactions t
WHERE NOT EXISTS (SELECT 1 FROM bronze_accounts a WHERE a.id = t.accountId)"""


def _long_audit_sql(label: str, table: str, null_columns: list[str], dup_key: str | None,
                    orphan: tuple[str, str, str] | None) -> str:
    parts = [f"SELECT '{label}' AS table_name, 'row_count' AS \"check\", CAST(NULL AS VARCHAR) AS column_name, "
             f"CAST(count(*) AS BIGINT) AS value FROM {table}"]
    parts += [f"SELECT '{label}', 'null_count', '{c}', CAST(count_if({c} IS NULL) AS BIGINT) FROM {table}"
              for c in null_columns]
    if dup_key:
        parts.append(f"SELECT '{label}', 'duplicate_ids', '{dup_key}', CAST(coalesce(sum(cnt), 0) AS BIGINT) "
                     f"FROM (SELECT count(*) AS cnt FROM {table} GROUP BY {dup_key} HAVING count(*) > 1)")
    if orphan:
        parent, fk, pk = orphan
        parts.append(f"SELECT '{label}', 'orphans', '{fk}', CAST(count(*) AS BIGINT) FROM {table} x "
                     f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = x.{fk})")
    return "\nUNION ALL ".join(parts)


BRONZE_AUDIT_SQL = "\nUNION ALL ".join([
    _long_audit_sql("accounts", "bronze_accounts", ACCOUNTS_SCHEMA.fieldNames(), "id",
                    ("bronze_customers", "cust_id", "id")),
    _long_audit_sql("customers", "bronze_customers", CUSTOMERS_SCHEMA.fieldNames(), "id", None),
    _long_audit_sql("transactions", "bronze_transactions", TRANSACTIONS_SCHEMA.fieldNames(), None,
                    ("bronze_accounts", "accountId", "id")),
])

_SILVER = _sql.with_ctes(_sql.SILVER_ACCOUNTS, _sql.SILVER_CUSTOMERS, _sql.SILVER_TRANSACTIONS)

LAYER_RECONCILIATION_SQL = _SILVER + """
SELECT 'accounts_bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_accounts
UNION ALL SELECT 'accounts_silver', CAST(count(*) AS BIGINT) FROM silver_accounts
UNION ALL SELECT 'customers_bronze', CAST(count(*) AS BIGINT) FROM bronze_customers
UNION ALL SELECT 'customers_silver', CAST(count(*) AS BIGINT) FROM silver_customers
UNION ALL SELECT 'transactions_bronze', CAST(count(*) AS BIGINT) FROM bronze_transactions
UNION ALL SELECT 'transactions_silver', CAST(count(*) AS BIGINT) FROM silver_transactions"""
SILVER_NULLS_ACCOUNTS_SQL = _SILVER + _nulls_sql("silver_accounts", {
    "accountId": "id", "customerId": "cust_id", "balance": "balance", "openDate": "openDate"})
SILVER_NULLS_CUSTOMERS_SQL = _SILVER + _nulls_sql("silver_customers", {
    "customerId": "id", "age": "age", "totalIncome": "totalIncome"})
SILVER_NULLS_TRANSACTIONS_SQL = _SILVER + _nulls_sql("silver_transactions", {
    "accountId": "accountId", "amount": "amount", "txn_time": "txn_time"})
SILVER_RANGE_BALANCE_SQL = _SILVER + "SELECT min(balance) AS min_balance, max(balance) AS max_balance FROM silver_accounts"
SILVER_RANGE_AGE_INCOME_SQL = _SILVER + """
SELECT min(age) AS min_age, max(age) AS max_age, min(totalIncome) AS min_income, max(totalIncome) AS max_income
FROM silver_customers"""
SILVER_RANGE_TXN_SQL = _SILVER + """
SELECT CAST(min(txn_time) AS DATE) AS min_txn_date, CAST(max(txn_time) AS DATE) AS max_txn_date,
       min(amount) AS min_amount, max(amount) AS max_amount FROM silver_transactions"""
SILVER_ORPHAN_ACCOUNTS_SQL = _SILVER + """
SELECT a.* FROM silver_accounts a WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.id = a.cust_id)"""
SILVER_ORPHAN_TRANSACTIONS_SQL = _SILVER + """
SELECT t.* FROM silver_transactions t WHERE NOT EXISTS (SELECT 1 FROM silver_accounts a WHERE a.id = t.accountId)"""
SILVER_AUDIT_SQL = _SILVER + "\nUNION ALL ".join([
    _long_audit_sql("accounts", "silver_accounts", ["id", "cust_id", "balance", "openDate"], None,
                    ("silver_customers", "cust_id", "id")),
    _long_audit_sql("customers", "silver_customers", ["id", "age", "totalIncome"], None, None),
    _long_audit_sql("transactions", "silver_transactions", ["accountId", "amount", "txn_time"], None,
                    ("silver_accounts", "accountId", "id")),
])


def _scorecard_sql() -> str:
    sources = {"accounts": ("bronze_accounts", "silver_accounts"),
               "customers": ("bronze_customers", "silver_customers"),
               "transactions": ("bronze_transactions", "silver_transactions")}
    parts = []
    for table, name, raw, typed in SCORECARD_COLUMNS:
        b, s = sources[table]
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM {b}) AS row_count, "
            f"(SELECT CAST(count_if({raw} IS NULL) AS BIGINT) FROM {b}) AS bronze_nulls, "
            f"(SELECT CAST(count_if({typed} IS NULL) AS BIGINT) FROM {s}) AS silver_nulls")
    body = "\nUNION ALL ".join(parts)
    return _SILVER + f"SELECT *, silver_nulls - bronze_nulls AS lost_in_typing FROM ({body})"


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()
