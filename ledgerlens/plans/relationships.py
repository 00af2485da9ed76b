"""Customer relationships: tenure, dormant accounts and products held together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.operators.conform import as_date_literal
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.plans.segments import rfm_segments
from ledgerlens.session import materialize

SEGMENT_COLUMNS = ["segment", "recency_days", "frequency", "monetary", "avg_txn_amount"]


def customer_tenure(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Whole years since each account owner's first account was opened, beside segment and RFM.

    Owners who never transacted are listed without a segment; accounts without an owner form one row.
    """
    first = (Layers(spark, bronze_dir, as_of).accounts.groupBy(F.col("cust_id").alias("__owner"))
             .agg(F.min("openDate").alias("first_open_date")))
    segments = rfm_segments(spark, bronze_dir, as_of).select("customerId", *SEGMENT_COLUMNS)
    years = F.floor(F.datediff(as_date_literal(as_of), "first_open_date") / 365).cast("bigint")
    return (first.join(segments, F.col("__owner").eqNullSafe(F.col("customerId")), "left")
            .select(F.col("__owner").alias("customerId"), "first_open_date", years.alias("tenure_years"), *SEGMENT_COLUMNS))


def dormant_accounts(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     days: int = 365) -> DataFrame:
    """Accounts without a transaction in the ``days`` before ``as_of``, with balance and last activity.

    Transactions are reduced to one date per account before they meet the accounts.
    """
    layers = Layers(spark, bronze_dir, as_of)
    today = as_date_literal(as_of)
    last = (layers.transactions.where(F.col("accountId").isNotNull() & (utc_date("txn_time") < today))
            .groupBy(F.col("accountId").alias("__active")).agg(utc_date(F.max("txn_time")).alias("last_txn_date")))
    joined = layers.accounts.join(last, F.col("id") == F.col("__active"), "left")
    return (joined.where(F.col("last_txn_date").isNull() | (F.col("last_txn_date") < F.date_sub(today, days)))
            .select(F.col("id").alias("accountId"), F.col("cust_id").alias("customerId"), F.col("type").alias("accountType"),
                    "branchNumber", "openDate", "balance", "last_txn_date",
                    F.datediff(today, "last_txn_date").cast("int").alias("days_inactive")))


def product_cross_sell(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """For each ordered pair of products held together: holders, shared holders, confidence and lift.

    Customers are first counted per set of products, so pairs are formed once per distinct set
    and not once per customer.
    """
    product = F.replace(F.trim(F.lower("type")), F.lit(" "), F.lit("-"))
    held = (Layers(spark, bronze_dir).accounts.select("cust_id", product.alias("product"))
            .where(F.col("cust_id").isNotNull() & (F.col("product") != "")))
    sets = materialize(held.groupBy("cust_id").agg(F.sort_array(F.collect_set("product")).alias("products"))
                       .groupBy("products").agg(F.count(F.lit(1)).alias("customers")))
    everyone = sets.agg(F.sum("customers")).scalar()
    members = sets.select(F.explode("products").alias("product"), "products", "customers")
    holders = members.groupBy("product").agg(F.sum("customers").alias("holders"))
    pairs = (members.select("product", F.explode("products").alias("other_product"), "customers")
             .where("product <> other_product").groupBy("product", "other_product").agg(F.sum("customers").alias("shared_holders")))
    others = holders.toDF("other_product", "other_holders")
    return pairs.join(holders, "product").join(others, "other_product").select(
        "product", "other_product", "holders", "shared_holders",
        (F.col("shared_holders") / F.col("holders")).alias("confidence"),
        # One product of the two counts, so that a pair has the same lift in either order.
        (F.col("shared_holders") * everyone.cast("double") / (F.col("holders") * F.col("other_holders"))).alias("lift"))


# Reference SQL (DuckDB dialect).

CUSTOMER_TENURE_SQL = _sql.with_ctes(*_sql.GOLD_BASE, _sql.CUSTOMER_RFM, _sql.RFM_SCORES) + f"""
SELECT a.customerId, a.first_open_date, {_sql.age('a.first_open_date')} AS tenure_years, s.segment, s.recency_days,
       s.frequency, s.monetary, s.avg_txn_amount
FROM (SELECT cust_id AS customerId, min(openDate) AS first_open_date FROM silver_accounts GROUP BY 1) a
LEFT JOIN rfm_segments s ON a.customerId IS NOT DISTINCT FROM s.customerId"""

DORMANT_ACCOUNTS_SQL = _sql.with_ctes(_sql.SILVER_ACCOUNTS, _sql.SILVER_TRANSACTIONS) + f"""
SELECT a.id AS accountId, a.cust_id AS customerId, a.type AS accountType, a.branchNumber, a.openDate, a.balance,
       l.last_txn_date, CAST(date_diff('day', l.last_txn_date, {_sql.AS_OF}) AS INTEGER) AS days_inactive
FROM silver_accounts a LEFT JOIN (
  SELECT accountId, CAST(max(txn_time) AS DATE) AS last_txn_date FROM silver_transactions
  WHERE txn_time < {_sql.AS_OF} GROUP BY accountId) l ON a.id = l.accountId
WHERE NOT EXISTS (SELECT 1 FROM silver_transactions t WHERE t.accountId = a.id
                  AND t.txn_time >= {_sql.AS_OF} - INTERVAL 365 DAY AND t.txn_time < {_sql.AS_OF})"""

PRODUCT_CROSS_SELL_SQL = """
WITH held AS (SELECT DISTINCT cust_id, replace(trim(lower(type)), ' ', '-') AS product FROM bronze_accounts
              WHERE cust_id IS NOT NULL AND trim(type) <> ''),
holders AS (SELECT product, count(*) AS n FROM held GROUP BY product),
pairs AS (SELECT a.product, b.product AS other_product, count(*) AS n
          FROM held a JOIN held b ON a.cust_id = b.cust_id AND a.product <> b.product GROUP BY 1, 2)
SELECT p.product, p.other_product, h.n AS holders, p.n AS shared_holders, p.n / h.n AS confidence,
       (p.n / h.n) / (o.n / (SELECT count(DISTINCT cust_id) FROM held)) AS lift
FROM pairs p JOIN holders h ON p.product = h.product JOIN holders o ON p.other_product = o.product"""
