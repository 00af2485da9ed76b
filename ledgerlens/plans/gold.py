"""Gold KPIs: enriched transactions, customer RFM, branch and month summaries.

Aggregates are computed from per-account partials joined to the accounts
(see ``operators.enrich``), which equals aggregating the row-level join while
shuffling far fewer rows and never concentrating a hot account in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.enrich import enrich, enriched_activity
from ledgerlens.operators.kpi import branch_summary as _branch_summary
from ledgerlens.operators.kpi import customer_rfm as _customer_rfm
from ledgerlens.operators.kpi import monthly_trend as _monthly_trend
from ledgerlens.operators.ranking import OrderBy, top_n
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers

TOP_CUSTOMERS = [OrderBy("monetary", descending=True, nulls_first=False), OrderBy("customerId")]
TOP_BRANCHES = [OrderBy("total_amount", descending=True, nulls_first=False), OrderBy("branchNumber")]


def tx_enriched(spark: SparkSession, bronze_dir: str, view_name: str | None = "tx_enriched") -> DataFrame:
    """Each typed transaction with its account's customer, branch and type.

    One row per (transaction, account row) pair with equal ids; orphans drop
    out and duplicated account ids multiply.  Registered as a temp view.
    """
    layers = Layers(spark, bronze_dir)
    out = enrich(layers.transactions, layers.accounts)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def customer_rfm(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: days since last transaction, count, total and mean amount."""
    layers = Layers(spark, bronze_dir, as_of)
    return _customer_rfm(enriched_activity(layers.transactions, layers.accounts), as_of)


def top_customers(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest monetary; NULL last, ties by id."""
    return top_n(customer_rfm(spark, bronze_dir, as_of), TOP_CUSTOMERS, n)


def top_customers_from_raw(spark: SparkSession, bronze_dir: str,
                           as_of: dt.date | str = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """From the raw extracts: the 20 highest-spending customers and their recency."""
    return top_customers(spark, bronze_dir, as_of, n)


def branch_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per branch: distinct transacting customers and accounts, count, total, mean."""
    layers = Layers(spark, bronze_dir)
    return _branch_summary(enriched_activity(layers.transactions, layers.accounts))


def top_branches(spark: SparkSession, bronze_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` branches with the highest unrounded total."""
    return top_n(branch_summary(spark, bronze_dir), TOP_BRANCHES, n)


def monthly_trend(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count, total and mean per UTC calendar month (NULL month one row)."""
    layers = Layers(spark, bronze_dir)
    return _monthly_trend(enriched_activity(layers.transactions, layers.accounts, by_month=True))


# Reference SQL (DuckDB dialect) for the gold KPIs over the raw views.

_GOLD = _sql.with_ctes(*_sql.GOLD_BASE, _sql.CUSTOMER_RFM, _sql.BRANCH_SUMMARY, _sql.MONTHLY_TREND)

TX_ENRICHED_SQL = _GOLD + "SELECT * FROM tx_enriched"
CUSTOMER_RFM_SQL = _GOLD + "SELECT * FROM customer_rfm"
TOP_CUSTOMERS_SQL = _GOLD + """
SELECT * FROM customer_rfm ORDER BY monetary DESC NULLS LAST, customerId ASC NULLS FIRST LIMIT 20"""
BRANCH_SUMMARY_SQL = _GOLD + "SELECT * FROM branch_summary"
TOP_BRANCHES_SQL = _GOLD + """
SELECT * FROM branch_summary ORDER BY total_amount DESC NULLS LAST, branchNumber ASC NULLS FIRST LIMIT 20"""
MONTHLY_TREND_SQL = _GOLD + "SELECT * FROM monthly_trend"
