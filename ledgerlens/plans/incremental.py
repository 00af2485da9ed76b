"""Working new deliveries into the KPI tables without a rebuild.

KPIs are sums, counts, maxima and distinct counts over enriched transactions,
so partial aggregates are all that has to be kept of earlier deliveries:

* ``account_records``: the account rows delivered so far;
* ``account_activity``: transactions per account id and month, also of accounts that are not known yet;
* ``kpi_activity``: the same with the attributes of every matching account row.

A delivery gains the enriched rows of its own transactions with all accounts,
and those of earlier transactions with its own accounts.  Only customers,
branches and months with a gain are computed again and replaced.  All tables
change at once, together with the label of the delivery, so a stopped load can
be repeated and a repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum
from ledgerlens.operators import kpi
from ledgerlens.operators.enrich import account_activity, attach_accounts
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.session import written
from ledgerlens.sources.tables import TableStore

DEFAULT_CUTOFF = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)

# Per KPI table its key, and the columns with its transactions and their total.
KPI_TABLES = {
    "gold_customer_rfm": ("customerId", "frequency", "monetary"),
    "gold_branch_summary": ("branchNumber", "transactions", "total_amount"),
    "gold_monthly_trend": ("month", "transactions", "total_amount"),
}


def kpi_rows(table: str, activity: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The rows of a KPI table over enriched activity by month."""
    if table == "gold_customer_rfm":
        return kpi.customer_rfm(activity, as_of)
    return kpi.branch_summary(activity) if table == "gold_branch_summary" else kpi.monthly_trend(activity)


def kpi_totals(rows: DataFrame, table: str) -> DataFrame:
    """One row with ``table_name``, ``row_count``, ``transactions`` and ``total_amount`` of a KPI table."""
    _, count, total = KPI_TABLES[table]
    return rows.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                    F.coalesce(F.sum(count), F.lit(0)).cast("long").alias("transactions"), exact_sum(total).alias("total_amount"))


def load_delivery(store: TableStore, accounts: DataFrame, transactions: DataFrame, delivery: str,
                  as_of: dt.date | str = DEFAULT_AS_OF, first: bool = False) -> dict[str, int]:
    """Work typed accounts and transactions into the KPI tables; returns the number of rows updated in each.

    ``delivery`` labels the load: one that is part of the tables already changes nothing and updates 0 rows.
    With ``first`` the tables start anew.  Recency counts to ``as_of``; to move it for customers without new
    transactions too, start anew.
    """
    if not first and store.has_batch("kpi_activity", delivery):
        return dict.fromkeys(KPI_TABLES, 0)
    new_records = accounts.select("id", "cust_id", "branchNumber", "type")
    new_activity = written(account_activity(transactions, by_month=True))
    if first:
        gains = written(attach_accounts(new_activity, new_records))
        activity = gains
    else:
        old_records, old_activity = store.read("account_records"), store.read("account_activity")
        gains = written(attach_accounts(new_activity, old_records.unionByName(new_records))
                        .unionByName(attach_accounts(old_activity, new_records)))
        activity = store.read("kpi_activity").unionByName(gains)

    changes = {}
    for table, (key, _, _) in KPI_TABLES.items():
        touched = gains.select(F.col(key).alias("__touched")).distinct()
        rows = activity if first else activity.join(touched, F.col(key).eqNullSafe(F.col("__touched")), "left_semi")
        changes[table] = kpi_rows(table, rows, as_of)
    parts = {"account_records": new_records, "account_activity": new_activity, "kpi_activity": gains}
    if first:
        store.publish_all({**changes, **parts}, batch=delivery)
    else:
        store.change({table: (df, [KPI_TABLES[table][0]]) for table, df in changes.items()}, parts, batch=delivery)
    # A struct is never NULL, so a missing key counts as one.
    counts = gains.agg(*[F.count_distinct(F.struct(key)).alias(table) for table, (key, _, _) in KPI_TABLES.items()])
    return counts.first().asDict()


def _split(layers: Layers, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Transactions before ``cutoff``, and all others including those without a time."""
    before = F.coalesce(F.col("txn_time") < F.lit(cutoff), F.lit(False))
    return layers.transactions.where(before), layers.transactions.where(~before)


def gold_incremental_load(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                          cutoff: dt.datetime = DEFAULT_CUTOFF, store: TableStore | None = None) -> DataFrame:
    """Build the KPI tables from accounts and transactions before ``cutoff``, then work in all others.

    Returns per table its rows, those that the second delivery updated, its transactions and their total.
    """
    store = store or TableStore(spark, database="ledgerlens_deliveries")
    layers = Layers(spark, bronze_dir, as_of)
    opened = F.coalesce(F.col("openDate") < F.lit(cutoff.date()), F.lit(False))
    early, late = _split(layers, cutoff)
    load_delivery(store, layers.accounts.where(opened), early, "first", as_of, first=True)
    updated = load_delivery(store, layers.accounts.where(~opened), late, "second", as_of)
    report = [kpi_totals(store.read(table), table).withColumn("updated_rows", F.lit(updated[table]).cast("long")) for table in KPI_TABLES]
    return reduce(DataFrame.unionByName, report).select("table_name", "row_count", "updated_rows", "transactions", "total_amount")


def customer_rfm_upsert(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                        cutoff: dt.datetime = DEFAULT_CUTOFF, store: TableStore | None = None) -> DataFrame:
    """gold_customer_rfm built from transactions before ``cutoff``, with all others merged in as one batch."""
    store = store or TableStore(spark, database="ledgerlens_incremental")
    layers = Layers(spark, bronze_dir, as_of)
    early, late = _split(layers, cutoff)
    load_delivery(store, layers.accounts, early, "before", as_of, first=True)
    load_delivery(store, layers.accounts.limit(0), late, f"from {cutoff.isoformat()}", as_of)
    return store.read("gold_customer_rfm")


# Reference SQL (DuckDB dialect).

GOLD_INCREMENTAL_LOAD_SQL = _sql.with_ctes(*_sql.GOLD_BASE, _sql.CUSTOMER_RFM, _sql.BRANCH_SUMMARY, _sql.MONTHLY_TREND, """
gains AS (
  SELECT a.cust_id AS customerId, a.branchNumber, date_trunc('month', t.txn_time) AS month
  FROM silver_transactions t JOIN silver_accounts a ON t.accountId = a.id
  WHERE NOT (coalesce(t.txn_time < TIMESTAMP '2023-07-01', false) AND coalesce(a.openDate < DATE '2023-07-01', false)))""") + """
SELECT 'gold_customer_rfm' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customerId FROM gains)) AS updated_rows,
       CAST(sum(frequency) AS BIGINT) AS transactions, sum(monetary) AS total_amount FROM customer_rfm
UNION ALL SELECT 'gold_branch_summary', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT branchNumber FROM gains)),
       CAST(sum(transactions) AS BIGINT), sum(total_amount) FROM branch_summary
UNION ALL SELECT 'gold_monthly_trend', CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT month FROM gains)),
       CAST(sum(transactions) AS BIGINT), sum(total_amount) FROM monthly_trend"""
