"""Table builds: silver, gold, segments, clusters, and the full refresh.

Each build replaces its tables together once all are written, so a run that
stops part way leaves the tables of the last one, and running it again
completes it.  Builds return (table_name, row_count) of what they wrote.  Derived
tables that several later steps read are materialized once (checkpoint or a
written table) instead of being recomputed per write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import clustering as cl
from ledgerlens.operators import segments as seg
from ledgerlens.operators.conform import conform_accounts, conform_customers, conform_transactions
from ledgerlens.operators.enrich import enriched_activity
from ledgerlens.operators.kpi import gold_from_rollup, gold_rollup, rfm_snapshot
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.plans.clusters import ClusterRun
from ledgerlens.session import materialize
from ledgerlens.sources.tables import TableStore

SILVER_TABLES = ["silver_accounts", "silver_customers", "silver_transactions"]
GOLD_TABLES = ["gold_customer_rfm", "gold_branch_summary", "gold_monthly_trend"]
SEGMENT_TABLE = "gold_customer_segments"
CLUSTER_TABLES = ["gold_customer_clusters", "gold_cluster_profile"]


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _publish(store: TableStore, frames: dict[str, DataFrame]) -> list[tuple[str, int]]:
    store.publish_all(frames)
    return [(name, store.spark.table(store.qualified(name)).count()) for name in frames]


def build_silver(store: TableStore, bronze: Layers) -> list[tuple[str, int]]:
    """Type the three raw tables and replace the silver tables."""
    frames = {
        "silver_accounts": conform_accounts(bronze.bronze_accounts),
        "silver_customers": conform_customers(bronze.bronze_customers, bronze.as_of),
        "silver_transactions": conform_transactions(bronze.bronze_transactions),
    }
    return _publish(store, frames)


def build_gold(store: TableStore, transactions: DataFrame, accounts: DataFrame,
               as_of: dt.date | str) -> list[tuple[str, int]]:
    """Replace the three gold KPI tables, computed once from the same enriched rows.

    One grouping-sets aggregate over per-(account, month) partials feeds all
    three tables; it is materialized, then each table is written once.
    """
    activity = enriched_activity(transactions, accounts, by_month=True)
    rollup = materialize(gold_rollup(activity))
    tables = gold_from_rollup(rollup, as_of)
    frames = {"gold_customer_rfm": tables.customer_rfm, "gold_branch_summary": tables.branch_summary,
              "gold_monthly_trend": tables.monthly_trend}
    return _publish(store, frames)


def build_segments(store: TableStore, rfm: DataFrame) -> list[tuple[str, int]]:
    """Score and segment customers; replace gold_customer_segments."""
    segments = seg.rfm_segments(seg.rfm_scores(materialize(rfm)))
    return _publish(store, {SEGMENT_TABLE: segments})


def build_clusters(store: TableStore, transactions: DataFrame, accounts: DataFrame,
                   k: int = 5, seed: int = 42) -> list[tuple[str, int]]:
    """Fit once, then replace gold_customer_clusters and gold_cluster_profile from that model."""
    run = ClusterRun.fit(rfm_snapshot(enriched_activity(transactions, accounts, timed_only=True)), k, seed)
    clusters = run.assigned()
    return _publish(store, {"gold_customer_clusters": clusters, "gold_cluster_profile": cl.cluster_profile(clusters)})


def silver_build(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                 store: TableStore | None = None) -> DataFrame:
    """Replace silver_accounts, silver_customers and silver_transactions; return counts."""
    return _counts(spark, build_silver(store or TableStore(spark), Layers(spark, bronze_dir, as_of)))


def gold_build(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
               store: TableStore | None = None) -> DataFrame:
    """Replace gold_customer_rfm, gold_branch_summary and gold_monthly_trend; return counts."""
    layers = Layers(spark, bronze_dir, as_of)
    return _counts(spark, build_gold(store or TableStore(spark), layers.transactions, layers.accounts, as_of))


def segment_build(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  store: TableStore | None = None) -> DataFrame:
    """Replace gold_customer_segments from customer RFM; return its count."""
    from ledgerlens.plans.gold import customer_rfm
    return _counts(spark, build_segments(store or TableStore(spark), customer_rfm(spark, bronze_dir, as_of)))


def cluster_build(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                  k: int = 5, seed: int = 42) -> DataFrame:
    """Replace gold_customer_clusters and gold_cluster_profile; return counts."""
    layers = Layers(spark, bronze_dir)
    return _counts(spark, build_clusters(store or TableStore(spark), layers.transactions, layers.accounts, k, seed))


def full_refresh(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                 store: TableStore | None = None) -> DataFrame:
    """Rebuild all nine silver and gold tables in dependency order.

    Each step reads the tables written before it and replaces its own
    together, so rerunning after a stop ends with the same tables.
    They lie in a database of their own by default, apart from those of the single builds.
    """
    store = store or TableStore(spark, database="ledgerlens_refresh")
    counts = build_silver(store, Layers(spark, bronze_dir, as_of))
    tx, accounts = store.read("silver_transactions"), store.read("silver_accounts")
    counts += build_gold(store, tx, accounts, as_of)
    counts += build_segments(store, store.read("gold_customer_rfm"))
    counts += build_clusters(store, tx, accounts)
    return _counts(spark, counts)



# Reference SQL (DuckDB dialect) for the counts the builds report.

SILVER_BUILD_SQL = """
SELECT 'silver_accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_accounts
UNION ALL SELECT 'silver_customers', CAST(count(*) AS BIGINT) FROM bronze_customers
UNION ALL SELECT 'silver_transactions', CAST(count(*) AS BIGINT) FROM bronze_transactions"""
GOLD_BUILD_SQL = _sql.with_ctes(*_sql.GOLD_BASE) + """
SELECT 'gold_customer_rfm' AS table_name, CAST(count(*) AS BIGINT) AS row_count
  FROM (SELECT DISTINCT customerId FROM tx_enriched)
UNION ALL SELECT 'gold_branch_summary', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT branchNumber FROM tx_enriched)
UNION ALL SELECT 'gold_monthly_trend', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT date_trunc('month', txn_time) FROM tx_enriched)"""
SEGMENT_BUILD_SQL = _sql.with_ctes(*_sql.GOLD_BASE) + """
SELECT 'gold_customer_segments' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT customerId FROM tx_enriched)"""
