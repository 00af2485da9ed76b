"""Gold-layer diagnostics and views: enrichment loss, quarantine, customer 360."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum
from ledgerlens.operators.enrich import repeat_copies, weighted
from ledgerlens.operators.joins import HotKeys, hashed, salted_join
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.session import written
from ledgerlens.sources.tables import TableStore

LOSS_CAUSES = ["null_account", "unknown_account", "matched", "multiplied"]
QUARANTINE_REASONS = ["null_account", "orphan_account", "bad_amount", "bad_time"]


def enrichment_loss(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Transactions, enriched rows and amounts by what the enrichment join does to them.

    Transactions are reduced per account id first (map-side), so the join
    with the per-id account multiplicity moves one row per account.
    """
    layers = Layers(spark, bronze_dir)
    per_account = layers.transactions.groupBy("accountId").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("amount").alias("amount_sum"))
    multiplicity = (layers.accounts.where(F.col("id").isNotNull())
                    .groupBy("id").agg(F.count(F.lit(1)).alias("copies")))
    joined = per_account.join(multiplicity, per_account["accountId"] == multiplicity["id"], "left")
    cause = (F.when(F.col("accountId").isNull(), "null_account")
             .when(F.col("copies").isNull(), "unknown_account")
             .when(F.col("copies") == 1, "matched")
             .otherwise("multiplied"))
    per_cause = joined.groupBy(cause.alias("cause")).agg(
        F.sum("rows").alias("transactions"),
        F.sum(F.col("rows") * F.coalesce(F.col("copies"), F.lit(0))).alias("enriched_rows"),
        exact_sum("amount_sum").alias("amount_sum"))
    causes = spark.createDataFrame([(c,) for c in LOSS_CAUSES], "cause string")
    return (causes.join(F.broadcast(per_cause), "cause", "left")
            .select("cause",
                    F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
                    F.coalesce(F.col("enriched_rows"), F.lit(0)).cast("bigint").alias("enriched_rows"),
                    F.col("amount_sum").cast("double").alias("amount")))


def flag_transactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Typed transactions with ``reason``: the first failed check, NULL when clean.

    Orphans are found with a left join against the distinct account ids.
    """
    layers = Layers(spark, bronze_dir)
    ids = layers.accounts.where(F.col("id").isNotNull()).select(F.col("id").alias("__known")).distinct()
    joined = salted_join(layers.transactions, hashed(ids), "accountId", "__known", "left", HotKeys())
    reason = (F.when(F.col("accountId").isNull(), "null_account")
              .when(F.col("__known").isNull(), "orphan_account")
              .when(F.col("amount").isNull(), "bad_amount")
              .when(F.col("txn_time").isNull(), "bad_time"))
    return joined.withColumn("reason", reason).drop("__known")


def transaction_quarantine(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                           clean_table: str = "silver_transactions_clean",
                           quarantine_table: str = "silver_transactions_quarantine") -> DataFrame:
    """Split typed transactions into clean rows and a quarantine with a reason.

    The checks run once; clean rows keep exactly the typed columns, and both
    tables are replaced together.  Returns the quarantined rows.
    """
    store = store or TableStore(spark)
    flagged = written(flag_transactions(spark, bronze_dir))
    store.publish_all({clean_table: flagged.where(F.col("reason").isNull()).drop("reason"),
                       quarantine_table: flagged.where(F.col("reason").isNotNull())})
    return store.read(quarantine_table)


def customer_360(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each scored customer's segment, scores and spend beside profile attributes.

    Every typed customer row with the same id gives one row (duplicated
    customer records repeat); a scored customer without a profile keeps one
    row with NULL attributes.
    """
    from ledgerlens.plans.segments import rfm_segments
    layers = Layers(spark, bronze_dir, as_of)
    segments = rfm_segments(spark, bronze_dir, as_of).select(
        "customerId", "segment", "r_score", "f_score", "m_score", "monetary")
    profile = weighted(layers.customers.select(F.col("id").alias("__profile_id"), "type", "province", "age"),
                       "__profile_id")
    joined = segments.join(profile, F.col("customerId") == F.col("__profile_id"), "left")
    return repeat_copies(joined, outer=True).drop("__profile_id")



# Reference SQL (DuckDB dialect).

_BASE = _sql.with_ctes(*_sql.GOLD_BASE)

ENRICHMENT_LOSS_SQL = _sql.with_ctes(*_sql.GOLD_BASE, """copies AS (
  SELECT id, count(*) AS n FROM silver_accounts WHERE id IS NOT NULL GROUP BY id),
classified AS (
  SELECT CASE WHEN t.accountId IS NULL THEN 'null_account' WHEN c.n IS NULL THEN 'unknown_account'
              WHEN c.n = 1 THEN 'matched' ELSE 'multiplied' END AS cause,
         coalesce(c.n, 0) AS n, t.amount
  FROM silver_transactions t LEFT JOIN copies c ON t.accountId = c.id),
causes(cause) AS (VALUES ('null_account'), ('unknown_account'), ('matched'), ('multiplied'))
SELECT causes.cause, CAST(count(classified.cause) AS BIGINT) AS transactions,
       CAST(coalesce(sum(classified.n), 0) AS BIGINT) AS enriched_rows, sum(classified.amount) AS amount
FROM causes LEFT JOIN classified ON causes.cause = classified.cause GROUP BY causes.cause""")

TRANSACTION_QUARANTINE_SQL = _BASE + """
SELECT * FROM (
  SELECT t.*, CASE
    WHEN t.accountId IS NULL THEN 'null_account'
    WHEN NOT EXISTS (SELECT 1 FROM silver_accounts a WHERE a.id = t.accountId) THEN 'orphan_account'
    WHEN t.amount IS NULL THEN 'bad_amount'
    WHEN t.txn_time IS NULL THEN 'bad_time' END AS reason
  FROM silver_transactions t) WHERE reason IS NOT NULL"""

CUSTOMER_360_SQL = _sql.with_ctes(*_sql.GOLD_BASE, _sql.SILVER_CUSTOMERS, _sql.CUSTOMER_RFM, _sql.RFM_SCORES) + """
SELECT s.customerId, s.segment, s.r_score, s.f_score, s.m_score, s.monetary, c.type, c.province, c.age
FROM rfm_segments s LEFT JOIN silver_customers c ON s.customerId = c.id"""
