"""Where customers spend: per-merchant activity and spend per category tag.

Both follow the enrichment semantics (orphan transactions drop out, an
account id delivered twice doubles its transactions) and both reduce
transactions per account first, so a very busy merchant or the clearing
account collapses on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum, mean_of_sum
from ledgerlens.operators.enrich import account_lookup, repeat_copies, weighted
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import Layers


def _per_account(tx: DataFrame, key: str) -> DataFrame:
    return (tx.where(F.col("accountId").isNotNull())
            .groupBy("accountId", key)
            .agg(F.count(F.lit(1)).alias("rows"), exact_sum("amount").alias("amount_sum"),
                 F.count("amount").alias("amount_n")))


def _joined(partials: DataFrame, accounts: DataFrame) -> DataFrame:
    lookup = weighted(account_lookup(accounts).select("__account_id", "customerId"), "__account_id")
    joined = partials.join(lookup, F.col("accountId") == F.col("__account_id"), "inner")
    return repeat_copies(joined).drop("__account_id")


def merchant_activity(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per merchant id (NULL one row): transactions, distinct customers, total and mean amount."""
    layers = Layers(spark, bronze_dir)
    joined = _joined(_per_account(layers.transactions, "merchantId"), layers.accounts)
    per = joined.groupBy("merchantId").agg(
        F.count_distinct("customerId").alias("customers"), F.sum("rows").alias("rows"),
        exact_sum("amount_sum").alias("amount_sum"), F.sum("amount_n").alias("amount_n"))
    return per.select(
        "merchantId", F.col("rows").cast("bigint").alias("transactions"), "customers",
        F.col("amount_sum").cast("double").alias("total_amount"),
        mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_amount"))


def category_spend(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per category tag: transactions carrying it, their total and mean amount.

    A transaction counts once for each distinct tag it carries; transactions
    without tags (NULL or empty list) form the NULL tag.
    """
    layers = Layers(spark, bronze_dir)
    tags = F.array_distinct(F.col("categoryTags"))
    tagged = layers.transactions.select(
        "accountId", "amount",
        F.explode(F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit(None).cast("string")))).alias("tag"))
    joined = _joined(_per_account(tagged, "tag"), layers.accounts)
    per = joined.groupBy("tag").agg(F.sum("rows").alias("rows"), exact_sum("amount_sum").alias("amount_sum"),
                                    F.sum("amount_n").alias("amount_n"))
    return per.select(
        "tag", F.col("rows").cast("bigint").alias("transactions"),
        F.col("amount_sum").cast("double").alias("total_amount"),
        mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_amount"))


# Reference SQL (DuckDB dialect).

MERCHANT_ACTIVITY_SQL = _sql.with_ctes(*_sql.GOLD_BASE) + """
SELECT merchantId, CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT customerId) AS BIGINT) AS customers,
       sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM tx_enriched GROUP BY merchantId"""

CATEGORY_SPEND_SQL = _sql.with_ctes(*_sql.GOLD_BASE) + """
SELECT tag, CAST(count(*) AS BIGINT) AS transactions, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM (SELECT amount, unnest(CASE WHEN len(list_distinct(categoryTags)) > 0 THEN list_distinct(categoryTags)
                                 ELSE [NULL::VARCHAR] END) AS tag
      FROM tx_enriched)
GROUP BY tag"""
