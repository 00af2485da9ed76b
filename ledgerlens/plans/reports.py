"""Report and chart datasets: series, rankings, RFM statistics and histograms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum
from ledgerlens.operators.enrich import enriched_activity
from ledgerlens.operators.ranking import global_rank, top_n
from ledgerlens.operators.reports import describe, histogram, monthly_series, round_columns
from ledgerlens.plans import gold
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.session import materialize

RFM_MEASURES = ["recency_days", "frequency", "monetary", "avg_txn_amount"]


def monthly_amount_series(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly trend with month as a date, ascending (NULL first)."""
    return monthly_series(gold.monthly_trend(spark, bronze_dir)).orderBy(F.col("month").asc_nulls_first())


def monthly_volume_series(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly trend with the total rounded to cents, ascending."""
    return round_columns(gold.monthly_trend(spark, bronze_dir), {"total_amount": 2}) \
        .orderBy(F.col("month").asc_nulls_first())


def branch_ranking(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All branches with rank 1..n by unrounded total (NULL last), ties by branch."""
    # Counted, then ranked: materialize the (small) summary so the
    # transactions are aggregated once.
    summary = materialize(gold.branch_summary(spark, bronze_dir))
    ranked = global_rank(summary, gold.TOP_BRANCHES, "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).orderBy("rank")


def branch_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Branch summary with total and mean rounded to cents, by rounded total."""
    rounded = round_columns(gold.branch_summary(spark, bronze_dir),
                            {"total_amount": 2, "avg_txn_amount": 2})
    return rounded.orderBy(F.col("total_amount").desc_nulls_last(), F.col("branchNumber").asc_nulls_first())


def branch_top_report(spark: SparkSession, bronze_dir: str, n: int = 20) -> DataFrame:
    """Top ``n`` branches by rounded total, with the branch number as text."""
    rounded = round_columns(gold.branch_summary(spark, bronze_dir), {"total_amount": 2})
    top = top_n(rounded, gold.TOP_BRANCHES, n)
    return top.select(F.col("branchNumber").cast("string").alias("branchNumber"), "total_amount")


def rfm_metrics(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The four RFM measures of every customer, without the id."""
    return gold.customer_rfm(spark, bronze_dir, as_of).select(*RFM_MEASURES)


def rfm_summary(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """count, mean, sample stddev, min and max of the four RFM measures."""
    return describe(gold.customer_rfm(spark, bronze_dir, as_of), RFM_MEASURES)


def rfm_histogram(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                  bins: int = 30) -> DataFrame:
    """30 equal-width bins of recency, frequency and monetary over customers."""
    # Read for the bin edges and again for the counts: materialize it once.
    rfm = materialize(gold.customer_rfm(spark, bronze_dir, as_of))
    return histogram(rfm, ["recency_days", "frequency", "monetary"], bins).orderBy("metric", "bin")


def approx_branch_summary(spark: SparkSession, bronze_dir: str, relative_error: float = 0.02,
                          exact_below: int = 150) -> DataFrame:
    """Branch summary with sketched distinct counts; other columns exact.

    ``approx_count_distinct`` (HyperLogLog++) keeps a fixed-size sketch per
    branch, so no shuffle of customer or account ids is needed.  At the
    default 2% setting the sketch has 4,096 registers (about 1.6% standard
    error), so an estimate is within 5% of the truth with probability well
    above 0.95.  Branches whose estimate is under ``exact_below`` are then
    counted exactly over their own (few) rows, which makes small counts exact.
    """
    layers = Layers(spark, bronze_dir)
    # One row per account row: read by the sketch pass and the exact pass, so
    # it is written once instead of re-reading the transactions for each.
    activity = materialize(enriched_activity(layers.transactions, layers.accounts).select(
        "branchNumber", "customerId", "accountId", "rows", "amount_sum", "amount_n"))
    per_branch = activity.groupBy("branchNumber").agg(
        F.approx_count_distinct("customerId", relative_error).alias("est_customers"),
        F.approx_count_distinct("accountId", relative_error).alias("est_accounts"),
        F.sum("rows").alias("rows"), exact_sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").alias("amount_n"))
    small = per_branch.where((F.col("est_customers") < exact_below) | (F.col("est_accounts") < exact_below))
    small_rows = activity.join(small.select("branchNumber"), activity["branchNumber"].eqNullSafe(
        small["branchNumber"]), "left_semi")
    exact = small_rows.groupBy("branchNumber").agg(
        F.count_distinct("customerId").alias("exact_customers"),
        F.count_distinct("accountId").alias("exact_accounts"))
    both = per_branch.join(exact, per_branch["branchNumber"].eqNullSafe(exact["branchNumber"]), "left")

    def pick(est: str, ex: str):
        return F.when(F.col(est) < exact_below, F.coalesce(F.col(ex), F.col(est))).otherwise(F.col(est))

    return both.select(
        per_branch["branchNumber"],
        pick("est_customers", "exact_customers").cast("bigint").alias("customers"),
        pick("est_accounts", "exact_accounts").cast("bigint").alias("accounts"),
        F.col("rows").cast("bigint").alias("transactions"),
        F.col("amount_sum").cast("double").alias("total_amount"),
        F.when(F.col("amount_n") > 0, F.col("amount_sum").cast("double") / F.col("amount_n"))
        .alias("avg_txn_amount"))


# Reference SQL (DuckDB dialect) for the report datasets.

_REPORTS = _sql.with_ctes(*_sql.GOLD_BASE, _sql.CUSTOMER_RFM, _sql.BRANCH_SUMMARY, _sql.MONTHLY_TREND)

MONTHLY_AMOUNT_SERIES_SQL = _REPORTS + """
SELECT CAST(month AS DATE) AS month, transactions, total_amount, avg_amount FROM monthly_trend"""
MONTHLY_VOLUME_SERIES_SQL = _REPORTS + f"""
SELECT month, transactions, {_sql.cents('total_amount')} AS total_amount, avg_amount FROM monthly_trend"""
BRANCH_RANKING_SQL = _REPORTS + """
SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, branchNumber ASC NULLS FIRST) AS INTEGER)
       AS rank FROM branch_summary"""
BRANCH_REPORT_SQL = _REPORTS + f"""
SELECT branchNumber, customers, accounts, transactions, {_sql.cents('total_amount')} AS total_amount,
       {_sql.cents('avg_txn_amount')} AS avg_txn_amount FROM branch_summary"""
BRANCH_TOP_REPORT_SQL = _REPORTS + f"""
SELECT CAST(branchNumber AS VARCHAR) AS branchNumber, {_sql.cents('total_amount')} AS total_amount
FROM branch_summary
ORDER BY {_sql.cents('total_amount')} DESC NULLS LAST, branchNumber ASC NULLS FIRST LIMIT 20"""
RFM_METRICS_SQL = _REPORTS + "SELECT recency_days, frequency, monetary, avg_txn_amount FROM customer_rfm"
RFM_SUMMARY_SQL = _REPORTS + "\nUNION ALL ".join(
    f"SELECT '{label}' AS summary, " + ", ".join(
        f"CAST({fn}({c}) AS DOUBLE) AS {c}" for c in RFM_MEASURES) + " FROM customer_rfm"
    for label, fn in (("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"),
                      ("max", "max")))
