"""Which customers stay: segment moves, cohorts by first month, and the chance to lose a customer."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.money import exact_sum
from ledgerlens.operators import segments as seg
from ledgerlens.operators.enrich import account_activity, attach_accounts, enriched_activity
from ledgerlens.operators.kpi import customer_rfm_at
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import Layers
from ledgerlens.session import written
from ledgerlens.sources.tables import TableStore

QUARTERS = [dt.date(year, month, 1) for year in (2021, 2022, 2023, 2024) for month in (1, 4, 7, 10)][1:13]
DEFAULT_CUTOFF = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 90


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def segment_migration(spark: SparkSession, bronze_dir: str, snapshots: Sequence[dt.date] = QUARTERS) -> DataFrame:
    """Customers per move between segments from one snapshot day to the next: ``snapshot``, ``from_segment``, ``to_segment``, ``customers``.

    Transactions are read once and reduced per account and time between snapshots; a customer's state on a day is the sum of
    what came before.  Customers are scored among those of the same day.
    """
    layers, days = Layers(spark, bronze_dir), sorted(set(snapshots))
    passed = sum(((F.col("txn_time") >= _midnight(day)).cast("int") for day in days), F.lit(0))
    timed = layers.transactions.where(F.col("txn_time").isNotNull()).withColumn("passed", passed).where(F.col("passed") < len(days))
    activity = attach_accounts(account_activity(timed, by="passed"), layers.accounts)
    # A row counts on every snapshot day after it.
    known = F.slice(F.array(*[F.lit(day) for day in days]), F.col("passed") + 1, F.lit(len(days)))
    rfm = written(customer_rfm_at(activity.withColumn("snapshot", F.explode(known)), "snapshot"))
    segments = seg.rfm_segments(seg.rfm_scores(rfm, by="snapshot"))
    before = F.lag("segment").over(Window.partitionBy("customerId").orderBy("snapshot"))
    return (segments.select("snapshot", before.alias("from_segment"), F.col("segment").alias("to_segment"))
            .groupBy("snapshot", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


def cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Customers by month of their first transaction: how many were active in each later month, and what they spent.

    Columns: ``cohort_month``, ``months_since``, ``cohort_customers``, ``active_customers``, ``retention``, ``total_amount``.
    """
    layers = Layers(spark, bronze_dir)
    monthly = (enriched_activity(layers.transactions, layers.accounts, by_month=True, timed_only=True)
               .where(F.col("customerId").isNotNull())
               .groupBy("customerId", utc_date("month").alias("month")).agg(exact_sum("amount_sum").alias("amount")))
    # A customer has one row per month.
    cohort = F.min("month").over(Window.partitionBy("customerId"))
    active = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers"), exact_sum("amount").alias("total_amount")))
    since = F.months_between("month", "cohort_month").cast("int")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("months_since", since).withColumn("cohort_customers", size)
            .select("cohort_month", "months_since", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_amount"))


# Churn: a customer is lost if nothing happens within the horizon after a day.

CHURN_FEATURES = ("recent", "rows", "quiet_days")


def _churn_features(counts: DataFrame, day: str) -> dict[str, Column]:
    """What is known of a customer on a day, on a logarithmic scale in steps of a tenth."""
    return {name: F.round(F.log1p(F.col(f"{name}_{day}").cast("double")), 1) for name in CHURN_FEATURES}


def churn_counts(layers: Layers, cutoff: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """Per customer the rows before and after ``cutoff`` (``now``) and one horizon earlier (``then``), in one pass."""
    time = F.col("txn_time")
    days = {"then": cutoff - horizon, "now": cutoff}
    measures = {}
    for name, day in days.items():
        before = time < F.lit(day)
        measures |= {f"rows_{name}": F.sum(before.cast("long")), f"last_{name}": F.max(F.when(before, time)),
                     f"recent_{name}": F.sum((before & (time >= F.lit(day - horizon))).cast("long")),
                     f"after_{name}": F.sum(((time >= F.lit(day)) & (time < F.lit(day + horizon))).cast("long"))}
    per_account = (layers.transactions.where(F.col("accountId").isNotNull() & time.isNotNull())
                   .groupBy("accountId").agg(*[c.alias(name) for name, c in measures.items()]))
    owners = (layers.accounts.where(F.col("id").isNotNull() & F.col("cust_id").isNotNull())
              .groupBy("id", F.col("cust_id").alias("customerId")).agg(F.count(F.lit(1)).alias("copies")))
    total = [F.max(name).alias(name) if name.startswith("last") else F.sum(F.col(name) * F.col("copies")).alias(name) for name in measures]
    counts = per_account.join(owners, F.col("accountId") == F.col("id")).groupBy("customerId").agg(*total)
    return counts.withColumns({f"quiet_days_{name}": F.datediff(F.lit(day.date()), utc_date(f"last_{name}")) for name, day in days.items()})


def fit_churn(counts: DataFrame) -> DataFrame:
    """A logistic model of who was lost after ``then``, as rows of ``feature`` and ``weight``.

    Customers with equal features count as one weighted example, so the fit is small and does not depend on their order.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    spark = counts.sparkSession
    lost = (F.col("after_then") == 0).cast("double")
    examples = written(counts.where("rows_then > 0").select(*[c.alias(name) for name, c in _churn_features(counts, "then").items()],
                                                            lost.alias("lost"))
                       .groupBy(*CHURN_FEATURES, "lost").agg(F.count(F.lit(1)).cast("double").alias("customers")))
    outcomes = {row["lost"]: row["n"] for row in examples.groupBy("lost").agg(F.sum("customers").alias("n")).collect()}
    if len(outcomes) < 2:
        # Nothing to tell apart: the chance is that of the only outcome, a little less sure with few customers.
        share = (outcomes.get(1.0, 0.0) + 0.5) / (sum(outcomes.values()) + 1)
        weights = [("intercept", math.log(share / (1 - share)))]
    else:
        vectors = (examples.orderBy(*CHURN_FEATURES, "lost").coalesce(1)
                   .select(array_to_vector(F.array(*CHURN_FEATURES)).alias("features"), "lost", "customers"))
        model = LogisticRegression(labelCol="lost", weightCol="customers", regParam=1e-3, maxIter=200).fit(vectors)
        weights = [*zip(CHURN_FEATURES, map(float, model.coefficients)), ("intercept", float(model.intercept))]
    return spark.createDataFrame([(name, round(weight, 6)) for name, weight in weights], "feature string, weight double")


def score_churn(counts: DataFrame, model: DataFrame) -> DataFrame:
    """``customerId``, ``churned`` and ``churn_score`` of every customer with a row before ``now``."""
    weights = {row["feature"]: row["weight"] for row in model.collect()}
    features = _churn_features(counts, "now")
    sum_ = sum((features[name] * F.lit(weights.get(name, 0.0)) for name in CHURN_FEATURES), F.lit(weights["intercept"]))
    return counts.where("rows_now > 0").select("customerId", (F.col("after_now") == 0).cast("int").alias("churned"),
                                              (1 / (1 + F.exp(-sum_))).alias("churn_score"))


def churn_scores(spark: SparkSession, bronze_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, horizon_days: int = HORIZON_DAYS,
                 store: TableStore | None = None) -> DataFrame:
    """Chance that each customer has no transaction in the ``horizon_days`` after ``cutoff``, and whether it was so.

    The model learns from the horizon before ``cutoff`` and is saved as the table ``churn_model``; scores use the saved one.
    """
    store = store or TableStore(spark, database="ledgerlens_churn")
    counts = written(churn_counts(Layers(spark, bronze_dir), cutoff, dt.timedelta(days=horizon_days)))
    return score_churn(counts, store.publish(fit_churn(counts), "churn_model"))


# Reference SQL (DuckDB dialect).

SEGMENT_MIGRATION_SQL = _sql.with_ctes(*_sql.GOLD_BASE, f"""snapshots AS (
  SELECT unnest([{', '.join(f"DATE '{day}'" for day in QUARTERS)}]) AS snapshot),
states AS (
  SELECT snapshot, customerId, date_diff('day', CAST(max(txn_time) AS DATE), snapshot) AS recency, count(*) AS frequency,
         sum(amount) AS monetary
  FROM tx_enriched JOIN snapshots ON txn_time < snapshot GROUP BY snapshot, customerId),
scores AS (
  SELECT snapshot, customerId,
         6 - ntile(5) OVER (PARTITION BY snapshot ORDER BY recency NULLS FIRST, customerId NULLS FIRST) AS r,
         ntile(5) OVER (PARTITION BY snapshot ORDER BY frequency NULLS FIRST, customerId NULLS FIRST) AS f,
         ntile(5) OVER (PARTITION BY snapshot ORDER BY monetary NULLS FIRST, customerId NULLS FIRST) AS m FROM states),
segments AS (
  SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 3 THEN 'Loyal'
                 WHEN r >= 4 THEN 'New / Promising' WHEN r <= 2 AND m >= 4 THEN 'At Risk (High Value)' ELSE 'Standard' END AS segment
  FROM scores)""") + """
SELECT snapshot, from_segment, segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT *, lag(segment) OVER (PARTITION BY customerId ORDER BY snapshot) AS from_segment FROM segments) GROUP BY ALL"""

COHORT_RETENTION_SQL = _sql.with_ctes(_sql.SILVER_ACCOUNTS, _sql.SILVER_TRANSACTIONS, _sql.TX_FEATURES, """firsts AS (
  SELECT customerId, date_trunc('month', min(txn_ts)) AS cohort FROM tx_features GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1)""") + """
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, date_trunc('month', txn_ts)) AS INTEGER) AS months_since,
       CAST(any_value(sizes.customers) AS BIGINT) AS cohort_customers, CAST(count(DISTINCT customerId) AS BIGINT) AS active_customers,
       count(DISTINCT customerId) / any_value(sizes.customers) AS retention, sum(amount) AS total_amount
FROM tx_features JOIN firsts USING (customerId) JOIN sizes USING (cohort) GROUP BY 1, 2"""
