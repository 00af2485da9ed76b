"""Snapshot RFM, k-means clusters and the cluster reports.

The snapshot measures recency from the newest transaction in the data, so
results do not depend on the run date.  One fitted model serves every
cluster report of a run; ``ClusterRun`` holds it with the materialized
inputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clustering as cl
from ledgerlens.operators.enrich import attach_customer, enriched_activity
from ledgerlens.operators.enrich import tx_features as _tx_features
from ledgerlens.operators.kpi import rfm_snapshot as _rfm_snapshot
from ledgerlens.operators.ranking import top_n
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.plans.gold import TOP_CUSTOMERS
from ledgerlens.session import materialize

SNAPSHOT_COLUMNS = ["customerId", "recency_days", "frequency", "monetary", "avg_txn_amount"]


def tx_with_customer(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every typed transaction with its account's customer (NULL when unknown)."""
    layers = Layers(spark, bronze_dir)
    return attach_customer(layers.transactions, layers.accounts)


def tx_features(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Transactions with both a customer and a time: customerId, txn_ts, amount."""
    return _tx_features(tx_with_customer(spark, bronze_dir))


def snapshot_rfm_frame(layers: Layers) -> DataFrame:
    """Snapshot RFM from per-account partials of timed transactions."""
    activity = enriched_activity(layers.transactions, layers.accounts, timed_only=True)
    return _rfm_snapshot(activity)


def rfm_snapshot(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per customer: recency from the newest time in the data, count, total, mean."""
    return snapshot_rfm_frame(Layers(spark, bronze_dir))


def top_customers_snapshot(spark: SparkSession, bronze_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest snapshot monetary values (NULL last, ties by id)."""
    return top_n(rfm_snapshot(spark, bronze_dir), TOP_CUSTOMERS, n)


def rfm_standardized(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """z-scores of snapshot recency, frequency and monetary (complete rows only)."""
    snap = rfm_snapshot(spark, bronze_dir)
    return cl.standardize(snap).select("customerId", *cl.FEATURES, *cl.Z_FEATURES)


@dataclass
class ClusterRun:
    """One fit and its inputs, reused by every cluster report."""

    snapshot: DataFrame
    standardized: DataFrame
    model: cl.ClusterModel

    @classmethod
    def fit(cls, snapshot: DataFrame, k: int = 5, seed: int = 42, fit_partitions: int | None = None) -> "ClusterRun":
        # The snapshot's per-customer aggregate is already materialized; the
        # standardized rows (read by the fit and by every report) are written once.
        standardized = materialize(cl.standardize(snapshot, complete_only=False))
        complete = standardized.where(F.col(cl.Z_FEATURES[0]).isNotNull())
        model = cl.fit_clusters(complete, k=k, seed=seed, fit_partitions=fit_partitions)
        return cls(snapshot, standardized, model)

    def assigned(self) -> DataFrame:
        """gold_customer_clusters: every snapshot customer with its cluster (or NULL)."""
        return cl.assign_clusters(self.standardized, self.model).select(
            "customerId", "cluster", "recency_days", "frequency", "monetary", "avg_txn_amount")


def cluster_run(spark: SparkSession, bronze_dir: str, k: int = 5, seed: int = 42) -> ClusterRun:
    return ClusterRun.fit(snapshot_rfm_frame(Layers(spark, bronze_dir)), k=k, seed=seed)


def kmeans_fit(spark: SparkSession, bronze_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Centroids (z units) of k-means on standardized snapshot RFM, ids by profile."""
    return cl.centroids_frame(spark, cluster_run(spark, bronze_dir, k, seed).model)


def cluster_count_search(spark: SparkSession, bronze_dir: str, most: int = 10) -> DataFrame:
    """How well 2 to ``most`` clusters fit the standardized snapshot RFM: ``k``, ``within_ss``, ``silhouette``, ``smallest_cluster``."""
    points = materialize(rfm_standardized(spark, bronze_dir).select(*cl.Z_FEATURES))
    return spark.createDataFrame(cl.compare_cluster_counts(points, most),
                                 "k int, within_ss double, silhouette double, smallest_cluster bigint")


def customer_clusters(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each snapshot customer with the id of its nearest centroid."""
    return cluster_run(spark, bronze_dir).assigned()


def cluster_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per cluster: customers and mean unscaled RFM at 2 decimals (gold_cluster_profile)."""
    return cl.cluster_profile(customer_clusters(spark, bronze_dir)).orderBy(F.col("cluster").asc_nulls_first())


def high_value_flag(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """customerId, cluster and is_high_value (1 for the highest-monetary cluster)."""
    return cl.flag_cluster(customer_clusters(spark, bronze_dir)).select("customerId", "cluster", "is_high_value")


def cluster_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Cluster profile re-rounded for display."""
    return cl.cluster_summary(cluster_profile(spark, bronze_dir)).orderBy(F.col("cluster").asc_nulls_first())


def cluster_labels(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """customerId, cluster and the cluster's business name."""
    return cl.label_clusters(customer_clusters(spark, bronze_dir)).select("customerId", "cluster", "cluster_label")


def cluster_label_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Customers per cluster name (NULL one group), largest first."""
    labelled = cl.label_clusters(customer_clusters(spark, bronze_dir))
    return (labelled.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("cluster_label").asc_nulls_first()))


def cluster_points(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """frequency, monetary, cluster and name per customer: the scatter-chart points."""
    labelled = cl.label_clusters(customer_clusters(spark, bronze_dir))
    return labelled.select("frequency", "monetary", "cluster", "cluster_label")


def segment_cluster_crosstab(spark: SparkSession, bronze_dir: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per (rule-based segment, cluster name) pair."""
    from ledgerlens.plans.segments import rfm_segments
    segments = rfm_segments(spark, bronze_dir, as_of).select("customerId", "segment") \
        .where(F.col("customerId").isNotNull())
    labels = cl.label_clusters(customer_clusters(spark, bronze_dir)).select("customerId", "cluster_label")
    return (segments.join(labels, "customerId", "inner")
            .groupBy("segment", "cluster_label").agg(F.count(F.lit(1)).alias("customers")))


# Reference SQL (DuckDB dialect) for the clustering inputs.

_SNAPSHOT = _sql.with_ctes(_sql.SILVER_ACCOUNTS, _sql.SILVER_TRANSACTIONS, _sql.TX_FEATURES, _sql.RFM_SNAPSHOT)

TX_WITH_CUSTOMER_SQL = _SNAPSHOT + "SELECT * FROM tx_with_customer"
TX_FEATURES_SQL = _SNAPSHOT + "SELECT * FROM tx_features"
RFM_SNAPSHOT_SQL = _SNAPSHOT + "SELECT * FROM rfm_snapshot"
TOP_CUSTOMERS_SNAPSHOT_SQL = _SNAPSHOT + """
SELECT * FROM rfm_snapshot ORDER BY monetary DESC NULLS LAST, customerId ASC NULLS FIRST LIMIT 10"""
RFM_STANDARDIZED_SQL = _sql.with_ctes(_sql.SILVER_ACCOUNTS, _sql.SILVER_TRANSACTIONS, _sql.TX_FEATURES, _sql.RFM_SNAPSHOT,
                                     """complete AS (
  SELECT * FROM rfm_snapshot WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL),
stats AS (
  SELECT avg(recency_days) AS mr, stddev_samp(recency_days) AS sr, avg(frequency) AS mf,
         stddev_samp(frequency) AS sf, avg(monetary) AS mm, stddev_samp(monetary) AS sm FROM complete)
SELECT customerId, recency_days, frequency, monetary,
       CASE WHEN sr > 0 THEN (recency_days - mr) / sr ELSE 0.0 END AS z_recency,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS z_monetary
FROM complete, stats""")
